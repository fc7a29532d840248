-- uses: redelivered_file_diff
WITH gone AS (
    SELECT source_file, event_id FROM redelivered_file_diff WHERE difference = 'withdrawn'
    EXCEPT SELECT source_file, _event_id FROM judged
), remaining AS (
    SELECT event_id FROM fact_sales ANTI JOIN gone USING (source_file, event_id)
), decided AS (
    SELECT *, CASE
        WHEN difference = 'corrected' THEN 'corrected'
        WHEN is_gone THEN 'deleted'
        WHEN difference = 'added' AND event_id NOT IN (FROM remaining) THEN 'inserted'
        ELSE 'held' END AS action
    FROM redelivered_file_diff
    LEFT JOIN (SELECT *, true AS is_gone FROM gone) USING (source_file, event_id)
), files AS (
    SELECT source_file, count(*) AS facts, coalesce(sum(sale_total_price), 0) AS revenue
    FROM fact_sales WHERE source_file IN (SELECT file_name FROM sales_files) GROUP BY source_file
)
SELECT source_file,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'corrected') AS corrected,
    count(*) FILTER (action = 'deleted') AS deleted,
    count(*) FILTER (action = 'held') AS held,
    facts AS facts_before,
    facts + inserted - deleted AS facts_after,
    revenue::DECIMAL(22, 2) AS revenue_before,
    (revenue + sum(
        CASE WHEN action != 'held' THEN coalesce(new_total, 0) - coalesce(old_total, 0) ELSE 0 END
    ))::DECIMAL(22, 2) AS revenue_after
FROM files LEFT JOIN decided USING (source_file)
GROUP BY source_file, facts, revenue
