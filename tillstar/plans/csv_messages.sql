-- The CSV records as they would be decoded after publishing.
-- uses: scan_csv_files
SELECT *, seq AS msg_offset, true AS decoded, source_file AS _source_file,
    source_file || ':' || CASE
        WHEN regexp_full_match(id, '\d+(\.0)?') THEN split_part(id, '.', 1)::HUGEINT::VARCHAR
        ELSE coalesce(id, 'None') END AS _event_id
FROM scan_csv_files
