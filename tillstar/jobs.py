"""Registry of the jobs that run on a folder of tables, indexed by subject and by name.

Each takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that write also take ``output``.
"""

from tillstar.models import (
    demand,
    pet_type,
    recommendations,
    repeat_purchase,
    sale_totals,
    segments,
)
from tillstar.plans import (
    compaction,
    daily_summary,
    database_bundle,
    exports,
    history,
    identity,
    loading,
    messages,
    publishing,
    reloading,
    repairs,
    restatement,
    retention,
    upserts,
)
from tillstar.quality import (
    consistency,
    constraints,
    counts,
    fact_audits,
    load_audits,
    member_audits,
    profiles,
)
from tillstar.reports import baskets, customers, estimates, partners, products, trends
from tillstar.streaming import csv_feed, drills, live_tables, monitors, star_load

JOBS_BY_SUBJECT = {
    "Publishing": (
        publishing.publish_csv_messages,
        publishing.scan_csv_files,
        publishing.sent_counts,
        csv_feed.stream_csv_folder,
    ),
    "Loading": (
        loading.init_star_schema,
        loading.incremental_star_load,
        loading.backfill_star_from_csv,
        star_load.stream_star_load,
        csv_feed.stream_csv_to_star,
        star_load.strict_star_load,
        star_load.database_star_sink,
        drills.stream_star_restart,
        drills.stream_star_replay,
    ),
    "Steps of a load": (
        messages.decode_messages,
        messages.validate_messages,
        messages.typed_sale_records,
        messages.dimension_hash_keys,
        messages.assign_serial_ids,
        messages.lookup_dimension_ids,
        messages.stage_new_facts,
        upserts.upsert_dim_customer,
        upserts.upsert_dim_seller,
        upserts.upsert_dim_store,
        upserts.upsert_dim_supplier,
        upserts.upsert_dim_product,
        upserts.upsert_dim_date,
    ),
    "Maintenance": (
        history.customer_history,
        history.product_price_changes,
        daily_summary.refresh_daily_summary,
        compaction.compact_fact_sales,
        repairs.clear_dangling_references,
        identity.supplier_identity_clusters,
        identity.merge_split_stores,
        identity.merge_customer_variants,
        reloading.reload_rejected_messages,
        restatement.restate_redelivered_files,
        retention.erase_lapsed_customers,
    ),
    "Exports": (
        exports.export_flat_sales,
        exports.export_star_messages,
        exports.star_change_feed,
        database_bundle.export_database_bundle,
    ),
    "Checks and audits": (
        counts.star_counts,
        counts.rows_loaded,
        constraints.key_constraint_audit,
        constraints.fk_violations,
        constraints.orphan_dim_keys,
        consistency.star_consistency_audit,
        fact_audits.source_row_gaps,
        fact_audits.duplicate_sales,
        fact_audits.load_latency_report,
        load_audits.reconcile_sent_loaded,
        load_audits.rejected_field_report,
        load_audits.conflicting_events,
        load_audits.redelivered_file_diff,
        member_audits.hash_key_collisions,
        member_audits.null_overwrite_audit,
        member_audits.customer_email_variants,
        profiles.csv_column_profile,
        profiles.message_schema_drift,
        profiles.approx_dimension_sizes,
        profiles.approx_hot_keys,
    ),
    "Live tables": (
        live_tables.stream_customer_state,
        live_tables.stream_daily_revenue,
        monitors.stream_price_alerts,
        monitors.stream_ingest_windows,
        monitors.stream_publish_runs,
    ),
    "Reports": (
        trends.sales_cube,
        trends.monthly_sales_trend,
        trends.store_rolling_revenue,
        partners.store_sales_report,
        partners.seller_quarterly_ranking,
        partners.supplier_sales_report,
        products.product_sales_report,
        products.top_products_by_category,
        products.rating_sales_correlation,
        products.expired_product_sales,
        customers.customer_value_report,
        customers.customer_cohort_retention,
        customers.match_returns,
        baskets.product_pair_affinity,
        baskets.frequent_category_sets,
        estimates.approx_distinct_customers,
        estimates.approx_sale_quantiles,
    ),
    "Models": (
        segments.customer_segments,
        recommendations.product_recommendations,
        pet_type.predict_pet_type,
        repeat_purchase.predict_repeat_purchase,
        demand.forecast_category_demand,
        sale_totals.estimate_sale_totals,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
