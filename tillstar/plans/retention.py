"""Erase customer data that is past its retention period while preserving the sales facts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from tillstar.operators.records import accepted_sales
from tillstar.operators.star_joins import sales_with, join_metrics
from tillstar.plans.star import MERGED_CUSTOMERS, with_surviving_customers
from tillstar.schema import DIM_CUSTOMER, FACT_SALES
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.targets import begin_repair
from tillstar.sources.warehouse import Transaction
from tillstar.sources.workspace import materialize


def erase_lapsed_customers(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    today: date = date(2025, 1, 1),
    retention_days: int = 365,
) -> DataFrame:
    """Erase customers inactive beyond the retention period and null their facts' ``customer_id``.

    Last activity is the later of the latest sale date and the creation date. Erasure is deferred
    for customers referenced by a pending message. Returns each customer's ``outcome``.

    The job's output contains no erased rows. After an in-place run, earlier warehouse versions
    still contain them until the paths listed by the ``unused`` command are removed.
    """
    star, transaction = begin_repair(spark, tables_dir, output)
    classified = materialize(
        _classify_customers(star, today - timedelta(days=retention_days))
    )
    outcomes = classified.select("customer_id", "outcome")
    erased = materialize(outcomes.where(col("outcome") == "erased"))
    retained = star.read(DIM_CUSTOMER.name).join(erased, "customer_id", "left_anti")
    updated_facts = (
        star.read(FACT_SALES.name)
        .join(erased, "customer_id", "left")
        .withColumn("customer_id", when(isnull("outcome"), col("customer_id")))
    )
    customers, facts = run_concurrently(
        spark,
        lambda: transaction.replace(DIM_CUSTOMER.name, retained),
        lambda: transaction.replace(
            FACT_SALES.name, updated_facts.select(FACT_SALES.columns)
        ),
    )
    if MERGED_CUSTOMERS in star:
        _erase_merged_variants(star, transaction, customers)
    transaction.commit()

    fact_counts = facts.groupBy("customer_id").agg(count("*").alias("facts_after"))
    report = classified.join(customers, "customer_id", "left").select(
        "customer_id", "last_active", "outcome", "customer_email", "facts_before"
    )
    return join_metrics(report, fact_counts, "customer_id")


def _classify_customers(star: Tables, cutoff_date: date) -> DataFrame:
    """Return ``last_active``, ``outcome`` and ``facts_before`` per customer id, excluding PII."""
    activity = (
        sales_with(star, "sale_date")
        .groupBy("customer_id")
        .agg(F.max("sale_date").alias("last_sale"), count("*").alias("facts"))
    )
    pending_sales = with_surviving_customers(star, accepted_sales(star.messages()))
    pending_counts = pending_sales.groupBy("customer_email").agg(
        count("*").alias("messages")
    )
    last_active = greatest(col("created_at").cast("date"), "last_sale")
    inactive_outcome = when(isnotnull("messages"), "waiting").otherwise("erased")
    return (
        star.read(DIM_CUSTOMER.name)
        .join(materialize(pending_counts), "customer_email", "left")
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            last_active.alias("last_active"),
            when(last_active < cutoff_date, inactive_outcome)
            .otherwise("kept")
            .alias("outcome"),
            zeroifnull("facts").alias("facts_before"),
        )
    )


def _erase_merged_variants(
    star: Tables, transaction: Transaction, customers: DataFrame
) -> None:
    """Cascade the erasure to email variants that were merged into an erased customer."""
    emails = customers.select(col("customer_email").alias("survivor_email"))
    merged = star.read(MERGED_CUSTOMERS)
    retained = merged.join(emails, "survivor_email", "left_semi").select(merged.columns)
    transaction.replace(MERGED_CUSTOMERS, retained)
    if "customer_survivors" in transaction:
        ids = customers.select(col("customer_id").alias("survivor_id"))
        survivors = transaction.read("customer_survivors").join(
            ids, "survivor_id", "left_semi"
        )
        transaction.replace("customer_survivors", survivors)
