"""Entity resolution for dimension members duplicated by changed or reformatted contact details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    ifnull,
    max_by,
    struct,
    when,
)

from tillstar.functions.measures import fact_count, total_revenue
from tillstar.functions.text import normalize_contact
from tillstar.operators.components import cluster_by_shared_values
from tillstar.operators.groups import with_group_aggregates
from tillstar.operators.star_joins import join_metrics
from tillstar.plans.star import MERGED_CUSTOMERS
from tillstar.schema import DIM_CUSTOMER, DIM_STORE, DIM_SUPPLIER, FACT_SALES, StarTable
from tillstar.sources.tables import Tables
from tillstar.sources.targets import begin_repair
from tillstar.sources.warehouse import Transaction


def supplier_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster suppliers linked directly or transitively by a shared email or phone number.

    Each cluster takes its lowest supplier id and the supplier name of its latest row.
    """
    clustered = _cluster_by_contacts(
        Tables(spark, tables_dir), DIM_SUPPLIER, "supplier_name"
    )
    return with_group_aggregates(
        clustered,
        "cluster",
        F.min("supplier_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        max_by("supplier_name", "supplier_id").alias("current_name"),
    ).drop("cluster", "supplier_name")


def merge_split_stores(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge stores linked by a shared email or phone number into the store with the lowest id.

    Commits the store-to-survivor mapping ``store_survivors`` together with ``fact_sales``, where
    only ``store_id`` is updated. Returns metrics for each surviving store.
    """
    star, transaction = begin_repair(spark, tables_dir, output)
    clustered = _cluster_by_contacts(star, DIM_STORE, "store_key")
    customer_count = count_distinct("customer_id").alias("customers")
    return _merge_clusters(star, transaction, DIM_STORE, clustered, customer_count)


def merge_customer_variants(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge customers whose emails differ only in case or padding, keeping the lowest id.

    Commits ``customer_survivors`` together with ``fact_sales``, where only ``customer_id`` is
    updated. Duplicates move from ``dim_customer`` to ``merged_customers``, which later loads use
    to map their sales to the survivor. Customers with blank emails are never merged. Returns
    metrics for each surviving customer.
    """
    star, transaction = begin_repair(spark, tables_dir, output)
    email = normalize_contact("customer_email")
    fallback_id = when(email.isNull(), col("customer_id"))
    cluster = struct(email.alias("email"), fallback_id.alias("customer_id")).alias(
        "cluster"
    )
    clustered = star.read(DIM_CUSTOMER.name).select(
        "customer_id", "customer_email", cluster
    )
    return _merge_clusters(star, transaction, DIM_CUSTOMER, clustered)


def _merge_clusters(
    star: Tables,
    transaction: Transaction,
    table: StarTable,
    clustered: DataFrame,
    *metrics: Column,
) -> DataFrame:
    """Remap facts to each cluster's lowest id, commit, and return totals and extra ``metrics``."""
    mapping = with_group_aggregates(
        clustered, "cluster", F.min(table.id).alias("survivor_id")
    )
    survivors = transaction.upsert(
        f"{table.noun}_survivors", mapping.drop("cluster"), [table.id]
    )
    if table is DIM_CUSTOMER:
        _remove_merged_customers(star, transaction, survivors)
    facts = star.read(FACT_SALES.name).join(survivors, table.id, "left")
    remapped_facts = facts.withColumn(table.id, ifnull("survivor_id", table.id))
    transaction.replace(FACT_SALES.name, remapped_facts.select(FACT_SALES.columns))
    transaction.commit()

    moved_count = count_if(col(table.id) != col("survivor_id")).alias("moved_facts")
    sales = facts.groupBy("survivor_id").agg(
        fact_count(), moved_count, *metrics, total_revenue()
    )
    member_counts = survivors.groupBy("survivor_id").agg(count("*").alias("members"))
    return join_metrics(member_counts, sales, "survivor_id").withColumnRenamed(
        "survivor_id", table.id
    )


def _remove_merged_customers(
    star: Tables, transaction: Transaction, survivors: DataFrame
) -> None:
    is_survivor = col("customer_id") == col("survivor_id")
    survivor_emails = survivors.where(is_survivor).select(
        "survivor_id", "customer_email"
    )
    merged = (
        survivors.where(~is_survivor)
        .join(survivor_emails.toDF("survivor_id", "survivor_email"), "survivor_id")
        .select("customer_id", "customer_email", "survivor_email")
    )
    if MERGED_CUSTOMERS in star:
        merged = merged.union(star.read(MERGED_CUSTOMERS))
    duplicates = transaction.replace(MERGED_CUSTOMERS, merged)
    remaining = star.read(DIM_CUSTOMER.name).join(
        duplicates, "customer_id", "left_anti"
    )
    transaction.replace(DIM_CUSTOMER.name, remaining)


def _cluster_by_contacts(
    star: Tables, table: StarTable, extra_column: str
) -> DataFrame:
    """Cluster members by email or phone and return their id, ``extra_column`` and ``cluster``."""
    contacts = [normalize_contact("email"), normalize_contact("phone")]
    clustered = cluster_by_shared_values(star.read(table.name), table.id, contacts)
    return clustered.select(table.id, extra_column, "cluster")
