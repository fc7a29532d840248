"""Fact-to-dimension joins and surrogate id lookups for sales."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, zeroifnull

from tillstar.functions.text import product_hash
from tillstar.schema import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    FACT_FOREIGN_KEYS,
    FACT_SALES,
    StarTable,
)
from tillstar.sources.workspace import materialize

_REPORTED_FACT_COLUMNS = """
    fact_id event_id source_file source_row_id sale_quantity sale_total_price
""".split()
_REPORTED_MEMBER_FIELDS = """
    customer_email customer_age seller_email seller_postal_code store_key store_name
    supplier_key supplier_contact product_name product_price sale_date
""".split()


class StarSource(Protocol):
    """A readable source of star schema tables: input tables, a snapshot or a database."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


def join_dimensions(
    facts_df: DataFrame, star: StarSource, *fields: str, how: str = "left"
) -> DataFrame:
    """Add dimension attributes to rows that have the fact table's foreign keys.

    ``fields`` are named as in the sale record, so ``sale_date`` is the date's ``full_date`` and
    ``store_country`` the store's ``country``. Only the dimensions they belong to are joined. With
    ``how="inner"``, unmatched rows are dropped instead of getting nulls.

    No join hints are used, because the dimensions grow with the data. Spark broadcasts a dimension
    while it is under the broadcast threshold; beyond that it shuffles and splits skewed partitions.
    """
    for _, id_col, table in FACT_FOREIGN_KEYS:
        column_mapping = {
            column: field for column, field in table.sources.items() if field in fields
        }
        if column_mapping:
            dim_df = star.read(table.name).select(table.id, *column_mapping)
            facts_df = facts_df.join(
                dim_df.toDF(id_col, *column_mapping.values()), id_col, how
            )
    return facts_df


def join_wide_dimensions(
    facts_df: DataFrame, star: StarSource, *fields: str
) -> DataFrame:
    """Like ``join_dimensions``, for facts of ``star`` that need many columns from most dimensions.

    Supplier and product are looked up once per distinct pair in the fact table, then joined last
    and together. This avoids the last and widest shuffle at the cost of rescanning two id columns.
    """
    pair_fields = [
        field for field in fields if field.startswith(("supplier_", "product_"))
    ]
    pairs_df = (
        star.read(FACT_SALES.name).select(DIM_SUPPLIER.id, DIM_PRODUCT.id).distinct()
    )
    aliases = {column: f"_{column}" for column in pairs_df.columns}
    lookup_df = join_dimensions(pairs_df, star, *pair_fields).withColumnsRenamed(
        aliases
    )
    enriched_df = join_dimensions(
        facts_df, star, *(field for field in fields if field not in pair_fields)
    )
    join_conditions = [equal_null(*names) for names in aliases.items()]
    return enriched_df.join(lookup_df, join_conditions, "left").drop(*aliases.values())


def sales_with(star: StarSource, *fields: str, how: str = "left") -> DataFrame:
    """Read the fact table and add the requested attributes using ``join_dimensions``."""
    return join_dimensions(star.read(FACT_SALES.name), star, *fields, how=how)


def join_metrics(
    dim_df: DataFrame, metrics_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left-join ``metrics_df`` to the dimension rows, filling null metrics with 0."""
    filled_cols = {
        name: zeroifnull(name) for name in metrics_df.columns if name not in join_keys
    }
    return dim_df.join(metrics_df, list(join_keys), "left").withColumns(filled_cols)


def get_loaded_sales(star: StarSource, events_df: DataFrame | None = None) -> DataFrame:
    """Return each fact with the natural keys and selected attributes of its six dimensions.

    If ``events_df`` is given, keep only facts with a matching ``event_id`` and include its columns.
    """
    facts_df = star.read(FACT_SALES.name)
    output_cols = [*_REPORTED_FACT_COLUMNS, *_REPORTED_MEMBER_FIELDS]
    if events_df is not None:
        facts_df = events_df.join(facts_df, FACT_SALES.key)
        output_cols = dict.fromkeys([FACT_SALES.key, *events_df.columns, *output_cols])
    return join_wide_dimensions(facts_df, star, *_REPORTED_MEMBER_FIELDS).select(
        *output_cols
    )


def with_member_ids(
    sales_df: DataFrame, dimensions: dict[StarTable, DataFrame]
) -> DataFrame:
    """Add the fact table's foreign key for each of ``dimensions``, null where no member matches.

    Each dimension must have one row per natural key. The sale's ``product_key`` is derived from
    the supplier id, so products can only be looked up together with suppliers.
    """
    for _, id_col, table in FACT_FOREIGN_KEYS:
        if table in dimensions:
            ids_df = (
                dimensions[table]
                .select(table.key, table.id)
                .toDF(table.key_field, id_col)
            )
            sales_df = sales_df.join(ids_df, table.key_field, "left")
            if table is DIM_SUPPLIER:
                sales_df = sales_df.withColumn(
                    "product_key", product_hash("article", "supplier_id")
                )
    return sales_df


def get_surrogate_ids(star: StarSource, table: StarTable) -> DataFrame:
    """Return one id per natural key, using the lowest if an imported table has duplicate keys.

    The result is materialized, because Spark cannot split skewed keys in a join with an aggregate.
    """
    ids_df = (
        star.read(table.name).groupBy(table.key).agg(F.min(table.id).alias(table.id))
    )
    return materialize(ids_df)
