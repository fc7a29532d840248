"""Merge a batch of accepted sales into the star schema, as if applied one by one in offset order.

A dimension member takes all attributes of its latest sale, including nulls; an event takes those of
its first. A new row's id is the table's last id plus the arrival number of its first sale, so ids
need no coordination between tasks and are deterministic across task retries.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    unhex,
    when,
)

from tillstar.functions.text import product_hash
from tillstar.functions.typed import calendar_parts
from tillstar.operators.groups import (
    anti_join_keys,
    first_per_key,
    last_per_key,
    union_all,
)
from tillstar.operators.ordered import range_sort, number_rows
from tillstar.operators.star_joins import with_member_ids
from tillstar.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    StarTable,
)
from tillstar.sources.workspace import materialize

# Session config key for the arrival numbering strategy: "offset" (default) or "rank".
NUMBERING_SETTING = "spark.tillstar.numbering"

_ARTICLE_KEY = ["article", "supplier_key"]


@dataclass(frozen=True)
class IdAllocation:
    """Assigns surrogate ids and creation timestamps to the rows a load inserts into one table."""

    last_id: int
    loaded_at: datetime

    @property
    def id(self) -> Column:
        return col("arrival") + self.last_id

    @property
    def created_at(self) -> Column:
        return lit(f"{self.loaded_at:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")

    def fill_in(self, df: DataFrame, table: StarTable) -> DataFrame:
        """Assign an id and ``created_at`` to rows without an id, leaving other rows unchanged."""
        created_at = nvl2(table.id, "created_at", self.created_at)
        return df.withColumns(
            {table.id: ifnull(table.id, self.id), "created_at": created_at}
        )


def assign_arrival_numbers(
    sales: DataFrame, row_count: int, first_offset: int, last_offset: int
) -> tuple[DataFrame, int]:
    """Add a 1-based ``arrival`` number in ``msg_offset`` order, and also return its upper bound.

    Offset numbering uses the distance from the first offset, which is cheap but skips an id for
    each missing offset. Rank numbering leaves no gaps but requires sorting each batch.
    """
    strategy = sales.sparkSession.conf.get(NUMBERING_SETTING, "offset")
    if strategy == "rank":
        return number_rows(range_sort(sales, "msg_offset"), "arrival"), row_count
    if strategy != "offset":
        raise ValueError(f"{NUMBERING_SETTING} must be offset or rank, not {strategy}")
    relative_offset = col("msg_offset") - first_offset + 1
    return sales.withColumn("arrival", relative_offset), last_offset - first_offset + 1


def extract_member_updates(sales: DataFrame, table: StarTable) -> DataFrame:
    """Extract each sale's dimension update: the natural key and a ``sent`` struct of attributes."""
    if table is DIM_DATE:
        sales = sales.withColumns(calendar_parts(table.key_field))
    order_cols = ["msg_offset", "arrival"]
    members = sales.select(*order_cols, *table.sources.values()).toDF(
        *order_cols, *table.sources
    )
    return members.select(
        table.key, *order_cols, struct(*table.attributes).alias("sent")
    )


def extract_product_updates(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Apply ``extract_member_updates`` to products, whose hash keys use ids from ``suppliers``.

    Sales are first deduplicated by article and supplier to keep the supplier join small. Each row
    has the attributes of the latest sale and the arrival number of the first.
    """
    fields = struct(*DIM_PRODUCT.message_fields)
    articles = sales.groupBy(_ARTICLE_KEY).agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min("arrival").alias("arrival"),
        max_by(fields, "arrival").alias("last"),
    )
    with_supplier_ids = with_member_ids(
        articles.select("*", "last.*"), {DIM_SUPPLIER: suppliers}
    )
    return extract_member_updates(with_supplier_ids, DIM_PRODUCT)


def build_upsert_rows(
    updates: DataFrame, table: StarTable, existing: DataFrame, allocation: IdAllocation
) -> DataFrame:
    """Return the rows to upsert into ``table``, one for each member in ``updates``.

    ``existing`` holds the key, id and ``created_at`` of stored members and may contain duplicates.
    A single aggregation selects the latest update and the existing id, and map-side aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    merged = (
        union_all([updates, existing])
        .groupBy(table.key)
        .agg(
            max_by("sent", "arrival").alias("sent"),
            F.min("arrival").alias("arrival"),
            F.min(table.id).alias(table.id),
            min_by("created_at", table.id).alias("created_at"),
        )
        .where(isnotnull("arrival"))
    )
    return allocation.fill_in(merged, table).select(
        table.id, table.key, "sent.*", "created_at"
    )


def merge_dimension(
    updates: DataFrame, table: StarTable, existing: DataFrame, allocation: IdAllocation
) -> DataFrame:
    """Return the full dimension after upserting ``updates``, with change metadata per member.

    The extra columns are ``outcome`` (``inserted``, ``updated`` or ``unchanged``), ``stored_id``
    (the id before the merge) and ``first_offset`` (the offset of the member's first update).
    """
    min_aggs = F.min("msg_offset").alias("first_offset"), F.min("arrival").alias(
        "first_arrival"
    )
    latest_updates = last_per_key(updates, [table.key], "arrival", *min_aggs)
    target = existing.select(
        table.key, table.id, "created_at", struct(*table.attributes).alias("stored")
    )
    outcome = (
        when(isnull(table.id), "inserted")
        .when(col("sent") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged = target.join(latest_updates, table.key, "full").withColumns(
        {
            "outcome": outcome,
            "stored_id": col(table.id),
            "arrival": col("first_arrival"),
            "final": ifnull("sent", "stored"),
        }
    )
    return allocation.fill_in(merged, table).select(
        table.id,
        table.key,
        "final.*",
        "created_at",
        "outcome",
        "stored_id",
        "first_offset",
    )


def build_new_facts(
    sales: DataFrame,
    dims: dict[StarTable, DataFrame],
    existing: DataFrame,
    allocation: IdAllocation,
) -> DataFrame:
    """Build a fact from the first sale of each event not in ``existing``, with ids from ``dims``.

    Each join may shuffle the sales, so rows are kept narrow: product and supplier ids are looked up
    once per article and added in a single join, and hash keys are encoded as binary.
    """
    event_key = FACT_SALES.key_field
    store_key = unhex(DIM_STORE.key).alias(DIM_STORE.key)
    product_ref = unhex(product_hash(*_ARTICLE_KEY)).alias("product_ref")
    emails = DIM_CUSTOMER.key_field, DIM_SELLER.key_field
    events = sales.select(
        *FACT_SALES.message_fields,
        *emails,
        store_key,
        product_ref,
        DIM_DATE.key_field,
        "arrival",
    )
    new_events = anti_join_keys(
        first_per_key(events, [event_key], "arrival"), existing.toDF(event_key)
    )

    other_dims = dims | {DIM_STORE: dims[DIM_STORE].select(store_key, DIM_STORE.id)}
    article_dims = {
        table: other_dims.pop(table) for table in (DIM_SUPPLIER, DIM_PRODUCT)
    }
    articles = with_member_ids(sales.select(_ARTICLE_KEY).distinct(), article_dims)
    product_lookup = materialize(
        articles.select(product_ref, DIM_SUPPLIER.id, DIM_PRODUCT.id)
    )
    facts = with_member_ids(
        new_events.join(product_lookup, "product_ref", "left"), other_dims
    )
    columns = allocation.id, *FACT_SALES.sources.values(), allocation.created_at
    return facts.select(*columns).toDF(*FACT_SALES.columns)
