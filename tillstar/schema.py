"""Schemas for the flat sale record and the seven star schema tables it is loaded into."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import StringType, StructField, StructType

# Sale record fields, as named in CSV headers and JSON messages.
RECORD_FIELDS = tuple("""
    id
    customer_email customer_first_name customer_last_name customer_age customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed pet_category
    seller_email seller_first_name seller_last_name seller_country seller_postal_code
    store_name store_location store_city store_state store_country store_phone store_email
    supplier_name supplier_contact supplier_email supplier_phone supplier_address supplier_city
    supplier_country
    product_name product_category product_price product_quantity product_weight product_color
    product_size product_brand product_material product_description product_rating
    product_reviews product_release_date product_expiry_date
    sale_date sale_quantity sale_total_price
    """.split())
LINEAGE_FIELDS = ("_event_id", "_source_file")
MESSAGE_FIELDS = LINEAGE_FIELDS + RECORD_FIELDS

# Non-string fields and their column types in the star schema.
NUMBER_TYPES = {
    "id": "bigint",
    "customer_age": "int",
    "product_price": "decimal(12,2)",
    "product_quantity": "int",
    "product_weight": "decimal(12,2)",
    "product_rating": "decimal(4,2)",
    "product_reviews": "int",
    "sale_quantity": "int",
    "sale_total_price": "decimal(12,2)",
}
DATE_FIELDS = ("product_release_date", "product_expiry_date", "sale_date")

# Fields derived during the load: sale date parts and dimension surrogate keys.
CALENDAR_FIELDS = ("day_num", "month_num", "year_num", "quarter_num", "day_of_week_num")
MEMBER_IDS = (
    "customer_id",
    "seller_id",
    "store_id",
    "product_id",
    "supplier_id",
    "sale_date_id",
)

# Natural key fields for stores, suppliers and articles, in the order they are hashed.
STORE_IDENTITY = (
    "store_name",
    "store_email",
    "store_phone",
    "store_city",
    "store_country",
    "store_location",
    "store_state",
)
SUPPLIER_IDENTITY = (
    "supplier_name",
    "supplier_email",
    "supplier_phone",
    "supplier_city",
)
ARTICLE_IDENTITY = (
    "product_name",
    "product_category",
    "product_brand",
    "product_color",
    "product_size",
    "product_material",
)

RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in RECORD_FIELDS])
TOPIC_SCHEMA = "msg_offset bigint, published_at timestamp_ntz, payload string"
FILE_ARCHIVE_SCHEMA = "file_name string, modified_at timestamp_ntz, content string"

_FIELD_TYPES = (
    NUMBER_TYPES
    | dict.fromkeys(DATE_FIELDS, "date")
    | dict.fromkeys(CALENDAR_FIELDS, "int")
    | dict.fromkeys(MEMBER_IDS, "bigint")
)


@dataclass(frozen=True, eq=False)
class StarTable:
    """A star schema table with a surrogate ``id``, natural ``key``, attributes and ``created_at``.

    ``sources`` maps the key column and each attribute, in column order, to its source field in
    the sale record.
    """

    name: str
    id: str
    key: str
    sources: dict[str, str]

    @property
    def noun(self) -> str:
        """The entity name, such as ``customer``, ``date`` or ``fact``."""
        return self.id.removesuffix("_id")

    @property
    def key_field(self) -> str:
        """The source field that holds the natural key."""
        return self.sources[self.key]

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.sources if column != self.key]

    @property
    def message_fields(self) -> list[str]:
        """The source fields read directly from a message, excluding derived fields."""
        return [field for field in self.sources.values() if field in MESSAGE_FIELDS]

    @property
    def column_types(self) -> dict[str, str]:
        """A mapping of column names to data types, in column order."""
        types = {
            name: _FIELD_TYPES.get(field, "string")
            for name, field in self.sources.items()
        }
        return {self.id: "bigint", **types, "created_at": "timestamp_ntz"}

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {type_}" for name, type_ in self.column_types.items())


class ForeignKey(NamedTuple):
    """A column of ``child`` that references the surrogate key of ``parent``."""

    child: StarTable
    column: str
    parent: StarTable


def _build_source_mapping(*columns: str, prefix: str = "") -> dict[str, str]:
    return {column: prefix + column for column in columns}


DIM_CUSTOMER = StarTable(
    name="dim_customer",
    id="customer_id",
    key="customer_email",
    sources={
        **_build_source_mapping("customer_email"),
        **_build_source_mapping(
            "first_name",
            "last_name",
            "age",
            "country",
            "postal_code",
            prefix="customer_",
        ),
        **_build_source_mapping(
            "pet_type", "pet_name", "pet_breed", prefix="customer_"
        ),
        **_build_source_mapping("pet_category"),
    },
)
DIM_SELLER = StarTable(
    name="dim_seller",
    id="seller_id",
    key="seller_email",
    sources={
        **_build_source_mapping("seller_email"),
        **_build_source_mapping(
            "first_name", "last_name", "country", "postal_code", prefix="seller_"
        ),
    },
)
DIM_STORE = StarTable(
    name="dim_store",
    id="store_id",
    key="store_key",
    sources={
        **_build_source_mapping("store_key", "store_name"),
        **_build_source_mapping(
            "location", "city", "state", "country", "phone", "email", prefix="store_"
        ),
    },
)
DIM_SUPPLIER = StarTable(
    name="dim_supplier",
    id="supplier_id",
    key="supplier_key",
    sources={
        **_build_source_mapping("supplier_key", "supplier_name"),
        "contact_name": "supplier_contact",
        **_build_source_mapping(
            "email", "phone", "address", "city", "country", prefix="supplier_"
        ),
    },
)
DIM_PRODUCT = StarTable(
    name="dim_product",
    id="product_id",
    key="product_key",
    sources={
        **_build_source_mapping("product_key", "product_name"),
        **_build_source_mapping(
            "category",
            "price",
            "quantity",
            "weight",
            "color",
            "size",
            prefix="product_",
        ),
        **_build_source_mapping(
            "brand", "material", "description", "rating", "reviews", prefix="product_"
        ),
        **_build_source_mapping("release_date", "expiry_date", prefix="product_"),
        **_build_source_mapping("supplier_id"),
    },
)
DIM_DATE = StarTable(
    name="dim_date",
    id="date_id",
    key="full_date",
    sources={"full_date": "sale_date", **_build_source_mapping(*CALENDAR_FIELDS)},
)
FACT_SALES = StarTable(
    name="fact_sales",
    id="fact_id",
    key="event_id",
    sources={
        "event_id": "_event_id",
        "source_file": "_source_file",
        "source_row_id": "id",
        **_build_source_mapping(*MEMBER_IDS, "sale_quantity", "sale_total_price"),
    },
)

DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIM_PRODUCT, DIM_DATE)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)

# Supplier precedes product because the product's natural key hash includes the supplier id.
FACT_FOREIGN_KEYS = (
    ForeignKey(FACT_SALES, "customer_id", DIM_CUSTOMER),
    ForeignKey(FACT_SALES, "seller_id", DIM_SELLER),
    ForeignKey(FACT_SALES, "store_id", DIM_STORE),
    ForeignKey(FACT_SALES, "supplier_id", DIM_SUPPLIER),
    ForeignKey(FACT_SALES, "product_id", DIM_PRODUCT),
    ForeignKey(FACT_SALES, "sale_date_id", DIM_DATE),
)
FOREIGN_KEYS = (
    ForeignKey(DIM_PRODUCT, "supplier_id", DIM_SUPPLIER),
    *FACT_FOREIGN_KEYS,
)
