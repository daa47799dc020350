"""Declared schemas of the operational source and the lake's demo tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
AUDIT_COLUMNS = ("created_at", "updated_at")
CHANGE_COLUMN = "updated_at"
STAMP_COLUMN = "ingestion_timestamp"


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_AUDIT = (("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()))

# Source tables of the shop database, as declared there. Only the key is
# guaranteed non-NULL, but every column is nullable in what Spark reads.
CUSTOMERS = _schema(("customer_id", LongType()), ("name", StringType()), ("email", StringType()), *_AUDIT)
PRODUCTS = _schema(
    ("product_id", LongType()), ("name", StringType()), ("description", StringType()), ("price", MONEY), *_AUDIT
)
ORDERS = _schema(
    ("order_id", LongType()), ("customer_id", LongType()), ("order_date", DateType()), ("amount", MONEY), *_AUDIT
)
ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    *_AUDIT,
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Primary key of each source table.
KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}

# Foreign keys of the source: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

# Text columns that hold at most LONGEST_TEXT code points, and columns without repeated values.
LONGEST_TEXT = 255
BOUNDED_TEXT = {"customers": ("name", "email"), "products": ("name",)}
UNIQUE = {"customers": ("email",)}

# The demo product table the lake ships with (gold.test_table, silver.products).
DEMO_PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("available", BooleanType()),
)


def bronze_schema(source: StructType) -> StructType:
    """A bronze table's schema: the source columns then the load stamp."""
    return StructType(list(source.fields) + [StructField(STAMP_COLUMN, TimestampType(), True)])
