"""Distributed, repeatable sample data for the shop source.

Rows come from ``spark.range`` and every value is drawn from a 64-bit hash of
(seed, column, row id). A row therefore depends only on the seed and its id,
never on partitioning or the number of workers, and any slice of ids can be
generated on its own. Foreign keys are drawn from 1..n of the parent table, so
every reference resolves when the parents were generated with that n.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.time import now_utc, parse_instant
from strata.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from strata.session import configure

EPOCH_START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Given names and family names for invented customers.
FIRST_NAMES = [
    "Ada", "Bruno", "Chioma", "Dmitri", "Elena", "Farid", "Grace", "Hiro", "Ingrid", "Jamal",
    "Keiko", "Liam", "Mariana", "Nikhil", "Olga", "Pedro", "Quinn", "Rosa", "Sanjay", "Tessa",
    "Umar", "Valeria", "Wei", "Ximena", "Yusuf", "Zoe",
]
LAST_NAMES = [
    "Abbott", "Banerjee", "Castillo", "Dubois", "Eriksen", "Fischer", "Garcia", "Haddad", "Ivanova",
    "Jensen", "Kowalski", "Lopez", "Moreau", "Nakamura", "Okafor", "Petrov", "Quintero", "Rossi",
    "Schmidt", "Tanaka", "Usman", "Varga", "Walsh", "Xu", "Yilmaz", "Zhang",
]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example"]
# Words for product names and descriptions.
WORDS = [
    "amber", "basket", "candle", "drift", "ember", "fable", "garden", "harbor", "island", "jasper",
    "kettle", "lantern", "meadow", "nimbus", "orchard", "pebble", "quartz", "river", "saddle", "timber",
    "umbra", "velvet", "willow", "yarrow", "zephyr", "sturdy", "bright", "gentle", "classic", "compact",
]


def _draw(seed: int, tag: str, modulus: int | Column) -> Column:
    """A value in [0, modulus) drawn from (seed, tag, id); independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("id")), modulus if isinstance(modulus, Column)
                  else F.lit(modulus))


def _pick(seed: int, tag: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (_draw(seed, tag, len(words)) + 1).cast("int"))


def _timestamp_between(seed: int, tag: str, start: dt.datetime, end: dt.datetime) -> Column:
    span = max(int((end - start).total_seconds()), 1)
    seconds = F.lit(int(start.timestamp())) + _draw(seed, tag, span)
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    configure(spark)  # UTC session: seconds map to wall times exactly
    return spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)


def _shape(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def generate_customers(spark: SparkSession, n: int = 400, seed: int = 0, run_ts: dt.datetime | str | None = None,
                       schema: StructType = CUSTOMERS, partitions: int | None = None) -> DataFrame:
    """Customers 1..n with invented names and unique emails (the id makes them unique)."""
    end = parse_instant(run_ts) if run_ts else now_utc()
    first, last = _pick(seed, "first", FIRST_NAMES), _pick(seed, "last", LAST_NAMES)
    df = _ids(spark, n, partitions).select(
        F.col("id").alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("id").cast("string"), F.lit("@"),
                 _pick(seed, "domain", EMAIL_DOMAINS)).alias("email"),
        _timestamp_between(seed, "created", EPOCH_START, end).alias("created_at"),
        _timestamp_between(seed, "updated", EPOCH_START, end).alias("updated_at"),
    )
    return _shape(df, schema)


def generate_products(spark: SparkSession, n: int = 200, seed: int = 0, run_ts: dt.datetime | str | None = None,
                      schema: StructType = PRODUCTS, partitions: int | None = None) -> DataFrame:
    """Products 1..n: one capitalised word (not unique), a text of at most 200
    characters, a price from 10.00 to 100.00 in whole cents."""
    end = parse_instant(run_ts) if run_ts else now_utc()
    words = [_pick(seed, f"desc{i}", WORDS) for i in range(24)]
    length = _draw(seed, "desc_len", 24) + 1
    description = F.concat_ws(" ", F.slice(F.array(*words), 1, length.cast("int")))
    df = _ids(spark, n, partitions).select(
        F.col("id").alias("product_id"),
        F.initcap(_pick(seed, "name", WORDS)).alias("name"),
        F.substring(F.initcap(description), 1, 200).alias("description"),
        ((F.lit(1000) + _draw(seed, "price", 9001)) / 100).cast("decimal(10,2)").alias("price"),
        _timestamp_between(seed, "created", EPOCH_START, end).alias("created_at"),
        _timestamp_between(seed, "updated", EPOCH_START, end).alias("updated_at"),
    )
    return _shape(df, schema)


def generate_orders(spark: SparkSession, n: int = 800, n_customers: int = 400, seed: int = 0,
                    run_ts: dt.datetime | str | None = None, schema: StructType = ORDERS,
                    partitions: int | None = None) -> DataFrame:
    """Orders 1..n of customers drawn uniformly from 1..n_customers; a date from
    2020-01-01 to the run date; an amount from 20.00 to 500.00 in whole cents."""
    end = parse_instant(run_ts) if run_ts else now_utc()
    days = (end.date() - EPOCH_START.date()).days + 1
    df = _ids(spark, n, partitions).select(
        F.col("id").alias("order_id"),
        (_draw(seed, "customer", n_customers) + 1).alias("customer_id"),
        F.date_add(F.lit(EPOCH_START.date()), _draw(seed, "date", days).cast("int")).alias("order_date"),
        ((F.lit(2000) + _draw(seed, "amount", 48001)) / 100).cast("decimal(10,2)").alias("amount"),
        _timestamp_between(seed, "created", EPOCH_START, end).alias("created_at"),
        _timestamp_between(seed, "updated", EPOCH_START, end).alias("updated_at"),
    )
    return _shape(df, schema)


def generate_order_items(spark: SparkSession, n: int = 2000, n_orders: int = 800, n_products: int = 200,
                         seed: int = 0, run_ts: dt.datetime | str | None = None, schema: StructType = ORDER_ITEMS,
                         partitions: int | None = None) -> DataFrame:
    """Order items 1..n of orders drawn from 1..n_orders and products from
    1..n_products, with a quantity from 1 to 10."""
    end = parse_instant(run_ts) if run_ts else now_utc()
    df = _ids(spark, n, partitions).select(
        F.col("id").alias("order_item_id"),
        (_draw(seed, "order", n_orders) + 1).alias("order_id"),
        (_draw(seed, "product", n_products) + 1).alias("product_id"),
        (_draw(seed, "quantity", 10) + 1).alias("quantity"),
        _timestamp_between(seed, "created", EPOCH_START, end).alias("created_at"),
        _timestamp_between(seed, "updated", EPOCH_START, end).alias("updated_at"),
    )
    return _shape(df, schema)


def generate_source(spark: SparkSession, path: str, seed: int = 0, customers: int = 400, products: int = 200,
                    orders: int = 800, order_items: int = 2000, run_ts: dt.datetime | str | None = None,
                    schemas: dict[str, StructType] | None = None, prefix: str = "src_") -> DataFrame:
    """Write a consistent source data set as a Parquet folder (parents before
    children) readable by :class:`strata.sources.ParquetSource`.

    Returns (table_name, row_count) counted from the written files.
    """
    schemas = schemas or {}
    run_ts = parse_instant(run_ts) if run_ts else now_utc()
    tables = [
        ("customers", generate_customers(spark, customers, seed, run_ts, schemas.get("customers", CUSTOMERS))),
        ("products", generate_products(spark, products, seed, run_ts, schemas.get("products", PRODUCTS))),
        ("orders", generate_orders(spark, orders, customers, seed, run_ts, schemas.get("orders", ORDERS))),
        ("order_items", generate_order_items(spark, order_items, orders, products, seed, run_ts,
                                             schemas.get("order_items", ORDER_ITEMS))),
    ]
    counts = None
    for name, df in tables:
        target = f"{path.rstrip('/')}/{prefix}{name}.parquet"
        df.write.mode("errorifexists").parquet(target)
        written = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = written if counts is None else counts.unionByName(written)
    return counts
