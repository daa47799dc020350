"""Read-only jobs: scans, projections, filters, joins, aggregates and string functions.

Every job reads only the columns it needs; Spark prunes the Parquet scan to
them and pushes the filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import exact_mean
from strata.functions.text import code_points, strip_whitespace, unicode_lower
from strata.functions.time import parse_instant
from strata.jobs.common import RUN_TS, SOURCE_SCHEMA_NAME, read, tables
from strata.operators.approx import approx_distinct_per_group, approx_quantiles
from strata.operators.versions import latest_version as latest_version_op
from strata.operators.versions import read_as_of as read_as_of_op
from strata.plans.ingest import stamp
from strata.plans.silver import lower_sql, strip_sql, usable_email
from strata.sources.discovery import discover_tables

INCREMENTAL_SINCE = "2025-06-01 00:00:00"
AS_OF = "2025-03-01 02:05:00"


def source_full_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole source table with its declared types, every value unchanged."""
    return read(spark, tables_dir, "src_customers")


def source_incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows changed strictly after a time; the filter reaches the scan."""
    return tables(spark, tables_dir).read_changed("src_orders", parse_instant(INCREMENTAL_SINCE))


def source_table_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of the shop schema from the source's own listing."""
    return discover_tables(tables(spark, tables_dir).listing(), SOURCE_SCHEMA_NAME)


def ingestion_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source order with the load time as its last column."""
    return stamp(read(spark, tables_dir, "src_orders"), parse_instant(RUN_TS))


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select and rename columns: quantity becomes units."""
    return read(spark, tables_dir, "src_order_items").select(
        "order_item_id", "order_id", "product_id", F.col("quantity").alias("units"))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze customers whose email is present (empty or blank emails are kept)."""
    return read(spark, tables_dir, "bronze_customers").where(F.col("email").isNotNull())


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders with a strictly positive amount."""
    return read(spark, tables_dir, "bronze_orders").where(F.col("amount") > 0)


def filter_conjunction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email present and longer than five code points, untrimmed."""
    return read(spark, tables_dir, "bronze_customers").where(usable_email())


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's raw name (inner join on customer_id)."""
    orders = read(spark, tables_dir, "src_orders").select("order_id", "customer_id", "amount")
    names = read(spark, tables_dir, "src_customers").select("customer_id", F.col("name").alias("customer_name"))
    return orders.join(names, "customer_id", "inner").select("order_id", "customer_id", "amount", "customer_name")


def join_multiway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item with its order's customer and its product's raw name and price."""
    items = read(spark, tables_dir, "src_order_items").select("order_item_id", "order_id", "product_id", "quantity")
    orders = read(spark, tables_dir, "src_orders").select("order_id", "customer_id")
    products = read(spark, tables_dir, "src_products").select(
        "product_id", F.col("name").alias("product_name"), "price")
    return (items.join(orders, "order_id", "inner").join(products, "product_id", "inner")
            .select("order_item_id", "order_id", "customer_id", "product_id", "product_name", "quantity", "price"))


def select_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer_id, name, email) of the bronze log; NULLs compare equal."""
    return read(spark, tables_dir, "bronze_customers").select("customer_id", "name", "email").distinct()


def group_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer; NULL customers form one group."""
    return read(spark, tables_dir, "src_orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"))


def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per product; NULL products form one group."""
    return read(spark, tables_dir, "src_order_items").groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"))


def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values per order date, not distinct ones."""
    return read(spark, tables_dir, "src_orders").groupBy("order_date").agg(
        F.count("order_id").alias("order_count"), F.count("customer_id").alias("customer_count"))


def agg_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order date per customer; NULL customers form one group."""
    return read(spark, tables_dir, "src_orders").groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount per day, exact to the cent (one rounding, halves away from zero)."""
    per_day = read(spark, tables_dir, "src_orders").groupBy("order_date").agg(
        F.sum("amount").alias("s"), F.count("amount").alias("n"))
    return per_day.select("order_date", exact_mean(F.col("s"), F.col("n")).alias("avg_amount"))


def str_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names under full Unicode lower-casing."""
    return read(spark, tables_dir, "src_products").select("product_id", unicode_lower("name").alias("lower_name"))


def str_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names without leading and trailing white space."""
    return read(spark, tables_dir, "src_customers").select(
        "customer_id", strip_whitespace("name").alias("trimmed_name"))


def str_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of each raw email."""
    return read(spark, tables_dir, "src_customers").select(
        "customer_id", code_points("email").alias("email_length"))


def decimal_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line cost = quantity x the product's price, exact (decimal(21,2))."""
    items = read(spark, tables_dir, "src_order_items").select("order_item_id", "product_id", "quantity")
    prices = read(spark, tables_dir, "src_products").select("product_id", "price")
    return items.join(prices, "product_id", "inner").select(
        "order_item_id", (F.col("quantity") * F.col("price")).alias("line_cost"))


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every customer in the bronze log."""
    return latest_version_op(read(spark, tables_dir, "bronze_customers"), "customer_id")


def read_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders as they stood right after the load of 2025-03-01 02:05 UTC."""
    return read_as_of_op(read(spark, tables_dir, "bronze_orders"), parse_instant(AS_OF))


def approx_daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customers per order date (HyperLogLog++)."""
    return approx_distinct_per_group(read(spark, tables_dir, "src_orders"), "order_date", "customer_id", "buyers")


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive order amounts."""
    valid = read(spark, tables_dir, "src_orders").where(F.col("amount") > 0)
    return approx_quantiles(valid, "amount", [0.5, 0.9, 0.99], value_name="amount")


# ---- reference statements (DuckDB, over the folder's tables as views) ----------------

_RUN_TS_SQL = "TIMESTAMPTZ '2025-07-01 02:00:00+00'"

SOURCE_FULL_SCAN_SQL = "SELECT * FROM src_customers"
SOURCE_INCREMENTAL_SCAN_SQL = "SELECT * FROM src_orders WHERE updated_at > TIMESTAMP '2025-06-01 00:00:00'"
SOURCE_TABLE_DISCOVERY_SQL = "SELECT table_name, table_type FROM source_catalog WHERE table_schema = 'shop'"
INGESTION_STAMP_SQL = f"SELECT *, {_RUN_TS_SQL} AS ingestion_timestamp FROM src_orders"
PROJECT_ALIAS_SQL = "SELECT order_item_id, order_id, product_id, quantity AS units FROM src_order_items"
FILTER_NOT_NULL_SQL = "SELECT * FROM bronze_customers WHERE email IS NOT NULL"
FILTER_POSITIVE_SQL = "SELECT * FROM bronze_orders WHERE amount > 0"
FILTER_CONJUNCTION_SQL = "SELECT * FROM bronze_customers WHERE email IS NOT NULL AND length(email) > 5"
JOIN_INNER_SQL = """
SELECT o.order_id, o.customer_id, o.amount, c.name AS customer_name
FROM src_orders o JOIN src_customers c ON o.customer_id = c.customer_id
"""
JOIN_MULTIWAY_SQL = """
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, p.name AS product_name, i.quantity, p.price
FROM src_order_items i JOIN src_orders o ON i.order_id = o.order_id JOIN src_products p ON i.product_id = p.product_id
"""
SELECT_DISTINCT_SQL = "SELECT DISTINCT customer_id, name, email FROM bronze_customers"
GROUP_BY_SQL = "SELECT customer_id, COUNT(*) AS order_rows FROM src_orders GROUP BY customer_id"
AGG_SUM_SQL = ("SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM src_order_items "
               "GROUP BY product_id")
AGG_COUNT_SQL = ("SELECT order_date, COUNT(order_id) AS order_count, COUNT(customer_id) AS customer_count "
                 "FROM src_orders GROUP BY order_date")
AGG_MIN_MAX_SQL = ("SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date "
                   "FROM src_orders GROUP BY customer_id")
AGG_AVG_SQL = """
SELECT order_date, CASE WHEN COUNT(amount) > 0 THEN
  CAST(sign(CAST(SUM(amount) * 100 AS HUGEINT))
       * ((2 * abs(CAST(SUM(amount) * 100 AS HUGEINT)) + COUNT(amount)) // (2 * COUNT(amount))) / 100
       AS DECIMAL(10,2)) END AS avg_amount
FROM src_orders GROUP BY order_date
"""
STR_LENGTH_SQL = "SELECT customer_id, CAST(length(email) AS INTEGER) AS email_length FROM src_customers"
DECIMAL_MULTIPLY_SQL = """
SELECT i.order_item_id, CAST(i.quantity * p.price AS DECIMAL(21,2)) AS line_cost
FROM src_order_items i JOIN src_products p ON i.product_id = p.product_id
"""
LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC) AS rn
  FROM bronze_customers) WHERE rn = 1
"""
READ_AS_OF_SQL = "SELECT * FROM bronze_orders WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-03-01 02:05:00+00'"
STR_LOWER_SQL = f"SELECT product_id, {lower_sql('name')} AS lower_name FROM src_products"
STR_TRIM_SQL = f"SELECT customer_id, {strip_sql('name')} AS trimmed_name FROM src_customers"
