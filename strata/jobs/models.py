"""Jobs for the silver and gold models, their current-version and as-of variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.time import parse_instant
from strata.jobs.common import read
from strata.jobs.reads import AS_OF
from strata.operators.versions import latest_version, read_as_of
from strata.plans import gold, silver
from strata.schemas import KEYS


def _bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read(spark, tables_dir, f"bronze_{name}")


def _current(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return latest_version(_bronze(spark, tables_dir, name), KEYS[name])


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze customers with usable emails, cleaned, rows that become equal removed."""
    return silver.silver_customers(_bronze(spark, tables_dir, "customers"))


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a positive amount, paired with every bronze row of their customer."""
    return silver.silver_orders(_bronze(spark, tables_dir, "orders"), _bronze(spark, tables_dir, "customers"))


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze products with a positive price, name cleaned, rows that become equal removed."""
    return silver.silver_products(_bronze(spark, tables_dir, "products"))


def silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with a positive quantity with their order's customer, product name and line cost."""
    return silver.silver_order_items(_bronze(spark, tables_dir, "order_items"), _bronze(spark, tables_dir, "orders"),
                                     _bronze(spark, tables_dir, "products"))


def gold_customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per cleaned customer, computed from bronze without building the pairs."""
    return gold.gold_customer_ltv_from_bronze(_bronze(spark, tables_dir, "customers"),
                                              _bronze(spark, tables_dir, "orders"))


def gold_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per cleaned product, computed from bronze without building the pairs."""
    return gold.gold_product_sales_from_bronze(_bronze(spark, tables_dir, "products"),
                                               _bronze(spark, tables_dir, "orders"),
                                               _bronze(spark, tables_dir, "order_items"))


def gold_daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, total and exact mean value per order date, from bronze."""
    return gold.gold_daily_sales_from_bronze(_bronze(spark, tables_dir, "orders"),
                                             _bronze(spark, tables_dir, "customers"))


def gold_customer_ltv_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value from the current version of every customer and order."""
    return gold.gold_customer_ltv_from_bronze(_current(spark, tables_dir, "customers"),
                                              _current(spark, tables_dir, "orders"))


def gold_product_sales_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales from the current version of every product, order and item."""
    return gold.gold_product_sales_from_bronze(_current(spark, tables_dir, "products"),
                                               _current(spark, tables_dir, "orders"),
                                               _current(spark, tables_dir, "order_items"))


def gold_daily_sales_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales from the current version of every order and customer."""
    return gold.gold_daily_sales_from_bronze(_current(spark, tables_dir, "orders"),
                                             _current(spark, tables_dir, "customers"))


def as_of_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales report as it would have been built right after a past load."""
    ts = parse_instant(AS_OF)
    return gold.gold_daily_sales_from_bronze(read_as_of(_bronze(spark, tables_dir, "orders"), ts),
                                             read_as_of(_bronze(spark, tables_dir, "customers"), ts))


# ---- reference statements (DuckDB) ---------------------------------------------------

def _latest_sql(table: str, key: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC) AS rn FROM bronze_{table}) WHERE rn = 1")


def _over(replacements: dict[str, str], statement: str) -> str:
    """Run ``statement`` with bronze tables replaced by the given queries."""
    outer = ", ".join(f"r_{name} AS ({sql})" for name, sql in replacements.items())
    inner = ", ".join(f"bronze_{name} AS (SELECT * FROM r_{name})" for name in replacements)
    return f"WITH {outer} SELECT * FROM (WITH {inner} SELECT * FROM ({statement}))"


SILVER_CUSTOMERS_SQL = silver.SILVER_CUSTOMERS_SQL
SILVER_ORDERS_SQL = silver.SILVER_ORDERS_SQL
SILVER_PRODUCTS_SQL = silver.SILVER_PRODUCTS_SQL
SILVER_ORDER_ITEMS_SQL = silver.SILVER_ORDER_ITEMS_SQL
GOLD_CUSTOMER_LTV_SQL = gold.GOLD_CUSTOMER_LTV_SQL
GOLD_PRODUCT_SALES_SQL = gold.GOLD_PRODUCT_SALES_SQL
GOLD_DAILY_SALES_SUMMARY_SQL = gold.GOLD_DAILY_SALES_SUMMARY_SQL

GOLD_CUSTOMER_LTV_CURRENT_SQL = _over(
    {"customers": _latest_sql("customers", "customer_id"), "orders": _latest_sql("orders", "order_id")},
    gold.GOLD_CUSTOMER_LTV_SQL)
GOLD_PRODUCT_SALES_CURRENT_SQL = _over(
    {"products": _latest_sql("products", "product_id"), "orders": _latest_sql("orders", "order_id"),
     "order_items": _latest_sql("order_items", "order_item_id")},
    gold.GOLD_PRODUCT_SALES_SQL)
GOLD_DAILY_SALES_CURRENT_SQL = _over(
    {"customers": _latest_sql("customers", "customer_id"), "orders": _latest_sql("orders", "order_id")},
    gold.GOLD_DAILY_SALES_SUMMARY_SQL)
AS_OF_DAILY_SALES_SQL = _over(
    {name: f"SELECT * FROM bronze_{name} WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-03-01 02:05:00+00'"
     for name in ("customers", "orders")},
    gold.GOLD_DAILY_SALES_SUMMARY_SQL)


# ---- current-version silver models and a past report -------------------------------

def silver_customers_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_customers over the latest version of every customer."""
    return silver.silver_customers(_current(spark, tables_dir, "customers"))


def silver_orders_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_orders over the latest version of every order and customer."""
    return silver.silver_orders(_current(spark, tables_dir, "orders"), _current(spark, tables_dir, "customers"))


def silver_products_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_products over the latest version of every product."""
    return silver.silver_products(_current(spark, tables_dir, "products"))


def silver_order_items_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_order_items over the latest version of every item, order and product."""
    return silver.silver_order_items(_current(spark, tables_dir, "order_items"),
                                     _current(spark, tables_dir, "orders"), _current(spark, tables_dir, "products"))


def gold_customer_ltv_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lifetime value as it would have been built right after a past load."""
    ts = parse_instant(AS_OF)
    return gold.gold_customer_ltv_from_bronze(read_as_of(_bronze(spark, tables_dir, "customers"), ts),
                                              read_as_of(_bronze(spark, tables_dir, "orders"), ts))


_LATEST = {"customers": _latest_sql("customers", "customer_id"), "orders": _latest_sql("orders", "order_id"),
           "products": _latest_sql("products", "product_id"),
           "order_items": _latest_sql("order_items", "order_item_id")}
SILVER_CUSTOMERS_CURRENT_SQL = _over({"customers": _LATEST["customers"]}, silver.SILVER_CUSTOMERS_SQL)
SILVER_ORDERS_CURRENT_SQL = _over({k: _LATEST[k] for k in ("customers", "orders")}, silver.SILVER_ORDERS_SQL)
SILVER_PRODUCTS_CURRENT_SQL = _over({"products": _LATEST["products"]}, silver.SILVER_PRODUCTS_SQL)
SILVER_ORDER_ITEMS_CURRENT_SQL = _over({k: _LATEST[k] for k in ("order_items", "orders", "products")},
                                       silver.SILVER_ORDER_ITEMS_SQL)
GOLD_CUSTOMER_LTV_AS_OF_SQL = _over(
    {name: f"SELECT * FROM bronze_{name} WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-03-01 02:05:00+00'"
     for name in ("customers", "orders")},
    gold.GOLD_CUSTOMER_LTV_SQL)
