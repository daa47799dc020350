"""Jobs for the reports on persons, prices and baskets, and for restoring the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import fresh_lake, read
from strata.plans import reports
from strata.plans.reports import PRODUCT_SALES_AT_SALE_PRICE_SQL, PRODUCTS_BOUGHT_TOGETHER_SQL, UNIFIED_CUSTOMER_LTV_SQL
from strata.plans.restore import RESTORE_SOURCE_SQL as RESTORE_SOURCE_TABLES_SQL, restore_source
from strata.schemas import KEYS

__all__ = ["PRODUCTS_BOUGHT_TOGETHER_SQL", "PRODUCT_SALES_AT_SALE_PRICE_SQL", "RESTORE_SOURCE_TABLES_SQL", "UNIFIED_CUSTOMER_LTV_SQL",
           "product_sales_at_sale_price", "products_bought_together", "restore_source_tables", "unified_customer_ltv"]


def _bronze(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read(spark, tables_dir, f"bronze_{name}") for name in names]


def product_sales_at_sale_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product at the prices in force when they were sold."""
    return reports.product_sales_at_sale_price(*_bronze(spark, tables_dir, "order_items", "orders", "products"))


def unified_customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per person, over all accounts linked by shared emails."""
    return reports.unified_customer_ltv(*_bronze(spark, tables_dir, "customers", "orders"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders hold each two products, for recommendations."""
    return reports.products_bought_together(*_bronze(spark, tables_dir, "order_items", "orders", "products"))


def restore_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four source tables from bronze; returns the rows that break a constraint and why."""
    return restore_source(dict(zip(KEYS, _bronze(spark, tables_dir, *KEYS))), fresh_lake(spark))
