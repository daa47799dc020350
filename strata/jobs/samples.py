"""Jobs that generate sample source data shaped like the given source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import RUN_TS, fresh_lake, read, scratch_path
from strata.operators import generate

SEED = 42


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """400 repeatable sample customers shaped like the source table."""
    schema = read(spark, tables_dir, "src_customers").schema
    return generate.generate_customers(spark, 400, SEED, RUN_TS, schema)


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200 repeatable sample products shaped like the source table."""
    schema = read(spark, tables_dir, "src_products").schema
    return generate.generate_products(spark, 200, SEED, RUN_TS, schema)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """800 repeatable sample orders of 400 customers, shaped like the source table."""
    schema = read(spark, tables_dir, "src_orders").schema
    return generate.generate_orders(spark, 800, 400, SEED, RUN_TS, schema)


def generate_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2000 repeatable sample items of 800 orders and 200 products, shaped like the source table."""
    schema = read(spark, tables_dir, "src_order_items").schema
    return generate.generate_order_items(spark, 2000, 800, 200, SEED, RUN_TS, schema)


def sample_data_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a consistent four-table source, parents first; returns the row counts."""
    schemas = {name: read(spark, tables_dir, f"src_{name}").schema
               for name in ("customers", "products", "orders", "order_items")}
    lake = fresh_lake(spark)
    return generate.generate_source(spark, scratch_path(spark, lake, "sample_source"), seed=SEED, run_ts=RUN_TS,
                                    schemas=schemas)


SAMPLE_DATA_GENERATE_SQL = ("SELECT * FROM (VALUES ('customers', 400), ('products', 200), ('orders', 800), "
                            "('order_items', 2000)) AS t(table_name, row_count)")
