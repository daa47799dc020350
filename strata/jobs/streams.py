"""Streaming jobs over the folder's tables, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import fresh_lake, read, stream_checkpoint, tables
from strata.streaming.bronze_ingest import run_bronze_ingest
from strata.plans.gold import GOLD_DAILY_SALES_SUMMARY_SQL
from strata.streaming.daily_sales import run_daily_sales_stream


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the source order items, read as arriving files, into bronze.order_items."""
    arriving = tables(spark, tables_dir).read_stream("src_order_items")
    return run_bronze_ingest(arriving, fresh_lake(spark), "order_items", stream_checkpoint(spark, "bronze_order_items"))


def stream_daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily sales summary current as bronze orders stream in."""
    lake = fresh_lake(spark)
    orders = tables(spark, tables_dir).read_stream("bronze_orders")
    return run_daily_sales_stream(orders, read(spark, tables_dir, "bronze_customers"), lake, "gold",
                                  "gold_daily_sales_summary", stream_checkpoint(spark, "daily_sales"),
                                  order_history=read(spark, tables_dir, "bronze_orders"))


# The stream's final summary equals the batch report over the same tables.
STREAM_DAILY_SALES_SUMMARY_SQL = GOLD_DAILY_SALES_SUMMARY_SQL
