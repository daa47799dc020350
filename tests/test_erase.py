"""Erased names are gone from every stored file, and sales figures stay."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.jobs.common import read, stage_bronze, tables
from strata.plans.erase import erase_customers
from strata.plans.pipeline import BRONZE_TABLES, bronze_inputs, build_gold_tables, build_silver_tables
from strata.sinks.lake import Lake
from tests.conftest import data_dir


def stored_rows(lake, table):
    return sorted(map(repr, lake.read("gold", table).collect()))


def written(root):
    return {os.path.join(d, f) for d, _, files in os.walk(root.removeprefix("file:")) for f in files if f.endswith(".parquet")}


def test_no_stored_file_has_an_erased_name(spark):
    lake = Lake.isolated(spark)
    given = tables(spark, data_dir("sf0.001"))
    stage_bronze(lake, given, BRONZE_TABLES)
    for _ in range(2):  # a rerun replaces the tables and leaves earlier versions
        build_silver_tables(lake, bronze_inputs(lake))
        build_gold_tables(lake)
    sales, daily = stored_rows(lake, "gold_product_sales"), stored_rows(lake, "gold_daily_sales_summary")
    ids = [r[0] for r in read(spark, data_dir("sf0.001"), "bronze_customers").where("name is not null and length(email) > 5")
           .select("customer_id").distinct().orderBy("customer_id").limit(3).collect()]
    result = erase_customers(lake, spark.createDataFrame([(i,) for i in ids], "customer_id long")).collect()
    assert all(r.unnamed_after > r.unnamed_before for r in result if r.table_name in ("customers", "silver_orders"))
    assert (sales, daily) == (stored_rows(lake, "gold_product_sales"), stored_rows(lake, "gold_daily_sales_summary"))
    files = written(lake.root)
    for path in files:
        rows = spark.read.parquet(path)
        named = [c for c in ("name", "email", "cleaned_name", "cleaned_email", "customer_name") if c in rows.columns]
        if "customer_id" in rows.columns and named:
            assert rows.where(F.col("customer_id").isin(ids)).where(F.coalesce(*named).isNotNull()).isEmpty()
    again = erase_customers(lake, spark.createDataFrame([(i,) for i in ids], "customer_id long")).collect()
    assert all(r.rows_before == r.rows_after and r.unnamed_before == r.unnamed_after for r in again) and written(lake.root) == files


def test_a_rerun_of_the_builds_replaces_their_tables(spark):
    lake = Lake.isolated(spark)
    stage_bronze(lake, tables(spark, data_dir("sf0.001")), BRONZE_TABLES)
    counts = []
    for _ in range(2):
        stored = {**build_silver_tables(lake, bronze_inputs(lake)), **build_gold_tables(lake)}
        counts.append({name: rows.count() for name, rows in stored.items()})
    assert counts[0] == counts[1]
