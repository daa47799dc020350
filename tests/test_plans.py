"""Physical plans: filters reach the scan, columns are pruned, partitions are pruned,
no Python runs per row, and gold never joins a fact table to versions unaggregated."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.jobs import lake_jobs, models, reads
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_filter_is_pushed_into_the_scan(spark):
    text = plan(reads.source_incremental_scan(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(reads.agg_min_max(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<customer_id:bigint,order_date:date>" in text


def test_no_python_in_models(spark):
    for job in (models.silver_customers, models.silver_order_items, models.gold_customer_ltv,
                models.gold_product_sales, models.gold_daily_sales_summary):
        text = plan(job(spark, data_dir("sf0.01")))
        assert "Python" not in text and "ArrowEval" not in text


def test_gold_aggregates_before_joining(spark):
    df = models.gold_customer_ltv(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # every join input is an aggregate: the order x customer-version pairs are never built
    assert text.count("Aggregate") >= 3


def test_partition_pruning(spark):
    df = lake_jobs.write_partitioned(spark, data_dir("sf0.01"))
    day = df.where(F.col("order_date").isNotNull()).select("order_date").first()[0]
    one_day = df.where(F.col("order_date") == F.lit(day))
    files = one_day.inputFiles()
    assert files and all(f"order_date={day.isoformat()}" in f for f in files)
    assert "PartitionFilters: [isnotnull(order_date" in plan(one_day)
    want = spark.read.parquet(os.path.join(data_dir("sf0.01"), "bronze_orders.parquet")).where(
        F.col("order_date") == F.lit(day))
    assert one_day.exceptAll(want).count() == 0 and want.exceptAll(one_day).count() == 0
    nulls = df.where(F.col("order_date").isNull()).count()
    assert nulls == want.sparkSession.read.parquet(
        os.path.join(data_dir("sf0.01"), "bronze_orders.parquet")).where(F.col("order_date").isNull()).count()



def test_gold_from_stored_silver_shuffles_only_aggregates(spark):
    """With broadcasts off (as for large tables), every shuffle in gold from stored
    silver carries partial aggregates, never silver rows."""
    from strata.jobs.common import fresh_lake, tables
    from strata.plans.gold import build_gold
    from strata.plans.pipeline import SILVER, SILVER_TABLES, build_silver_tables

    src = tables(spark, data_dir("sf0.01"))
    bronze = {n: src.read(f"bronze_{n}") for n in ("customers", "products", "orders", "order_items")}
    lake = fresh_lake(spark)
    build_silver_tables(lake, bronze)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gold = build_gold({n: lake.read(SILVER, n) for n in SILVER_TABLES})
        for name in ("gold_customer_ltv", "gold_product_sales", "gold_daily_sales_summary"):
            lines = gold[name]._jdf.queryExecution().executedPlan().toString().splitlines()
            for i, line in enumerate(lines):
                if "Exchange hashpartitioning" in line:
                    assert "partial_" in lines[i + 1] or "HashAggregate" in lines[i + 1], (name, line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_daily_sales_sums_a_hot_customer_before_the_join(spark):
    from strata.plans.gold import daily_totals_from_bronze

    orders = spark.sql("""SELECT id AS order_id, IF(id < 900, 1, id) AS customer_id, CAST(2 AS decimal(10,2)) AS amount,
                                 IF(id % 3 = 0, NULL, DATE'2024-01-01') AS order_date FROM range(1000)""")
    customers = spark.createDataFrame([(1,), (1,), (950,), (None,)], "customer_id bigint")
    totals = daily_totals_from_bronze(orders, customers)
    assert {(str(r.order_date), r.order_count, int(r.amount_sum)) for r in totals.collect()} == {
        ("None", 600, 1200), ("2024-01-01", 1201, 2402)}
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join Inner"):]
    assert "Aggregate [customer_id" in below_join and "order_date" in below_join.split("Aggregate [customer_id")[1].split("]")[0]
