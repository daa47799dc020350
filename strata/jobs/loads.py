"""Jobs for bronze loads: first, incremental, by change column, with lookback, resumed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import BRONZE_PREFIX, LOOKBACK, RUN_TS, SOURCE_PREFIX, SOURCE_SCHEMA_NAME, attach_bronze, fresh_lake, \
    scratch_path, stage_bronze, tables
from strata.plans.ingest import appended_rows, high_water_mark as high_water_mark_of, load_schema, load_table, \
    load_tables, range_counts, strip_prefix
from strata.plans.pipeline import BRONZE_TABLES
from strata.schemas import KEYS

FAR_FUTURE = "2030-01-01 00:00:00"


def first_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load src_products into a bronze table that does not exist yet: every row once."""
    lake = fresh_lake(spark)
    load_table(tables(spark, tables_dir), "src_products", lake, "products", run_ts=RUN_TS)
    return lake.read("bronze", "products")


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the orders changed after the latest load time; returns the appended rows."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("orders",))
    load_table(src, "src_orders", lake, "orders", run_ts=RUN_TS)
    return appended_rows(lake, "orders", RUN_TS)


def incremental_load_by_change_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark = greatest stored updated_at instead of the latest load time."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("orders",))
    load_table(src, "src_orders", lake, "orders", run_ts=RUN_TS, watermark_column="updated_at")
    return appended_rows(lake, "orders", RUN_TS)


def incremental_load_with_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-read 30 days before the watermark; versions already stored are skipped."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, ("order_items",))
    load_table(src, "src_order_items", lake, "order_items", run_ts=RUN_TS, watermark_column="updated_at",
               lookback=LOOKBACK, key="order_item_id")
    return appended_rows(lake, "order_items", RUN_TS)


def resume_load_after_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue loading into a bronze table known only by its files."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    files = scratch_path(spark, lake, "bronze_customers_files")
    src.read(f"{BRONZE_PREFIX}customers").write.parquet(files)  # the files a previous session left
    lake.register("bronze", "customers", files)
    load_table(src, "src_customers", lake, "customers", run_ts=RUN_TS)
    return appended_rows(lake, "customers", RUN_TS)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load time of each bronze table; NULL for a missing one."""
    lake = fresh_lake(spark)
    attach_bronze(lake, tables(spark, tables_dir), BRONZE_TABLES)
    names = list(BRONZE_TABLES) + ["returns"]
    rows = [(name, high_water_mark_of(lake, name)) for name in names]
    return spark.createDataFrame(rows, "table_name string, watermark timestamp")


def empty_batch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads with a watermark after every change: nothing is written, no table created."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    rows = []
    for name in BRONZE_TABLES:
        res = load_table(src, f"{SOURCE_PREFIX}{name}", lake, name, run_ts=RUN_TS, since=FAR_FUTURE)
        rows.append((f"{SOURCE_PREFIX}{name}", res.rows, lake.exists("bronze", name)))
    return spark.createDataFrame(rows, "table_name string, batch_rows bigint, table_created boolean")


def schema_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover the shop schema and load each table with its own watermark."""
    lake = fresh_lake(spark)
    src = tables(spark, tables_dir)
    stage_bronze(lake, src, BRONZE_TABLES)
    result = load_schema(src, lake, SOURCE_SCHEMA_NAME, run_ts=RUN_TS, target_name=strip_prefix(SOURCE_PREFIX))
    return result.select("table_name", "loaded", F.col("rows_loaded").cast("bigint"), "watermark")


def parallel_source_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every source table for the first time in eight key ranges that the job finds
    itself; returns what bronze holds of each range."""
    lake = fresh_lake(spark)
    results = load_tables(tables(spark, tables_dir), lake, SOURCE_SCHEMA_NAME, run_ts=RUN_TS,
                          target_name=strip_prefix(SOURCE_PREFIX), ranges=8)
    counts = [range_counts(lake.read("bronze", r.target), KEYS[r.target], r.cuts).select(F.lit(r.table).alias("table_name"), "*")
              for r in results if r.created]
    empty = spark.createDataFrame([], "table_name string, range_no int, lower_key bigint, upper_key bigint, row_count bigint")
    return reduce(DataFrame.unionByName, counts, empty)


# ---- reference statements (DuckDB) ---------------------------------------------------

_RUN_TS_SQL = "TIMESTAMPTZ '2025-07-01 02:00:00+00'"


def _appended_sql(name: str, where: str) -> str:
    return f"SELECT *, {_RUN_TS_SQL} AS ingestion_timestamp FROM src_{name} s WHERE {where}"


def _after_stamp(name: str) -> str:
    return f"updated_at > (SELECT max(ingestion_timestamp) AT TIME ZONE 'UTC' FROM bronze_{name})"


FIRST_FULL_LOAD_SQL = _appended_sql("products", "true")
INCREMENTAL_LOAD_SQL = _appended_sql("orders", _after_stamp("orders"))
INCREMENTAL_LOAD_BY_CHANGE_COLUMN_SQL = _appended_sql(
    "orders", "updated_at > (SELECT max(updated_at) FROM bronze_orders)")
INCREMENTAL_LOAD_WITH_LOOKBACK_SQL = _appended_sql(
    "order_items",
    "updated_at > (SELECT max(updated_at) - INTERVAL 30 DAY FROM bronze_order_items) AND NOT EXISTS "
    "(SELECT 1 FROM bronze_order_items b WHERE b.order_item_id = s.order_item_id AND b.updated_at = s.updated_at)")
RESUME_LOAD_AFTER_RESTART_SQL = _appended_sql("customers", _after_stamp("customers"))
HIGH_WATER_MARK_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, max(ingestion_timestamp) AS watermark FROM bronze_{name}"
     for name in BRONZE_TABLES] + ["SELECT 'returns', CAST(NULL AS TIMESTAMPTZ)"])
EMPTY_BATCH_GUARD_SQL = " UNION ALL ".join(
    f"SELECT 'src_{name}' AS table_name, CAST(0 AS BIGINT) AS batch_rows, false AS table_created"
    for name in BRONZE_TABLES)
SCHEMA_INGEST_SQL = """
WITH w AS ({watermarks}), n AS ({counts})
SELECT c.table_name,
       (c.table_type = 'BASE TABLE' AND c.change_column IS NOT NULL) AS loaded,
       CASE WHEN c.table_type = 'BASE TABLE' AND c.change_column IS NOT NULL THEN n.rows_loaded END AS rows_loaded,
       CASE WHEN c.table_type = 'BASE TABLE' AND c.change_column IS NOT NULL THEN w.watermark END AS watermark
FROM source_catalog c LEFT JOIN w ON c.table_name = w.table_name LEFT JOIN n ON c.table_name = n.table_name
WHERE c.table_schema = 'shop'
""".format(
    watermarks=" UNION ALL ".join(
        f"SELECT 'src_{name}' AS table_name, max(ingestion_timestamp) AS watermark FROM bronze_{name}"
        for name in BRONZE_TABLES),
    counts=" UNION ALL ".join(
        f"SELECT 'src_{name}' AS table_name, COUNT(*) AS rows_loaded FROM src_{name} WHERE {_after_stamp(name)}"
        for name in BRONZE_TABLES),
)
