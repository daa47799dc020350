"""Streaming jobs survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.gold import gold_daily_sales_from_bronze
from strata.plans.ingest import load_table
from strata.schemas import ORDER_ITEMS, ORDERS, bronze_schema
from strata.sinks.lake import Lake
from strata.streaming.bronze_ingest import arriving_files, run_bronze_ingest
from strata.streaming.daily_sales import run_daily_sales_stream
from tests.conftest import data_dir
from tests.test_loads import FrameSource


def split_into_files(spark, df, folder, parts, first, last):
    """Write slices [first, last) of ``parts`` hash slices as separate arriving files."""
    for i in range(first, last):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:02d}"))
        # move the file up so the landing folder holds plain files, one per arrival
        sub = os.path.join(folder, f"part{i:02d}")
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.rename(os.path.join(sub, name), os.path.join(folder, f"arrival{i:02d}.parquet"))


def test_bronze_ingest_restart_exactly_once(spark):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, ckpt = (os.path.join(scratch, p) for p in ("landing", "ckpt"))
    os.makedirs(landing)
    lake = Lake.isolated(spark)
    src = spark.read.schema(ORDER_ITEMS).parquet(os.path.join(data_dir("sf0.01"), "src_order_items.parquet"))
    split_into_files(spark, src, landing, 6, 0, 3)

    def arriving():
        return spark.readStream.schema(ORDER_ITEMS).option("maxFilesPerTrigger", "2").parquet(landing)

    first = run_bronze_ingest(arriving(), lake, "order_items", ckpt).count()
    split_into_files(spark, src, landing, 6, 3, 6)
    out = run_bronze_ingest(arriving(), lake, "order_items", ckpt)
    assert 0 < first < out.count()
    assert out.count() == src.count()
    assert out.drop("ingestion_timestamp").exceptAll(src).count() == 0
    assert out.where(F.col("ingestion_timestamp").isNull()).count() == 0
    assert out.select("ingestion_timestamp").distinct().count() >= 2


def test_daily_sales_stream_restart_matches_batch(spark):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    schema = bronze_schema(ORDERS)
    orders = spark.read.schema(schema).parquet(os.path.join(data_dir("odd"), "bronze_orders.parquet"))
    customers = spark.read.parquet(os.path.join(data_dir("odd"), "bronze_customers.parquet"))
    lake = Lake.isolated(spark)
    split_into_files(spark, orders, landing, 4, 0, 2)

    def arriving():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)

    run_daily_sales_stream(arriving(), customers, lake, "gold", "daily", ckpt, order_history=orders)
    split_into_files(spark, orders, landing, 4, 2, 4)
    got = run_daily_sales_stream(arriving(), customers, lake, "gold", "daily", ckpt, order_history=orders)
    assert lake.read("gold", "daily_hot_customers").count() >= 1  # the hot path was taken
    want = gold_daily_sales_from_bronze(orders, customers)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def forget_last_batch(checkpoint):
    """Leave the checkpoint as if the job had stopped between a batch's write and its record."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(checkpoint, f"lost-{name.strip('.')}"))


@pytest.mark.parametrize("broken_off", [False, True])
def test_batch_written_before_a_stop_is_not_repeated(spark, broken_off):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    lake = Lake.isolated(spark)
    src = spark.read.schema(ORDER_ITEMS).parquet(os.path.join(data_dir("odd"), "src_order_items.parquet"))
    src = src.unionByName(src.limit(50))  # repeated rows are rows of their own
    split_into_files(spark, src, landing, 3, 0, 2)
    stored = run_bronze_ingest(arriving_files(spark, landing, ORDER_ITEMS, 1), lake, "order_items", ckpt)
    if broken_off:  # some rows of the last batch never got written
        latest = stored.agg(F.max("ingestion_timestamp")).first()[0]
        rows = stored.where((F.col("ingestion_timestamp") < F.lit(latest)) | (F.col("order_item_id") % 3 == 0))
        lake.replace(rows, "bronze", "order_items")
    forget_last_batch(ckpt)
    split_into_files(spark, src, landing, 3, 2, 3)
    out = run_bronze_ingest(arriving_files(spark, landing, ORDER_ITEMS, 1), lake, "order_items", ckpt)
    assert out.count() == src.count() and out.drop("ingestion_timestamp").exceptAll(src).count() == 0
    assert out.select("ingestion_timestamp").distinct().count() == 3


def test_streamed_and_loaded_rows_share_a_table(spark):
    lake = Lake.isolated(spark)
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    src = spark.read.schema(ORDER_ITEMS).parquet(os.path.join(data_dir("sf0.001"), "src_order_items.parquet"))
    split_into_files(spark, src, landing, 2, 0, 1)
    first = run_bronze_ingest(arriving_files(spark, landing, ORDER_ITEMS), lake, "order_items", f"{scratch}/ckpt").count()
    load_table(FrameSource(src), "order_items", lake, run_ts="2030-01-01 00:00:00", since="2000-01-01 00:00:00")
    changed = src.where("updated_at is not null").count()
    assert lake.read("bronze", "order_items").count() == first + changed
    split_into_files(spark, src, landing, 2, 1, 2)
    out = run_bronze_ingest(arriving_files(spark, landing, ORDER_ITEMS), lake, "order_items", f"{scratch}/ckpt")
    assert out.count() == src.count() + changed
