"""Orders and customers that arrive in any order (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from strata.sinks.lake import Lake
from strata.streaming.bronze_ingest import arriving_files
from strata.streaming.paired_sales import run_paired_sales
from tests.test_streaming import forget_last_batch

ORDERS = "order_id long, customer_id long, order_date date, amount decimal(10,2)"
CUSTOMERS = "customer_id long, name string"
DAY = dt.date(2025, 1, 1)


def test_orders_wait_for_their_customers(spark):
    scratch, lake = tempfile.mkdtemp(prefix="stream-", dir="/tmp"), Lake.isolated(spark)
    ckpt = os.path.join(scratch, "ckpt")
    spark.createDataFrame([], CUSTOMERS).write.parquet(f"{scratch}/customers")
    schemas = {name: spark.createDataFrame([], text).schema for name, text in (("orders", ORDERS), ("customers", CUSTOMERS))}

    def arrive(name, rows):
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def summary():
        got = run_paired_sales(*(arriving_files(spark, f"{scratch}/{n}", s) for n, s in schemas.items()), lake, "gold", "daily", ckpt)
        return {r.order_date: (r.total_orders, r.total_sales) for r in got.collect()}

    ten = Decimal("10.00")
    arrive("orders", [(i, 1, DAY, ten) for i in range(100)] + [(200, 2, None, ten), (201, 3, DAY, -ten), (202, None, DAY, ten)])
    assert summary() == {}
    arrive("customers", [(1, "a"), (3, "c")])
    assert summary() == {DAY: (100, 1000)}
    arrive("customers", [(1, "a again"), (2, "b"), (None, "n")])
    assert summary() == {DAY: (200, 2000), None: (1, 10)}
    forget_last_batch(ckpt)  # as if the job had stopped before it recorded the batch
    arrive("orders", [(300, 1, DAY, ten)])
    assert summary() == {DAY: (202, 2020), None: (1, 10)}
