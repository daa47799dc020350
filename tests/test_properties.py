"""Properties on random small bronze tables with NULLs, repeated rows and hot keys.

The gold models never build the pairs they sum; here they are checked against
the plain pair-join statements on tables drawn at random (all values are made
up for the test), and against invariants that must hold for any input.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import gold
from strata.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, bronze_schema
from tests.compare import assert_same

STAMPS = [dt.datetime(2025, 1, d, 2, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
WALL = [dt.datetime(2024, 12, d) for d in (1, 15, 31)]
keys = st.one_of(st.none(), st.integers(1, 4))  # few keys, so some are hot
money = st.one_of(st.none(), st.sampled_from([Decimal("-1.00"), Decimal("0.00"), Decimal("0.01"),
                                               Decimal("1.00"), Decimal("1.01"), Decimal("99.99")]))
names = st.one_of(st.none(), st.sampled_from([" Ann", "ANN ", "Bo", "\tbo\n", "Σας"]))
emails = st.one_of(st.none(), st.sampled_from(["q@x.i", " d@x  ", "A@B.CO", "a@b.co "]))
stamp = st.sampled_from(STAMPS)
wall = st.one_of(st.none(), st.sampled_from(WALL))
dates = st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2)]))

customer_rows = st.lists(st.tuples(st.integers(1, 4), names, emails, wall, wall, stamp), max_size=12)
product_rows = st.lists(st.tuples(st.integers(1, 4), names, st.just("d"), money, wall, wall, stamp), max_size=10)
order_rows = st.lists(st.tuples(st.integers(1, 6), keys, dates, money, wall, wall, stamp), max_size=16)
item_rows = st.lists(st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 6)), keys,
                               st.one_of(st.none(), st.integers(-1, 3)), wall, wall, stamp), max_size=24)


def write_tables(spark, folder, tables):
    frames = {}
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, bronze_schema(schema))
        df.coalesce(1).write.parquet(os.path.join(folder, f"bronze_{name}.parquet"))
        frames[name] = spark.read.parquet(os.path.join(folder, f"bronze_{name}.parquet"))
    return frames


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(customer_rows, product_rows, order_rows, item_rows)
def test_gold_matches_pair_joins(spark, customers, products, orders, items):
    folder = tempfile.mkdtemp(prefix="props-", dir="/tmp")
    b = write_tables(spark, folder, {"customers": (customers, CUSTOMERS), "products": (products, PRODUCTS),
                                     "orders": (orders, ORDERS), "order_items": (items, ORDER_ITEMS)})
    assert_same(gold.gold_customer_ltv_from_bronze(b["customers"], b["orders"]), gold.GOLD_CUSTOMER_LTV_SQL, folder)
    assert_same(gold.gold_product_sales_from_bronze(b["products"], b["orders"], b["order_items"]),
                gold.GOLD_PRODUCT_SALES_SQL, folder)
    assert_same(gold.gold_daily_sales_from_bronze(b["orders"], b["customers"]),
                gold.GOLD_DAILY_SALES_SUMMARY_SQL, folder)


def test_daily_totals_equal_silver_orders_totals(spark):
    from pyspark.sql import functions as F

    from strata.jobs import models
    from tests.conftest import data_dir

    daily = models.gold_daily_sales_summary(spark, data_dir("odd")).agg(
        F.sum("total_orders"), F.sum("total_sales")).first()
    pairs = models.silver_orders(spark, data_dir("odd")).agg(F.count("order_id"), F.sum("amount")).first()
    assert tuple(daily) == tuple(pairs)


def test_latest_version_of_loads_equals_source(spark, tmp_path):
    """With no deletes and no late rows, the latest version per key of the bronze
    log built by successive loads is the source itself."""
    from pyspark.sql import functions as F

    from strata.operators.generate import generate_customers
    from strata.operators.versions import latest_version
    from strata.plans.ingest import load_table
    from strata.sinks.lake import Lake
    from strata.sources.base import Source

    class Frame(Source):
        def __init__(self, df):
            self.df = df

        def read(self, table):
            return self.df

    first = generate_customers(spark, 300, seed=5, run_ts="2024-06-01 00:00:00").cache()
    lake = Lake.isolated(spark)
    src = Frame(first)
    load_table(src, "customers", lake, run_ts="2024-06-01 00:00:00")
    changed = first.withColumn("name", F.when(F.col("customer_id") % 3 == 0, F.upper("name")).otherwise(F.col("name"))) \
        .withColumn("updated_at", F.when(F.col("customer_id") % 3 == 0, F.lit("2024-06-15 00:00:00")
                                         .cast("timestamp_ntz")).otherwise(F.col("updated_at")))
    src.df = changed
    load_table(src, "customers", lake, run_ts="2024-07-01 00:00:00")
    load_table(src, "customers", lake, run_ts="2024-07-02 00:00:00")
    current = latest_version(lake.read("bronze", "customers"), "customer_id").drop("ingestion_timestamp")
    assert current.exceptAll(changed).count() == 0 and changed.exceptAll(current).count() == 0
