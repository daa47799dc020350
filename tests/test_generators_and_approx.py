"""Sample data is repeatable and consistent; approximate statistics stay within their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.jobs import reads
from strata.operators import generate
from tests.conftest import data_dir

RUN = "2025-07-01 02:00:00"


def test_same_rows_whatever_the_partitioning(spark):
    a = generate.generate_orders(spark, 500, 50, seed=7, run_ts=RUN, partitions=1)
    b = generate.generate_orders(spark, 500, 50, seed=7, run_ts=RUN, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate.generate_orders(spark, 500, 50, seed=8, run_ts=RUN)
    assert a.exceptAll(c).count() > 0


def test_customers_shape(spark):
    df = generate.generate_customers(spark, 400, seed=1, run_ts=RUN)
    stats = df.agg(F.min("customer_id"), F.max("customer_id"), F.count_distinct("email"),
                   F.count(F.when(~F.col("email").rlike("^[^@]+@[^@]+$"), 1)),
                   F.min("created_at"), F.max("updated_at")).first()
    assert tuple(stats)[:4] == (1, 400, 400, 0)
    assert str(stats[4]) >= "2020-01-01" and str(stats[5]) <= RUN


def test_products_shape(spark):
    df = generate.generate_products(spark, 200, seed=1, run_ts=RUN)
    s = df.agg(F.min("price"), F.max("price"), F.max(F.length("description")),
               F.count(F.when(F.col("name") != F.initcap("name"), 1))).first()
    assert float(s[0]) >= 10 and float(s[1]) <= 100 and s[2] <= 200 and s[3] == 0


def test_every_reference_resolves(spark, tmp_path):
    counts = generate.generate_source(spark, str(tmp_path / "src"), seed=3, run_ts=RUN)
    assert {tuple(r) for r in counts.collect()} == {("customers", 400), ("products", 200), ("orders", 800),
                                                    ("order_items", 2000)}
    def read(name):
        return spark.read.parquet(str(tmp_path / "src" / f"src_{name}.parquet"))

    assert read("orders").join(read("customers"), "customer_id", "left_anti").count() == 0
    assert read("order_items").join(read("orders"), "order_id", "left_anti").count() == 0
    assert read("order_items").join(read("products"), "product_id", "left_anti").count() == 0
    q = read("order_items").agg(F.min("quantity"), F.max("quantity")).first()
    assert 1 <= q[0] and q[1] <= 10


def test_approx_daily_buyers_within_five_percent(spark):
    folder = data_dir("sf0.1")
    est = {r.order_date: r.buyers for r in reads.approx_daily_buyers(spark, folder).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/src_orders.parquet").groupBy("order_date")
             .agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    for k, want in exact.items():
        assert abs(est[k] - want) <= round(0.05 * want), (k, est[k], want)


def test_approx_quantiles_within_rank_window(spark):
    folder = data_dir("sf0.1")
    got = {r.quantile: r.amount for r in reads.approx_order_value_quantiles(spark, folder).collect()}
    amounts = sorted(r[0] for r in spark.read.parquet(f"{folder}/src_orders.parquet")
                     .where("amount > 0").select("amount").collect())
    n = len(amounts)
    for q in (0.5, 0.9, 0.99):
        value = got[q]
        first = amounts.index(value) + 1
        last = n - amounts[::-1].index(value)
        target = math.ceil(q * n)
        assert first - 0.01 * n <= target <= last + 0.01 * n
