"""Silver and gold models on small hand-made bronze tables with answers derived by hand.

The names, emails and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from strata.operators.versions import latest_version
from strata.plans import gold, silver
from strata.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, bronze_schema

TS = dt.datetime(2024, 1, 31, 12, 0)
STAMP = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def jan(day):
    return None if day is None else dt.date(2024, 1, day)


@pytest.fixture(scope="module")
def bronze(spark):
    customers = [(1, " Ada Lane ", "ADA@X.IO"), (2, "Bo", None), (3, "Cy", "c@x.i"), (4, "Di", " d@x  "),
                 (5, "\tEv\n", "ev@x.io")]
    products = [(10, " Lamp", D("10.00")), (11, "LAMP", D("2.50")), (12, "Gift", D("0.00")), (13, "Rug", None)]
    orders = [(100, 1, 1, D("1.00")), (101, 1, 2, D("20.00")), (102, 2, 1, D("1.01")), (103, 4, None, D("5.00")),
              (104, 1, 2, D("0.00")), (105, None, 2, D("9.00")), (106, 4, 3, None)]
    items = [(1000, 100, 10, 2), (1001, 104, 10, 1), (1002, 101, 11, 3), (1003, 101, 12, 1), (1004, 102, 13, 1),
             (1005, 102, 11, 0), (1006, None, 10, 1), (1007, 105, 11, 1)]

    def frame(rows, schema):
        return spark.createDataFrame([(*r, TS, TS, STAMP) for r in rows], bronze_schema(schema))

    return {
        "customers": frame(customers, CUSTOMERS),
        "products": frame([(i, n, "d", p) for i, n, p in products], PRODUCTS),
        "orders": frame([(i, c, jan(d), a) for i, c, d, a in orders], ORDERS),
        "order_items": frame(items, ORDER_ITEMS),
    }


def doubled(b):
    return {k: v.unionAll(v) for k, v in b.items()}


def test_silver_customers(bronze):
    got = {tuple(r)[:3] for r in silver.silver_customers(bronze["customers"]).collect()}
    assert got == {(1, "ada lane", "ada@x.io"), (4, "di", "d@x"), (5, "ev", "ev@x.io")}


def test_silver_orders_keep_raw_name_and_bronze_customers(bronze):
    rows = silver.silver_orders(bronze["orders"], bronze["customers"]).collect()
    assert sorted(r.order_id for r in rows) == [100, 101, 102, 103]
    assert [r.customer_name for r in rows if r.order_id == 100] == [" Ada Lane "]


def test_silver_products(bronze):
    got = {(r.product_id, r.cleaned_name) for r in silver.silver_products(bronze["products"]).collect()}
    assert got == {(10, "lamp"), (11, "lamp")}


def test_silver_order_items_cost(bronze):
    df = silver.silver_order_items(bronze["order_items"], bronze["orders"], bronze["products"])
    got = {r.order_item_id: r.total_item_cost for r in df.collect()}
    assert got == {1000: D("20.00"), 1001: D("10.00"), 1002: D("7.50"), 1003: D("0.00"), 1004: None,
                   1007: D("2.50")}
    assert df.schema["total_item_cost"].dataType.simpleString() == "decimal(21,2)"


def ltv_rows(df):
    return {(r.customer_id, r.customer_name, r.total_spent, r.total_orders, r.first_order_date,
             r.most_recent_order_date) for r in df.collect()}


def test_gold_customer_ltv_both_paths(bronze):
    want = {(1, "ada lane", D("21.00"), 2, jan(1), jan(2)), (4, "di", D("5.00"), 1, None, None)}
    from_bronze = gold.gold_customer_ltv_from_bronze(bronze["customers"], bronze["orders"])
    from_silver = gold.gold_customer_ltv(silver.silver_customers(bronze["customers"]),
                                         silver.silver_orders(bronze["orders"], bronze["customers"]))
    assert ltv_rows(from_bronze) == want
    assert ltv_rows(from_silver) == want


def test_gold_product_sales_both_paths(bronze):
    want = {(10, "lamp", 3, D("30.00")), (11, "lamp", 4, D("10.00"))}
    b = bronze
    from_bronze = gold.gold_product_sales_from_bronze(b["products"], b["orders"], b["order_items"])
    from_silver = gold.gold_product_sales(silver.silver_products(b["products"]),
                                          silver.silver_order_items(b["order_items"], b["orders"], b["products"]))
    for df in (from_bronze, from_silver):
        assert {tuple(r) for r in df.collect()} == want


def test_gold_daily_sales_both_paths(bronze):
    want = {(jan(1), 2, D("2.01"), D("1.01")), (jan(2), 1, D("20.00"), D("20.00")), (None, 1, D("5.00"), D("5.00"))}
    from_bronze = gold.gold_daily_sales_from_bronze(bronze["orders"], bronze["customers"])
    from_silver = gold.gold_daily_sales_summary(silver.silver_orders(bronze["orders"], bronze["customers"]))
    for df in (from_bronze, from_silver):
        assert {tuple(r) for r in df.collect()} == want


def test_doubled_bronze_multiplies_pairs(bronze):
    b = doubled(bronze)
    assert silver.silver_customers(b["customers"]).count() == 3
    assert silver.silver_orders(b["orders"], b["customers"]).count() == 16
    assert silver.silver_products(b["products"]).count() == 2
    assert silver.silver_order_items(b["order_items"], b["orders"], b["products"]).count() == 48
    ltv = {r.customer_id: (r.total_spent, r.total_orders) for r in
           gold.gold_customer_ltv_from_bronze(b["customers"], b["orders"]).collect()}
    assert ltv[1] == (D("84.00"), 8)
    sales = {r.product_id: (r.total_quantity_sold, r.total_revenue) for r in
             gold.gold_product_sales_from_bronze(b["products"], b["orders"], b["order_items"]).collect()}
    assert sales[10] == (24, D("240.00"))


def test_latest_version_restores_doubled_bronze(bronze):
    b = {k: latest_version(v, key) for (k, v), key in zip(doubled(bronze).items(),
                                                         ["customer_id", "product_id", "order_id", "order_item_id"])}
    assert ltv_rows(gold.gold_customer_ltv_from_bronze(b["customers"], b["orders"])) == {
        (1, "ada lane", D("21.00"), 2, jan(1), jan(2)), (4, "di", D("5.00"), 1, None, None)}


def test_mean_rounds_once(spark):
    rows = [(i, 1, dt.date(2024, 1, 1), D("1.01")) for i in range(10_000)]
    rows += [(20_000 + i, 1, dt.date(2024, 1, 1), D("1.00")) for i in range(10_001)]
    orders = spark.createDataFrame([(*r, TS, TS, STAMP) for r in rows], bronze_schema(ORDERS))
    customers = spark.createDataFrame([(1, "A", "a@example.com", TS, TS, STAMP)], bronze_schema(CUSTOMERS))
    (row,) = gold.gold_daily_sales_from_bronze(orders, customers).collect()
    assert row.avg_order_value == D("1.00")
    assert row.total_orders == 20_001


def test_mean_halves_away_from_zero(spark):
    from pyspark.sql import functions as F

    from strata.functions.money import exact_mean

    df = spark.createDataFrame([(D("0.05"), 2), (D("-0.05"), 2), (D("0.00"), 0), (None, 3)],
                               "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(exact_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [D("0.03"), D("-0.03"), None, None]
