"""Prices in force, linked accounts and baskets, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.operators.components import connected_components, star_links
from strata.operators.history import value_at, value_history
from strata.operators.pairs import count_pairs
from strata.plans.reports import persons, product_sales_at_sale_price
from strata.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, bronze_schema


def day(n, hour=2):
    return dt.datetime(2025, 1, n, hour)


def stamp(n, hour=2):
    return dt.datetime(2025, 1, n, hour, tzinfo=dt.timezone.utc)


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(50)]
    links = [*chain, *((200, i) for i in range(201, 260)), (300, 301), (301, 302), (302, 300), (7, 7), (400, 400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 200 for i in range(200, 260)}, 300: 300, 301: 300, 302: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_shared_value_links_as_a_star(spark):
    members = spark.createDataFrame([("x", i) for i in range(100)] * 2 + [("y", 5), ("z", None), (None, 1), (None, 2)], "email string, id long")
    assert star_links(members, "email", "id").count() == 99


def test_persons_over_shared_emails(spark):
    emails = [(5, "A@shop.example "), (4, "a@shop.example"), (4, "b@shop.example"), (3, "B@shop.example"), (9, "c@shop.example"),
              (8, "        "), (7, "        "), (6, None), (6, None)]
    rows = [(i, "n", e, None, None, stamp(1)) for i, e in emails]
    got = persons(spark.createDataFrame(rows, bronze_schema(CUSTOMERS)))
    assert {tuple(r) for r in got.collect()} == {(5, 3), (4, 3), (3, 3), (9, 9), (8, 8), (7, 7), (6, 6)}


def test_value_in_force(spark):
    versions = spark.createDataFrame([("k", 1, 10), ("k", 2, 10), ("k", 2, 10), ("k", 4, None), ("k", 5, None), ("k", 7, 10), (None, 1, 1)],
                                     "key string, stamp int, value int")
    history = value_history(versions, "key", "value", "stamp")
    assert [[tuple(x) for x in r.history] for r in history.collect()] == [[(1, 10), (4, None), (7, 10)]]
    asked = spark.createDataFrame([("k", t) for t in (0, 1, 3, 4, 6, 7, 99, None)], "key string, at int")
    got = {r["at"]: r["value"] for r in asked.join(history, "key").select("at", value_at(F.col("history"), F.col("at")).alias("value")).collect()}
    assert got == {0: 10, 1: 10, 3: 10, 4: None, 6: None, 7: 10, 99: 10, None: 10}


def test_sales_at_the_price_of_their_time(spark):
    price = lambda p, v, s: (p, "n", None, None if v is None else Decimal(v), None, None, s)
    products = [price(1, "2.00", stamp(1)), price(1, "2.00", stamp(1)), price(1, "3.00", stamp(5)), price(2, "0.00", stamp(1)),
                price(2, "4.00", stamp(3)), price(3, None, stamp(1))]
    item = lambda i, order, product, quantity, at: (i, order, product, quantity, at, at, stamp(20))
    items = [item(1, 1, 1, 1, day(4)), item(2, 1, 1, 10, day(5, 2)), item(3, 1, 1, 100, None), item(4, 1, 1, -1, day(6)),
             item(5, 2, 1, 1, day(6)), item(6, 1, 2, 5, day(2)), item(7, 1, 2, 6, day(9)), item(8, 1, 3, 1, day(9)), item(9, 1, None, 1, day(9)),
             item(10, None, 1, 1, day(9)), *(item(i, 1, 1, 1, day(4)) for i in range(100, 1100))]  # one product has nearly all items
    orders = [(1, None, None, None, None, None, stamp(1))] * 3
    frames = [spark.createDataFrame(rows, bronze_schema(s)) for rows, s in ((items, ORDER_ITEMS), (orders, ORDERS), (products, PRODUCTS))]
    got = {tuple(r) for r in product_sales_at_sale_price(*frames).collect()}
    assert got == {(1, 1111, Decimal("2232.00"), Decimal("2.00"), Decimal("3.00")), (2, 6, Decimal("24.00"), Decimal("4.00"), Decimal("4.00"))}


@pytest.mark.parametrize("block", [1000, 7])
def test_pairs_of_small_and_very_large_groups(spark, block):
    draw = random.Random(block)
    groups = {g: {draw.randrange(60) for _ in range(draw.choice([1, 2, 5, 90]))} | {3} for g in range(40)}
    rows = [(g, i) for g, items in groups.items() for i in items for _ in range(draw.randint(1, 2))] + [(None, 1), (None, 2), (1, None)]
    got = count_pairs(spark.createDataFrame(rows, "g long, i long"), "g", "i", block)
    want = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): r.groups for r in got.collect()} == want
