"""Restored tables break no constraint of the source (rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.jobs.common import read
from strata.operators.quality import check_foreign_key, check_unique
from strata.plans.restore import restore_source
from strata.schemas import FOREIGN_KEYS, KEYS, SOURCE_SCHEMAS, bronze_schema
from strata.sinks.lake import Lake
from tests.conftest import data_dir

LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def bronze(spark, name, rows):
    width = len(SOURCE_SCHEMAS[name].fields)
    return spark.createDataFrame([(*r, *[None] * (width - len(r)), LOADED) for r in rows], bronze_schema(SOURCE_SCHEMAS[name]))


def test_held_back_rows_take_their_children_with_them(spark):
    long = "x" * 256
    customers = [(1, long, "a@b"), (2, "n", "a@b"), (3, "n", "a@b"), (4, "n", "A@b"), (5, None, None), (6, None, None), (7, "é" * 255, long)]
    products = [(1, "p"), (2, long)]
    orders = [(1, 1), (2, 2), (3, 3), (4, None), (5, 99), (6, 5)]
    items = [(1, 1, 1), (2, 2, 1), (3, 2, 2), (4, None, None), (5, 4, 1), (6, 1, 2), (7, None, 3)]
    tables = {n: bronze(spark, n, rows) for n, rows in zip(KEYS, (customers, products, orders, items))}
    got = {tuple(r) for r in restore_source(tables, Lake.isolated(spark)).collect()}
    assert got == {("customers", 1, "value_too_long"), ("customers", 3, "email_taken"), ("customers", 7, "value_too_long"),
                   ("products", 2, "value_too_long"), *(("orders", i, "parent_missing") for i in (1, 3, 5)),
                   *(("order_items", i, "parent_missing") for i in (1, 3, 6, 7))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_tables_break_no_constraint(spark, folder):
    lake = Lake.isolated(spark)
    given = {name: read(spark, data_dir(folder), f"bronze_{name}") for name in KEYS}
    held = restore_source(given, lake)
    stored = {name: lake.read("restored", name) for name in KEYS}
    for name, rows in stored.items():
        assert rows.schema.names == SOURCE_SCHEMAS[name].names
        assert check_unique(rows, KEYS[name], primary=True).isEmpty()
        assert rows.count() + held.where(f"table_name = '{name}'").count() == given[name].select(KEYS[name]).distinct().count()
    assert check_unique(stored["customers"], "email").isEmpty()
    assert all(check_foreign_key(stored[child], stored[parent], c, p).isEmpty() for child, c, parent, p in FOREIGN_KEYS)
