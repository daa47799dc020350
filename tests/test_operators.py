"""Operators on small hand-made rows (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from strata.operators import quality
from strata.operators.conform import conform_to_schema
from strata.operators.versions import compact_versions, latest_version, load_freshness, version_intervals
from strata.schemas import ORDERS

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2025, 1, d, 2, tzinfo=UTC) for d in (1, 2, 3))
W1, W2 = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 20)
LOG = "id bigint, v string, updated_at timestamp_ntz, ingestion_timestamp timestamp"


def test_check_unique_unique_vs_primary(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert {tuple(r) for r in quality.check_unique(df, "k").collect()} == {("a", 2)}
    assert {tuple(r) for r in quality.check_unique(df, "k", primary=True).collect()} == {("a", 2), (None, 2)}


def test_check_foreign_key_ignores_null_references(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,)], "ref bigint")
    got = quality.check_foreign_key(child, parent, "ref").select("id", "ref").collect()
    assert [tuple(r) for r in got] == [(3, 99)]


def test_latest_version_null_change_time_is_oldest(spark):
    df = spark.createDataFrame([(1, "old", None, T3), (1, "new", W1, T1), (2, "x", None, T1), (2, "y", None, T2)],
                               LOG)
    got = {r.id: r.v for r in latest_version(df, "id").collect()}
    assert got == {1: "new", 2: "y"}


def test_compaction_keeps_first_stamp_of_each_version(spark):
    df = spark.createDataFrame([(1, "a", W1, T1), (1, "a", W1, T2), (1, "b", W2, T2), (1, "b", W2, T3)], LOG)
    got = {r.v: r.ingestion_timestamp.replace(tzinfo=UTC) for r in compact_versions(df).collect()}
    assert got == {"a": T1, "b": T2}


def test_version_intervals_return_to_earlier_values_is_new(spark):
    df = spark.createDataFrame([(1, "a", W1, T1), (1, "a", W1, T1), (1, "b", W2, T2), (1, "a", W1, T3)], LOG)
    rows = sorted(version_intervals(df, "id", ["v", "updated_at"]).collect(), key=lambda r: r.valid_from)
    assert [r.v for r in rows] == ["a", "b", "a"]
    assert [r.is_current for r in rows] == [False, False, True]
    assert rows[0].valid_to == rows[1].valid_from and rows[2].valid_to is None


def test_reconcile_statuses(spark):
    bronze = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k bigint, v string")
    source = spark.createDataFrame([(1, "a"), (2, "z"), (4, "d")], "k bigint, v string")
    got = {tuple(r) for r in quality.reconcile(bronze, source, "k", ["v"]).collect()}
    assert got == {(2, "changed"), (3, "deleted_in_source"), (4, "missing_in_bronze")}


def test_missed_changes_and_freshness(spark):
    stored = spark.createDataFrame([(1, "a", W1, T1)], LOG)
    source = spark.createDataFrame([(1, "a", W1), (2, "late", W1), (3, "future", dt.datetime(2025, 2, 1))],
                                   "id bigint, v string, updated_at timestamp_ntz")
    missed = quality.missed_changes(source, stored, "id", T1)
    assert [r.id for r in missed.collect()] == [2]
    log = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1, 1), T1), (2, "b", None, T1),
                                 (3, "c", dt.datetime(2025, 1, 5), T1)], LOG)
    (row,) = load_freshness(log).collect()
    assert (row.row_count, row.null_change_rows, row.future_rows) == (3, 1, 1)
    assert row.max_lag_seconds == D("3600.000000")


def test_conform_casts_text_and_fills_audit_columns(spark):
    batch = spark.createDataFrame([("7", "3", "2024-05-01", "12.50")],
                                  "order_id string, customer_id string, order_date string, amount string")
    (row,) = conform_to_schema(batch, ORDERS, "2025-07-01 02:00:00").collect()
    assert (row.order_id, row.customer_id, str(row.order_date), row.amount) == (7, 3, "2024-05-01", D("12.50"))
    assert row.created_at == row.updated_at == dt.datetime(2025, 7, 1, 2)


def test_silver_rejects_first_reason(spark):
    from strata.schemas import CUSTOMERS, ORDER_ITEMS, PRODUCTS, bronze_schema

    c = spark.createDataFrame([(1, "A", None, W1, W1, T1), (2, "B", "q@x.i", W1, W1, T1),
                               (3, "C", "ok@example.com", W1, W1, T1)], bronze_schema(CUSTOMERS))
    p = spark.createDataFrame([(5, "P", "d", D("0.00"), W1, W1, T1)], bronze_schema(PRODUCTS))
    o = spark.createDataFrame([(8, 9, None, D("-1.00"), W1, W1, T1), (9, 9, None, D("5.00"), W1, W1, T1)],
                              bronze_schema(ORDERS))
    i = spark.createDataFrame([(20, 8, 5, 0, W1, W1, T1), (21, 99, 5, 1, W1, W1, T1), (22, 8, 77, 1, W1, W1, T1)],
                              bronze_schema(ORDER_ITEMS))
    got = {(r.table_name, r.row_id, r.reason) for r in quality.silver_rejects(c, p, o, i).collect()}
    assert got == {("customers", 1, "email_null"), ("customers", 2, "email_too_short"),
                   ("products", 5, "price_not_positive"), ("orders", 8, "amount_not_positive"),
                   ("orders", 9, "customer_unmatched"), ("order_items", 20, "quantity_not_positive"),
                   ("order_items", 21, "order_unmatched"), ("order_items", 22, "product_unmatched")}


@pytest.mark.parametrize("value, target, exact", [
    ("'12.345'", "decimal(10,2)", False), ("'12.340'", "decimal(10,2)", True), ("4.7D", "int", False), ("4D", "int", True),
    ("'2024-05-01 10:30:00'", "date", False), ("'2024-05-01'", "date", True), ("12.35D", "decimal(10,2)", True),
    ("9223372036854775807", "bigint", True), ("CAST(NULL AS STRING)", "int", True)])
def test_conform_accepts_only_exact_values(spark, value, target, exact):
    schema = spark.sql(f"SELECT CAST(NULL AS {target}) AS v").schema
    conformed = conform_to_schema(spark.sql(f"SELECT {value} AS v"), schema, "2025-07-01 02:00:00")
    if exact:
        assert conformed.count() == len(conformed.collect()) == 1
    else:
        with pytest.raises(Exception, match="cannot convert v"):
            conformed.collect()
