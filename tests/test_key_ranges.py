"""Reads in key ranges, and loads from sources whose columns change."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.jobs import loads
from strata.jobs.common import read
from strata.plans.ingest import load_table
from strata.sinks.lake import Lake, catalog_name, table_name
from strata.sources.base import range_conditions
from strata.sources.jdbc import _CUTS_SQL, JdbcSource
from tests.conftest import data_dir
from tests.test_loads import FrameSource


def keyed(spark, keys):
    return FrameSource(spark.createDataFrame([(k,) for k in keys], "id bigint"))


@pytest.mark.parametrize("n", [0, 1, 3, 7, 8, 9, 15, 17, 100])
def test_ranges_of_small_tables(spark, n):
    keys = [(-1) ** i * i**7 for i in range(n)]
    source = keyed(spark, keys)
    cuts = source.key_cuts("t", "id", 8)
    parts = [source.df.where(c).count() for c in range_conditions("id", cuts)]
    assert sum(parts) == source.read_in_ranges("t", "id", cuts).count() == n
    assert len(parts) == max(1, min(8, n))
    if n:
        assert all(n / len(parts) / 2 <= p <= 2 * n / len(parts) for p in parts)


def test_ranges_follow_uneven_keys(spark):
    """Most keys stand close together, the others very far apart."""
    source = FrameSource(spark.range(300_000).select(F.when(F.col("id") < 290_000, F.col("id")).otherwise(F.col("id") * 10**9).alias("id")))
    cuts = source.key_cuts("t", "id", 8)
    parts = [source.df.where(c).count() for c in range_conditions("id", cuts)]
    assert len(parts) == 8 and all(30_000 < p < 45_000 for p in parts)


def test_database_finds_its_ranges():
    con = duckdb.connect()
    con.execute("CREATE SCHEMA shop")
    con.execute('CREATE TABLE shop."order-items" AS SELECT i * i AS id FROM range(1, 42) t(i)')
    cuts = con.sql("SELECT * FROM " + _CUTS_SQL.format(key="id", ranges=8, schema="shop", table="order-items")).fetchall()
    ends = sorted(c for c, in cuts)
    counts = [con.sql(f'SELECT count(*) FROM shop."order-items" WHERE {c}').fetchall()[0][0] for c in range_conditions('"id"', ends[:-1])]
    assert len(counts) == 8 and sum(counts) == 41 and {5, 6} == set(counts)


def test_database_reads_one_part_per_range():
    class Session:
        read = property(lambda self: self)

        def jdbc(self, url, table, predicates, properties):
            self.asked = (table, predicates, properties["fetchsize"])

    session = Session()
    JdbcSource(session, "jdbc:postgresql://db.example/shop", "public").read_in_ranges("orders", "order_id", [5, 9])
    assert session.asked == ('"public"."orders"', ['"order_id" <= 5', '"order_id" > 5 AND "order_id" <= 9', '"order_id" > 9'], "10000")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_first_load_in_ranges(spark, folder):
    found = {}
    for r in loads.parallel_source_load(spark, data_dir(folder)).collect():
        found.setdefault(r.table_name, {})[r.range_no] = r
    assert set(found) == {"src_customers", "src_products", "src_orders", "src_order_items"}
    for name, ranges in found.items():
        source = read(spark, data_dir(folder), name)
        n, parts = source.count(), [ranges[i] for i in range(1, len(ranges) + 1)]
        assert len(parts) == min(8, n) and sum(r.row_count for r in parts) == n
        assert all(n / len(parts) / 2 <= r.row_count <= 2 * n / len(parts) for r in parts)
        assert all(a.upper_key < b.lower_key for a, b in zip(parts, parts[1:]))


def test_load_follows_columns_of_the_source(spark):
    when = lambda day: dt.datetime(2025, 1, day)
    lake = Lake.isolated(spark)
    source = FrameSource(spark.createDataFrame([(1, "a", when(1))], "id bigint, name string, updated_at timestamp_ntz"))
    load_table(source, "order-items", lake, run_ts=when(2))
    source.df = spark.createDataFrame([(1, 7, when(3))], "id bigint, points int, updated_at timestamp_ntz")
    load_table(source, "order-items", lake, run_ts=when(4))
    stored = lake.read("bronze", "order-items")
    assert stored.columns == ["id", "name", "updated_at", "ingestion_timestamp", "points"]
    assert {(r.id, r.name, r.points) for r in stored.collect()} == {(1, "a", None), (1, None, 7)}
    assert [r.table_name for r in lake.list_tables("bronze").collect()] == ["order-items"]
    source.df = spark.createDataFrame([("1", when(5))], "id string, updated_at timestamp_ntz")
    with pytest.raises(TypeError):
        load_table(source, "order-items", lake, run_ts=when(6))
    assert lake.read("bronze", "order-items").count() == 2

    # After a restart the table is known by its files only, and keeps the added column.
    again = Lake(spark, root=f"{lake.root}/again", prefix=lake.prefix + "x")
    assert set(again.register("bronze", "order-items", lake.location("bronze", "order-items")).columns) == set(stored.columns)


@given(st.text(alphabet="ax2d_-. é", max_size=12), st.text(alphabet="ax2d_-. é", max_size=12))
def test_catalog_names_are_reversible(a, b):
    assert table_name(catalog_name(a)) == a
    assert set(catalog_name(a)) <= set("abcdefghijklmnopqrstuvwxyz0123456789_")
    assert (catalog_name(a) == catalog_name(b)) == (a == b)
