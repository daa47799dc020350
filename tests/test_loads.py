"""Incremental load sequences on a small changing source (rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from strata.operators.versions import read_as_of
from strata.plans.ingest import high_water_mark, load_table
from strata.sinks.lake import Lake
from strata.sources.base import Source

UTC = dt.timezone.utc
SCHEMA = "id bigint, name string, created_at timestamp_ntz, updated_at timestamp_ntz"


class FrameSource(Source):
    """A source whose single table is whatever DataFrame it currently holds."""

    def __init__(self, df: DataFrame):
        self.df = df

    def read(self, table: str) -> DataFrame:
        return self.df


def ts(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture
def source_rows():
    first = [(1, "A", ts(1, 1), ts(1, 10)), (2, "B", ts(1, 1), ts(1, 20))]
    second = [(1, "A2", ts(1, 1), ts(2, 1, 12)), (3, "C", ts(1, 2), ts(1, 25)), (4, "D", ts(1, 3), ts(2, 1)),
              (5, "E", ts(1, 4), ts(1, 5)), (6, "F", ts(1, 5), None)]
    return first, second


@pytest.mark.parametrize("mode,expected", [("stamp", 3), ("updated_at", 5), ("lookback", 6)])
def test_load_sequence(spark, source_rows, mode, expected):
    first, second = source_rows
    lake = Lake.isolated(spark)
    src = FrameSource(spark.createDataFrame(first, SCHEMA))
    kwargs = {}
    if mode != "stamp":
        kwargs["watermark_column"] = "updated_at"
    if mode == "lookback":
        kwargs.update(lookback=dt.timedelta(days=30), key="id")
    res = load_table(src, "t", lake, run_ts=dt.datetime(2024, 2, 1, tzinfo=UTC), **kwargs)
    assert res.created and res.rows == 2
    src.df = spark.createDataFrame(second, SCHEMA)
    load_table(src, "t", lake, run_ts=dt.datetime(2024, 2, 2, tzinfo=UTC), **kwargs)
    assert lake.read("bronze", "t").count() == expected
    again = load_table(src, "t", lake, run_ts=dt.datetime(2024, 2, 3, tzinfo=UTC), **kwargs)
    assert again.rows == 0
    assert lake.read("bronze", "t").count() == expected
    as_of = read_as_of(lake.read("bronze", "t"), dt.datetime(2024, 2, 1, tzinfo=UTC))
    assert sorted(r.name for r in as_of.collect()) == ["A", "B"]


def test_first_load_writes_once_and_stamps_last(spark, source_rows):
    lake = Lake.isolated(spark)
    src = FrameSource(spark.createDataFrame(source_rows[1], SCHEMA))
    run = dt.datetime(2025, 7, 1, 2, tzinfo=UTC)
    res = load_table(src, "t", lake, run_ts=run)
    stored = lake.read("bronze", "t")
    assert res.rows == 5 and stored.count() == 5
    assert stored.columns[-1] == "ingestion_timestamp"
    assert high_water_mark(lake, "t") == run
    assert high_water_mark(lake, "missing") is None


def test_empty_batch_writes_nothing(spark, source_rows):
    lake = Lake.isolated(spark)
    src = FrameSource(spark.createDataFrame(source_rows[0], SCHEMA))
    res = load_table(src, "t", lake, run_ts=dt.datetime(2025, 7, 1, tzinfo=UTC), since="2030-01-01 00:00:00")
    assert res.rows == 0 and not res.created
    assert not lake.exists("bronze", "t")


def test_lookback_needs_a_key(spark, source_rows):
    lake = Lake.isolated(spark)
    src = FrameSource(spark.createDataFrame(source_rows[0], SCHEMA))
    load_table(src, "t", lake, run_ts=dt.datetime(2024, 2, 1, tzinfo=UTC))
    with pytest.raises(ValueError):
        load_table(src, "t", lake, run_ts=dt.datetime(2024, 2, 2, tzinfo=UTC), watermark_column="updated_at",
                   lookback=dt.timedelta(days=1))


def test_resume_from_files_after_restart(spark, source_rows):
    lake = Lake.isolated(spark)
    src = FrameSource(spark.createDataFrame(source_rows[0], SCHEMA))
    load_table(src, "t", lake, run_ts=dt.datetime(2024, 2, 1, tzinfo=UTC))
    path = lake.location("bronze", "t")
    fresh = Lake(spark, root=f"{lake.root}/fresh", prefix=lake.prefix + "x")  # a catalog that never saw the table
    fresh.register("bronze", "t", path)
    src.df = spark.createDataFrame(source_rows[1], SCHEMA)
    res = load_table(src, "t", fresh, run_ts=dt.datetime(2024, 2, 2, tzinfo=UTC))
    assert res.rows == 1  # only A changed after the stored stamp
    assert fresh.read("bronze", "t").count() == 3


def test_changing_source_is_read_once(spark, source_rows):
    """A source without repeatable reads is snapshotted: later changes to it do not
    leak into the batch that was counted and written."""
    lake = Lake.isolated(spark)

    class Changing(FrameSource):
        repeatable_reads = False

        def __init__(self, df):
            super().__init__(df)
            self.reads = 0

        def read(self, table):
            self.reads += 1
            return self.df

    src = Changing(spark.createDataFrame(source_rows[1], SCHEMA))
    res = load_table(src, "t", lake, run_ts=dt.datetime(2025, 7, 1, tzinfo=UTC))
    assert src.reads == 1 and res.rows == 5
    assert lake.read("bronze", "t").count() == 5
