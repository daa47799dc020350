"""The JDBC source's read options, checked with a recording stand-in for Spark's reader
(no database is contacted; the URL and credentials are made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from strata.sources.jdbc import JdbcSource, Partitioning


class RecordingReader:
    """Records options like DataFrameReader and returns itself."""

    def __init__(self):
        self.options = {}
        self.fmt = None

    def format(self, name):
        self.fmt = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self


class FakeSession:
    def __init__(self):
        self.reader = RecordingReader()

    @property
    def read(self):
        return self.reader


def test_partitioned_read_options():
    session = FakeSession()
    src = JdbcSource(session, "jdbc:postgresql://db.example/shop", "public",
                     {"user": "reader", "password": "not-a-real-secret"},
                     partitioning={"orders": Partitioning("order_id", 1, 1000, 8)}, fetchsize=5000)
    src.read("orders")
    opts = session.reader.options
    assert session.reader.fmt == "jdbc"
    assert opts["dbtable"] == '"public"."orders"'
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == \
        ("order_id", "1", "1000", "8")
    assert opts["fetchsize"] == "5000" and opts["preferTimestampNTZ"] == "true" and opts["user"] == "reader"


def test_listing_reads_information_schema_and_source_is_snapshotted():
    session = FakeSession()
    src = JdbcSource(session, "jdbc:postgresql://db.example/shop", "public")
    src.listing()
    assert "information_schema.tables" in session.reader.options["dbtable"]
    assert src.repeatable_reads is False
    assert "partitionColumn" not in session.reader.options


def test_change_filter_is_a_column_predicate(spark):
    """read_changed filters with a plain comparison, which Spark's JDBC reader turns
    into a WHERE clause; here on a local frame standing in for the table."""
    from strata.sources.base import Source

    class Frame(Source):
        def read(self, table):
            return spark.createDataFrame([(1, dt.datetime(2025, 6, 2)), (2, None), (3, dt.datetime(2025, 5, 1))],
                                         "id bigint, updated_at timestamp_ntz")

    got = Frame().read_changed("t", dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    assert [r.id for r in got.collect()] == [1]
    plan = re.sub(r"#\d+", "", got._jdf.queryExecution().optimizedPlan().toString())
    assert "(updated_at > 2025-06-01 00:00:00)" in plan
