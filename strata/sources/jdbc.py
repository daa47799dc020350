"""A relational source read over JDBC, as the bronze loader's production source.

Reads are split across executors by ranges of the key, which the database finds itself,
or by given bounds of a numeric column. Change filters are pushed to the database as a
WHERE clause. Timestamps without zone are read as ``timestamp_ntz``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.sources.base import Source, range_conditions

# The standard information_schema listing, with each table's single-column
# primary key and whether it has an updated_at column.
_LISTING_SQL = """(
SELECT t.table_schema, t.table_name, t.table_type,
       (SELECT MIN(k.column_name) FROM information_schema.table_constraints c
          JOIN information_schema.key_column_usage k
            ON c.constraint_name = k.constraint_name AND c.table_schema = k.table_schema
         WHERE c.constraint_type = 'PRIMARY KEY' AND c.table_schema = t.table_schema
           AND c.table_name = t.table_name) AS key_column,
       (SELECT MIN(col.column_name) FROM information_schema.columns col
         WHERE col.table_schema = t.table_schema AND col.table_name = t.table_name
           AND col.column_name = 'updated_at') AS change_column
FROM information_schema.tables t
) AS source_listing"""


# The greatest key of each of several parts with equally many rows.
_CUTS_SQL = """(
SELECT MAX(k) AS upper_key
FROM (SELECT "{key}" AS k, NTILE({ranges}) OVER (ORDER BY "{key}") AS part FROM "{schema}"."{table}") AS numbered
GROUP BY part) AS key_cuts"""


@dataclass(frozen=True)
class Partitioning:
    """How to split one table's read: a numeric column, its bounds and the task count."""

    column: str
    lower: int
    upper: int
    partitions: int


class JdbcSource(Source):
    """Tables of one schema of a JDBC database."""

    repeatable_reads = False  # rows change while a load runs

    def __init__(self, spark: SparkSession, url: str, schema: str, properties: dict[str, str] | None = None,
                 partitioning: dict[str, Partitioning] | None = None, fetchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})
        self.fetchsize = fetchsize

    def _reader(self):
        reader = (self.spark.read.format("jdbc").option("url", self.url)
                  .option("fetchsize", str(self.fetchsize)).option("preferTimestampNTZ", "true"))
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def read(self, table: str) -> DataFrame:
        reader = self._reader().option("dbtable", f'"{self.schema}"."{table}"')
        split = self.partitioning.get(table)
        if split is not None:
            reader = (reader.option("partitionColumn", split.column).option("lowerBound", str(split.lower))
                      .option("upperBound", str(split.upper)).option("numPartitions", str(split.partitions)))
        return reader.load()

    def key_cuts(self, table: str, key: str, ranges: int) -> list[int]:
        """As for every source; the database numbers its rows along the key's index."""
        cuts = _CUTS_SQL.format(key=key, ranges=int(ranges), schema=self.schema, table=table)
        return sorted(r["upper_key"] for r in self._reader().option("dbtable", cuts).load().collect())[:-1]

    def read_in_ranges(self, table: str, key: str, cuts: list[int]) -> DataFrame:
        """One connection and one task for each part of the keys."""
        options = {"fetchsize": str(self.fetchsize), "preferTimestampNTZ": "true", **self.properties}
        return self.spark.read.jdbc(self.url, f'"{self.schema}"."{table}"', predicates=range_conditions(f'"{key}"', cuts),
                                    properties=options)

    def listing(self) -> DataFrame:
        return self._reader().option("dbtable", _LISTING_SQL).load()
