"""What every source offers: whole reads, change-filtered reads and a table listing."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import wall_time_literal
from strata.schemas import CHANGE_COLUMN


RANK_ACCURACY = 100_000  # ranges may be off their equal share by this part of the table's rows


class Source:
    """A source of tables. Subclasses implement ``read`` and ``listing``.

    ``repeatable_reads`` says whether reading the same table twice gives the same
    rows (immutable files do; a live database does not). Loads from a source
    without repeatable reads snapshot each batch once, so the count, the write
    and any task retried after an executor loss all see the same rows.
    """

    repeatable_reads = True

    def read(self, table: str) -> DataFrame:
        raise NotImplementedError

    def listing(self) -> DataFrame:
        """The source's own table listing:
        (table_schema, table_name, table_type, key_column, change_column)."""
        raise NotImplementedError

    def read_changed(self, table: str, since: dt.datetime | None, change_column: str = CHANGE_COLUMN) -> DataFrame:
        """Rows whose change column is strictly later than ``since`` read as a UTC wall
        time; NULL never qualifies. With ``since`` None, the whole table.

        The predicate is a plain column comparison with a literal, so Spark pushes
        it into the scan (Parquet row-group skipping, or the JDBC WHERE clause).
        """
        df = self.read(table)
        if since is None:
            return df
        return df.where(F.col(change_column) > wall_time_literal(since))

    def key_cuts(self, table: str, key: str, ranges: int) -> list[int]:
        """Keys that cut a table into ``ranges`` parts of nearly equal row counts.

        Each is the greatest key of its part; the last part has none, so it also takes keys
        added later. The cuts follow the rows, however unevenly the keys are spread. A table
        with fewer rows than ``ranges`` is cut after every row. Only the key column is read.
        """
        shares = [i / ranges for i in range(1, ranges + 1)]
        ends = self.read(table).agg(F.percentile_approx(key, shares, RANK_ACCURACY)).first()[0] or []
        return sorted(set(ends))[:-1]

    def read_in_ranges(self, table: str, key: str, cuts: list[int]) -> DataFrame:
        """The whole table as one read for each part of its keys, every row in one of them."""
        return reduce(DataFrame.unionByName, [self.read(table).where(condition) for condition in range_conditions(f"`{key}`", cuts)])


def range_conditions(key: str, cuts: list[int]) -> list[str]:
    """A condition on the key for each part between the cuts, both ends open."""
    if not cuts:
        return ["true"]
    inner = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} <= {cuts[0]}", *inner, f"{key} > {cuts[-1]}"]
