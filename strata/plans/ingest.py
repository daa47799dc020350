"""Incremental bronze loads: source -> append-only bronze log.

One load of a table:

1. read the watermark from the target (by default the latest load stamp),
2. read the source rows changed after it, with the filter pushed into the scan,
3. optionally re-read a lookback window and skip versions already stored,
4. stamp the batch with one run time, as its last column,
5. write nothing (and create nothing) for an empty batch,
6. otherwise create the target from the batch's columns if missing, then
   append the batch exactly once. Columns that the source has gained since the last
   load are added to the target, and those it has lost are filled with NULL.

A batch from a source that may change while the load runs (a live database)
is first checkpointed to the shared checkpoint folder: the source is read once,
and a task retried after an executor loss re-reads the snapshot, not the source.

The loader keeps no state of its own: the watermark is recomputed from the
target, so a restart resumes where the stored table ends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from strata.functions.time import from_micros, instant_literal, now_utc, parse_instant, wall_time_literal, \
    wall_time_to_instant
from strata.schemas import CHANGE_COLUMN, STAMP_COLUMN
from strata.session import checkpoint_dir
from strata.sinks.lake import Lake
from strata.sources.base import Source
from strata.sources.discovery import loadable_tables

BRONZE = "bronze"


@dataclass
class LoadResult:
    """What one table load did."""

    table: str
    target: str
    loaded: bool
    rows: int | None
    watermark: dt.datetime | None
    created: bool
    cuts: list[int] | None = None  # between the key ranges of a first load


def column_max(df: DataFrame, column: str) -> dt.datetime | None:
    """Greatest value of a timestamp column as a UTC instant, None when there is none.

    Zoned timestamps travel as exact microseconds; wall-clock timestamps are read
    as UTC. Only the one scalar reaches the driver.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampType):
        return from_micros(df.agg(F.unix_micros(F.max(column))).first()[0])
    if isinstance(dtype, TimestampNTZType):
        return wall_time_to_instant(df.agg(F.max(column)).first()[0])
    raise TypeError(f"{column} is {dtype.simpleString()}, not a timestamp")


def high_water_mark(lake: Lake, table: str, column: str = STAMP_COLUMN, layer: str = BRONZE) -> dt.datetime | None:
    """Latest load time of a bronze table (or greatest value of ``column``).

    None when the table is missing or empty; any other failure is raised.
    """
    if not lake.exists(layer, table):
        return None
    return column_max(lake.read(layer, table), column)


def stamp(batch: DataFrame, run_ts: dt.datetime | str, column: str = STAMP_COLUMN) -> DataFrame:
    """Add the load time as the last column, the same instant for every row."""
    return batch.withColumn(column, instant_literal(run_ts))


def skip_stored_versions(candidates: DataFrame, stored: DataFrame, key: str, since: dt.datetime,
                         change_column: str = CHANGE_COLUMN) -> DataFrame:
    """Drop candidates whose (key, change time) the target already holds.

    Only stored rows changed after ``since`` can match a candidate, so the
    stored side is pruned by the same pushed-down filter before the anti-join.
    """
    window = stored.where(F.col(change_column) > wall_time_literal(since)).select(key, change_column)
    return candidates.join(window, [key, change_column], "left_anti")


def _rows_with_stamp(lake: Lake, layer: str, table: str, run_ts: dt.datetime) -> int:
    # Stamps are written as INT64 microseconds, so Parquet row-group statistics
    # let this count skip every file of earlier loads.
    return lake.read(layer, table).where(F.col(STAMP_COLUMN) == instant_literal(run_ts)).count()


def load_table(source: Source, table: str, lake: Lake, target: str | None = None, *,
               run_ts: dt.datetime | str | None = None, watermark_column: str | None = None,
               lookback: dt.timedelta | None = None, key: str | None = None,
               since: dt.datetime | str | None = None, change_column: str = CHANGE_COLUMN,
               ranges: int | None = None, layer: str = BRONZE) -> LoadResult:
    """Load one source table into its bronze table (see the module docstring).

    ``watermark_column`` None uses the latest load stamp; a change column such as
    ``updated_at`` uses the greatest change time already stored. ``lookback``
    re-reads that much before the watermark and needs ``key`` to skip stored
    versions. ``since`` overrides the watermark. With ``ranges`` and a ``key``, a whole
    table is read as that many key ranges of about equal size, side by side.
    """
    target = target or table
    run_ts = parse_instant(run_ts) if run_ts is not None else now_utc()
    if since is not None:
        watermark = parse_instant(since)
    else:
        watermark = high_water_mark(lake, target, watermark_column or STAMP_COLUMN, layer)
    lower = watermark - lookback if (watermark is not None and lookback) else watermark
    cuts = source.key_cuts(table, key, ranges) if ranges and key and lower is None else None
    batch = source.read_changed(table, lower, change_column) if cuts is None else source.read_in_ranges(table, key, cuts)
    if lookback and lower is not None and lake.exists(layer, target):
        if key is None:
            raise ValueError("a lookback load needs the table's key")
        batch = skip_stored_versions(batch, lake.read(layer, target), key, lower, change_column)
    stamped = stamp(batch, run_ts)
    if not source.repeatable_reads:
        # one read of a changing source, kept in the shared checkpoint folder
        checkpoint_dir(stamped.sparkSession)
        stamped = stamped.checkpoint(eager=True)
    if stamped.isEmpty():
        return LoadResult(table, target, True, 0, watermark, False, cuts)
    created = lake.create_like(stamped, layer, target)
    # Rows already carrying this stamp exist only if an earlier load used the same
    # run time; with the load-stamp watermark that shows without another scan.
    stamp_watermark = watermark_column is None and since is None
    if created or (stamp_watermark and watermark is not None and watermark < run_ts):
        before = 0
    else:
        before = _rows_with_stamp(lake, layer, target, run_ts)
    lake.append_evolving(stamped, layer, target)
    rows = _rows_with_stamp(lake, layer, target, run_ts) - before
    return LoadResult(table, target, True, rows, watermark, created, cuts)


def appended_rows(lake: Lake, table: str, run_ts: dt.datetime | str, layer: str = BRONZE) -> DataFrame:
    """The rows a load at ``run_ts`` appended, read back from the stored table."""
    return lake.read(layer, table).where(F.col(STAMP_COLUMN) == instant_literal(parse_instant(run_ts)))


def strip_prefix(prefix: str) -> Callable[[str], str]:
    """Target naming rule: source table ``<prefix>X`` loads into bronze table ``X``."""
    return lambda name: name[len(prefix):] if name.startswith(prefix) else name


def load_tables(source: Source, lake: Lake, schema: str, *, run_ts: dt.datetime | str | None = None,
                target_name: Callable[[str], str] = lambda n: n, ranges: int | None = None,
                layer: str = BRONZE) -> list[LoadResult]:
    """Discover a source schema's tables and load each into its bronze table.

    Every table gets its own watermark; one run time stamps all of them. Views and
    tables without a change column are reported as not loaded. ``ranges`` splits the
    first load of each table by its key.
    """
    run_ts = parse_instant(run_ts) if run_ts is not None else now_utc()
    lake.create_namespace(layer)
    results = []
    for row in loadable_tables(source.listing(), schema).collect():  # a list of table names
        name, target = row["table_name"], target_name(row["table_name"])
        if row["loadable"]:
            results.append(load_table(source, name, lake, target, run_ts=run_ts, change_column=row["change_column"],
                                      key=row["key_column"], ranges=ranges, layer=layer))
        else:
            results.append(LoadResult(name, target, False, None, None, False))
    return results


def load_schema(source: Source, lake: Lake, schema: str, *, run_ts: dt.datetime | str | None = None,
                target_name: Callable[[str], str] = lambda n: n, ranges: int | None = None,
                layer: str = BRONZE) -> DataFrame:
    """``load_tables`` as (table_name, loaded, rows_loaded, watermark), one row per discovered table."""
    results = load_tables(source, lake, schema, run_ts=run_ts, target_name=target_name, ranges=ranges, layer=layer)
    return lake.spark.createDataFrame([(r.table, r.loaded, r.rows, r.watermark) for r in results],
                                      "table_name string, loaded boolean, rows_loaded bigint, watermark timestamp")


def range_counts(stored: DataFrame, key: str, cuts: list[int]) -> DataFrame:
    """What a table loaded in key ranges holds of each: (range_no, lower_key, upper_key, row_count)."""
    below = F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c < F.col(key)) if cuts else F.array()
    return stored.groupBy((F.size(below) + 1).alias("range_no")).agg(
        F.min(key).alias("lower_key"), F.max(key).alias("upper_key"), F.count("*").alias("row_count"))
