"""Operators over an append-only bronze log of row versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import instant_literal
from strata.schemas import CHANGE_COLUMN, STAMP_COLUMN


def latest_version(df: DataFrame, keys: str | Sequence[str],
                   order_by: Sequence[str] = (CHANGE_COLUMN, STAMP_COLUMN)) -> DataFrame:
    """One current row per key: the greatest ``order_by`` values, NULL older than any value.

    Implemented as ``max(struct(order_by..., rest...))`` per key: an aggregate,
    so each map task first reduces its own versions of a key (partial
    aggregation) and a key with very many versions is never gathered whole into
    one task, unlike a window over the key. Struct ordering compares fields in
    order with NULL lowest; rows still tied are identical copies.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    latest = F.max(F.struct(*[F.col(c) for c in (*order_by, *rest)])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in
                                                       df.columns if c not in keys]).select(*df.columns)


def read_as_of(df: DataFrame, ts: dt.datetime | str, stamp_column: str = STAMP_COLUMN) -> DataFrame:
    """The log as it stood after the load at ``ts``: rows stamped at or before it."""
    return df.where(F.col(stamp_column) <= instant_literal(ts))


def compact_versions(df: DataFrame, stamp_column: str = STAMP_COLUMN) -> DataFrame:
    """Each distinct row version once, stamped with the earliest load that brought it.

    Removes re-appended batches and repeated loads of the same version while
    keeping every distinct version. Grouping is on all source columns (key
    included), so no single group is large and aggregation is map-side first.
    """
    cols = [c for c in df.columns if c != stamp_column]
    return df.groupBy(*cols).agg(F.min(stamp_column).alias(stamp_column)).select(*df.columns)


def version_intervals(df: DataFrame, key: str, value_columns: Sequence[str],
                      stamp_column: str = STAMP_COLUMN) -> DataFrame:
    """Validity intervals of each key's versions (type-2 history).

    Rows of a key are ordered by load stamp; a row equal to the key's previous
    row on ``value_columns`` (NULLs equal) is not a new version. Each version
    gets valid_from (its stamp), valid_to (the next version's valid_from, NULL for
    the last) and is_current.

    The window is partitioned by key. A key appears at most once per load (plus
    rare re-appended batches), so a partition holds at most a few rows per load
    however large the table grows.
    """
    ordered = Window.partitionBy(key).orderBy(F.col(stamp_column).asc())
    same_as_previous = F.lit(True)
    for c in value_columns:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(ordered))
    first_row = F.row_number().over(ordered) == 1
    marked = df.select(key, *value_columns, stamp_column,
                       (first_row | ~F.coalesce(same_as_previous, F.lit(False))).alias("_new"))
    versions = marked.where("_new").drop("_new")
    by_key = Window.partitionBy(key).orderBy(F.col(stamp_column).asc())
    valid_to = F.lead(stamp_column).over(by_key)
    return versions.select(
        key, *value_columns,
        F.col(stamp_column).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def load_freshness(df: DataFrame, change_column: str = CHANGE_COLUMN,
                   stamp_column: str = STAMP_COLUMN) -> DataFrame:
    """Per load stamp: rows, rows without a change time, rows changed after the load
    (future-dated), and the greatest and mean delay in seconds between a row's
    change time (a UTC wall time) and its load, over rows changed before the load.

    One aggregation grouped by stamp; the first load, which holds most rows, is
    combined map-side like any other.
    """
    # with the session in UTC, the wall-time cast reads the change time as UTC
    lag = F.unix_micros(F.col(stamp_column)) - F.unix_micros(F.col(change_column).cast("timestamp"))
    on_time = F.col(change_column).isNotNull() & (lag >= 0)
    return df.groupBy(stamp_column).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col(change_column).isNull(), 1)).alias("null_change_rows"),
        F.count(F.when(lag < 0, 1)).alias("future_rows"),
        (F.max(F.when(on_time, lag)).cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")
        .alias("max_lag_seconds"),
        F.round(F.avg(F.when(on_time, lag)) / 1_000_000, 3).alias("avg_lag_seconds"),
    )
