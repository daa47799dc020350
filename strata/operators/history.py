"""Look up the value that was in force at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_history(versions: DataFrame, key: str, value: str, stamp: str) -> DataFrame:
    """One row per key with ``history``: the times at which the value changed, oldest first.

    The first entry is the key's first version. Versions that only repeat the value before
    them are left out (NULLs are equal), so a history is as long as there were changes.
    A key is gathered in one task with at most one entry per distinct load and value.
    """
    entries = F.sort_array(F.collect_set(F.struct(F.col(stamp).alias("since"), F.col(value).alias("value")))).alias("all")
    changed = lambda x, i: (i == 0) | ~x["value"].eqNullSafe(F.get("all", i - 1)["value"])
    return (versions.where(F.col(key).isNotNull()).groupBy(key).agg(entries)
            .select(key, F.filter("all", changed).alias("history")))


def value_at(history: Column, at: Column) -> Column:
    """The value in force at a time: that of the last entry at or before it. A time before the
    first entry, and an unknown one, gets the first."""
    past = F.filter(history, lambda x: x["since"] <= at)
    return F.when(F.size(past) > 0, F.get(past, F.size(past) - 1)).otherwise(F.get(history, F.lit(0)))["value"]
