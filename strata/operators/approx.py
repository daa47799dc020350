"""Approximate statistics with bounded error, computed in one distributed pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, column: str, name: str,
                              relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``column`` values per group.

    Sketches merge map-side, so a huge group costs one small sketch per task.
    With ``relative_sd`` 0.01 a 5% error bound is five standard deviations;
    small groups are counted exactly by the sparse representation.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(column, relative_sd).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000,
                     value_name: str | None = None) -> DataFrame:
    """Approximate quantiles of a column: one row per q, (quantile, value).

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is
    at most n / accuracy, so 10,000 stays well inside a 1% rank window.
    """
    qs = [float(q) for q in quantiles]
    value_name = value_name or column
    summary = df.agg(F.percentile_approx(column, qs, accuracy).alias("_values"))
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("v")))
    ).select(F.col("col.q").alias("quantile"), F.col("col.v").alias(value_name))
