"""Hold back the rows that break declared constraints, parents before children."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import code_points
from strata.operators.quality import check_foreign_key
from strata.session import stored

TOO_LONG, PARENT_MISSING = "value_too_long", "parent_missing"


def too_long(rows: DataFrame, key: str, columns: tuple[str, ...], longest: int) -> DataFrame:
    """Keys of rows with a text of more than ``longest`` code points in any of the columns."""
    return rows.where(reduce(lambda a, b: a | b, [code_points(c) > longest for c in columns])).select(key)


def taken(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Keys of rows whose value a row with a smaller key has too; NULLs never clash."""
    first = (rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(key).alias("first_key"), F.count("*").alias("n"))
             .where("n > 1").select(column, "first_key"))
    return rows.join(first, column).where(F.col(key) > F.col("first_key")).select(key)


def orphans(rows: DataFrame, key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Keys of rows whose reference is set but has no parent.

    Only the distinct references are compared with the parents, so neither a hot nor a
    missing reference brings its rows to one task there."""
    missing = check_foreign_key(rows.select(column).distinct(), parent, column, parent_key)
    return rows.join(missing, column).select(key)


def hold_back(tables: dict[str, DataFrame], keys: dict[str, str], bounded_text: dict[str, tuple[str, ...]], longest: int,
              unique: dict[str, tuple[str, ...]], references: tuple[tuple[str, str, str, str], ...]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split ``tables``, given parents first, into rows that satisfy all constraints and rows held back.

    Each table has one row per key. Returns the tables without the rows held back, and these as
    (table_name, row_id, reason): ``value_too_long``, ``<column>_taken`` or ``parent_missing``,
    the first that applies. A value that is too long takes nothing from others, and the
    children of a row held back are held back too.
    """
    kept, held = {}, []
    for name, rows in tables.items():
        key, open_rows = keys[name], stored(rows)
        steps = [(TOO_LONG, lambda r: too_long(r, key, bounded_text[name], longest))] if name in bounded_text else []
        steps += [(f"{c}_taken", lambda r, c=c: taken(r, key, c)) for c in unique.get(name, ())]
        if any(r[0] == name for r in references):
            steps.append((PARENT_MISSING, lambda r: reduce(DataFrame.unionByName, [
                orphans(r, key, column, kept[parent], parent_key) for child, column, parent, parent_key in references if child == name]).distinct()))
        for reason, broken in steps:
            out = stored(broken(open_rows))
            held.append(out.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.lit(reason).alias("reason")))
            open_rows = open_rows.join(out, key, "left_anti")
        kept[name] = open_rows
    return kept, reduce(DataFrame.unionByName, held)
