"""Casting loosely typed batches to a declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructType, TimestampNTZType, TimestampType

from strata.functions.time import instant_literal, wall_time_literal
from strata.schemas import AUDIT_COLUMNS


def strict_cast(c: Column, name: str, dtype) -> Column:
    """Cast that fails the job on a value that does not convert exactly, whatever the
    session's ANSI setting: try_cast gives NULL on failure, and a NULL from a
    non-NULL input raises. So does a number that lost digits or a date that lost its time."""
    target = dtype.simpleString()
    converted = c.try_cast(dtype)
    changed = converted.isNull()
    exact = ("decimal(38,18)" if isinstance(dtype, (IntegralType, DecimalType))
             else "timestamp_ntz" if isinstance(dtype, DateType) else None)
    if exact:
        changed = changed | F.coalesce(c.try_cast(exact) != converted.try_cast(exact), F.lit(False))
    return F.when(c.isNotNull() & changed,
                  F.raise_error(F.concat(F.lit(f"cannot convert {name} to {target}: "), c.cast("string")))
                  ).otherwise(converted).cast(dtype)


def conform_to_schema(df: DataFrame, schema: StructType, run_ts: dt.datetime | str,
                      audit_columns: tuple[str, ...] = AUDIT_COLUMNS) -> DataFrame:
    """The batch in the declared column order and types.

    Present columns are cast strictly; absent audit columns default to the run
    time (as a UTC wall time for ``timestamp_ntz``); other absent columns are
    NULL. Columns the schema does not declare are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is not None:
            out.append(strict_cast(F.col(src), field.name, field.dataType).alias(field.name))
        elif field.name in audit_columns and isinstance(field.dataType, TimestampNTZType):
            out.append(wall_time_literal(run_ts).alias(field.name))
        elif field.name in audit_columns and isinstance(field.dataType, TimestampType):
            out.append(instant_literal(run_ts).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)
