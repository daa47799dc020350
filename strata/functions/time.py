"""Timestamps: load instants (zoned ``timestamp``, UTC) and source wall times (``timestamp_ntz``).

Source change times carry no zone; the lake reads them as UTC wall times. Load
stamps are instants. Literals are built from exact microsecond values so that
they do not depend on the Python process's local zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def parse_instant(value: str | dt.datetime | None) -> dt.datetime | None:
    """Read an instant; naive datetimes and strings without a zone are taken as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip().removesuffix(" UTC").replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def now_utc() -> dt.datetime:
    """One reading of the clock, as a UTC instant."""
    return dt.datetime.now(UTC)


def to_micros(instant: dt.datetime) -> int:
    """Exact microseconds since the epoch of an instant."""
    return (parse_instant(instant) - _EPOCH) // dt.timedelta(microseconds=1)


def from_micros(micros: int | None) -> dt.datetime | None:
    """A UTC instant from microseconds since the epoch."""
    if micros is None:
        return None
    return _EPOCH + dt.timedelta(microseconds=int(micros))


def wall_time_text(instant: dt.datetime) -> str:
    """UTC wall time of an instant with microseconds, e.g. '2025-07-01 02:00:00.000000'."""
    return parse_instant(instant).strftime("%Y-%m-%d %H:%M:%S.%f")


def instant_literal(instant: str | dt.datetime) -> Column:
    """A ``timestamp`` literal for an instant, independent of any time zone setting."""
    return F.timestamp_micros(F.lit(to_micros(parse_instant(instant))))


def wall_time_literal(instant: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding the UTC wall time of an instant."""
    return F.lit(wall_time_text(parse_instant(instant))).cast("timestamp_ntz")


def wall_time_to_instant(value: dt.datetime | None) -> dt.datetime | None:
    """A collected ``timestamp_ntz`` value (naive) read as a UTC instant."""
    return None if value is None else value.replace(tzinfo=UTC)
