"""Dates and UTC timestamps, independent of the session time zone.

Raw files carry dates as ISO text and ingestion times as
``YYYY-MM-DD HH:MM:SS[.ffffff]`` text in UTC.  Parsing appends an explicit
``Z`` so the instant never depends on ``spark.sql.session.timeZone``, and the
UTC calendar date of an instant is taken from its epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _fail_if_unreadable(text: Column, parsed: Column, what: str) -> Column:
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def parse_date(text: Column, strict: bool = False) -> Column:
    """ISO date text (``YYYY-MM-DD``) to ``date``; impossible, partial or other text gives NULL, or fails when strict."""
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    return _fail_if_unreadable(text, parsed, "date") if strict else parsed


def parse_utc_timestamp(text: Column, strict: bool = False) -> Column:
    """UTC timestamp text to ``timestamp``, fractional seconds kept."""
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return _fail_if_unreadable(text, parsed, "timestamp") if strict else parsed


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal read in UTC, e.g. ``'2024-12-31 18:00:00'``."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        value = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value + "Z").cast("timestamp")


def date_literal(value: str | _dt.date) -> Column:
    """A date literal from ISO text or a ``datetime.date``."""
    return F.lit(str(value)).cast("date")
