"""Strict typing of stored date and time text, and its rendering back to text.

The log stores ``business_date`` and ``ingested_at`` as text written by many
loaders.  Only canonical forms are trusted:

* a day is exactly ``YYYY-MM-DD`` and a real calendar day;
* an instant is ``YYYY-MM-DD``, one space or ``T``, ``HH:MM:SS``, optionally a
  dot and 1 to 6 fraction digits, naming a real date and time, read as UTC.

Anything else becomes null rather than an error, so one bad row never stops a
run.  Every expression here is a built-in Spark function (no Python UDF), so
typing stays inside whole-stage code generation.  Instants are interpreted in
the session time zone, which jobs pin to UTC (``dayledger.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical text forms accepted as a business day and as an ingestion instant.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a real day to a date; anything else to null.

    The pattern admits only the canonical form; the cast (Spark's own date
    parser, far cheaper than a formatter) then rejects impossible days.
    """
    t = _col(text)
    return F.when(t.rlike(DAY_PATTERN), t.try_cast(T.DateType()))


def parse_instant(text: Column | str) -> Column:
    """Canonical ingestion text to a timestamp (session zone, UTC); else null.

    The pattern admits only the canonical forms; the cast rejects impossible
    dates and times (``24:00:00``, ``23:59:60``, February 30th).
    """
    t = _col(text)
    return F.when(t.rlike(INSTANT_PATTERN), F.translate(t, "T", " ").try_cast(T.TimestampType()))


def as_day(text: Column | str, data_type: T.DataType) -> Column:
    """Type a business-date column, passing an already typed one through."""
    if isinstance(data_type, T.DateType):
        return _col(text)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(_col(text))
    return parse_day(text)


def as_instant(text: Column | str, data_type: T.DataType) -> Column:
    """Type an ingestion-time column, passing an already typed one through."""
    if isinstance(data_type, T.TimestampType):
        return _col(text)
    if isinstance(data_type, T.TimestampNTZType):
        return _col(text).cast(T.TimestampType())
    return parse_instant(text)


def utc_day(instant: Column | str) -> Column:
    """Calendar day of an instant in the (UTC) session zone."""
    return F.to_date(_col(instant))


def render_day(day: Column | str) -> Column:
    """Date as ``YYYY-MM-DD`` text; null stays null."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def render_instant(instant: Column | str) -> Column:
    """Timestamp as ``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when non-zero.

    This is the text form the CSV and relational outputs store; null stays null.
    """
    c = _col(instant)
    return (
        F.when(c.isNull(), F.lit(None).cast(T.StringType()))
        .when(F.date_format(c, "SSSSSS") == "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    )
