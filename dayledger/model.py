"""Schemas of the event log and the daily summary, and the processing window.

Three clocks meet here: ``business_date`` says which day an order belongs to,
``ingested_at`` says when the log learned of an event, and the process date
``P`` is the logical date of a run.  A run with lookback ``L`` recomputes the
closed window ``[P - L, P]`` as the log stood at the end of ``P``.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event columns in their stored (text) form, in staging order.
EVENT_COLUMNS = (
    "event_id",
    "order_id",
    "customer_id",
    "status",
    "amount",
    "business_date",
    "ingested_at",
    "source_file",
)

STORED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("business_date", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TYPED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SUMMARY_COLUMNS = (
    "business_date",
    "status",
    "orders_count",
    "customers_count",
    "total_amount",
    "max_ingested_at",
    "processed_for_date",
    "processed_at",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("business_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("customers_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("max_ingested_at", T.TimestampType()),
        T.StructField("processed_for_date", T.DateType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

SUMMARY_KEY = ("business_date", "status")
ORDER_DAY_KEY = ("order_id", "business_date")

DEFAULT_LOOKBACK_DAYS = 2

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_process_date(value: str | dt.date) -> dt.date:
    """Validate a process date given as ``YYYY-MM-DD`` text (or a date)."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"process date must be a date, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.fullmatch(value):
        raise ValueError(f"process date must be YYYY-MM-DD: {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"process date is not a calendar day: {value!r}") from exc


def parse_lookback(value: int) -> int:
    """Validate a lookback length in days: an integer, zero or more."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"lookback must be an integer number of days: {value!r}")
    if value < 0:
        raise ValueError(f"lookback must not be negative: {value}")
    return value


@dataclass(frozen=True)
class ProcessingWindow:
    """The closed range of business dates ``[P - L, P]`` that one run restates."""

    process_date: dt.date
    lookback_days: int

    @classmethod
    def of(cls, process_date: str | dt.date, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> "ProcessingWindow":
        return cls(parse_process_date(process_date), parse_lookback(lookback_days))

    @property
    def start(self) -> dt.date:
        return self.process_date - dt.timedelta(days=self.lookback_days)

    @property
    def end(self) -> dt.date:
        return self.process_date

    @property
    def cutoff(self) -> dt.datetime:
        """First instant after the process date (UTC, naive): the as-of bound."""
        return dt.datetime.combine(self.process_date + dt.timedelta(days=1), dt.time())

    def days(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range(self.lookback_days + 1)]

    def contains(self, day: Column | str) -> Column:
        """Predicate: ``day`` lies in the window, both ends included."""
        col = F.col(day) if isinstance(day, str) else day
        return col.between(F.lit(self.start), F.lit(self.end))

    def start_iso(self) -> str:
        return self.start.isoformat()

    def end_iso(self) -> str:
        return self.end.isoformat()


def close_of_day(day: dt.date) -> dt.datetime:
    """Midnight that ends ``day``: the default stamp of the run for that day.

    A run's ``processed_at`` defaults to the instant its as-of view closes, so a
    rerun reproduces its rows exactly; jobs accept an explicit wall-clock stamp.
    """
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
