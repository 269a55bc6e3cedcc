"""Row filters of a daily run: the lookback window and the as-of cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.model import ProcessingWindow


def in_window(rows: DataFrame, window: ProcessingWindow, day: str = "business_date") -> DataFrame:
    """Rows whose (typed) day lies in the closed window; null days are dropped."""
    return rows.where(window.contains(day))


def outside_window(rows: DataFrame, window: ProcessingWindow, day: str = "business_date") -> DataFrame:
    """The complement of ``in_window``: the rows a restatement must not touch."""
    return rows.where(~F.coalesce(window.contains(day), F.lit(False)))


def known_as_of(rows: DataFrame, cutoff: dt.datetime | Column, arrival: str = "ingested_at") -> DataFrame:
    """Rows ingested strictly before ``cutoff``; null ingestion times are dropped.

    With ``window.cutoff`` this is the log as it stood at the end of the
    process date.  It must run before deduplication: removing a later event
    changes which event of an order is the latest.
    """
    bound = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return rows.where(F.col(arrival) < bound)


def known_by_end_of(rows: DataFrame, day: dt.date, arrival: str = "ingested_at") -> DataFrame:
    """Rows ingested before the midnight that ends ``day``."""
    return known_as_of(rows, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), arrival)
