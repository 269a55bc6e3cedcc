"""The daily summary: one row per business date and status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.functions.money import exact_total
from dayledger.operators.filters import in_window, known_as_of
from dayledger.operators.latest import latest_per_key
from dayledger.model import SUMMARY_COLUMNS, ProcessingWindow, close_of_day


def summary_measures(orders_unique: bool = False) -> list[Column]:
    """Distinct orders and customers, exact total, latest ingestion.

    With ``orders_unique`` the caller guarantees one row per order within a
    group (true after latest-event resolution per order and day), so a plain
    count replaces the distinct count and Spark plans the aggregate without an
    ``Expand`` of the input.
    """
    orders = F.count("order_id") if orders_unique else F.count_distinct("order_id")
    return [
        orders.alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        exact_total("amount").alias("total_amount"),
        F.max("ingested_at").alias("max_ingested_at"),
    ]


def with_run_stamp(
    summary: DataFrame,
    process_date: dt.date | Column,
    processed_at: dt.datetime | Column | None = None,
) -> DataFrame:
    """Add ``processed_for_date`` and ``processed_at`` as literals of one run.

    One literal per run (never ``current_timestamp()``, which is evaluated
    again by each action) keeps every output of a run on the same stamp.
    ``processed_at`` defaults to the close of the process date.
    """
    if processed_at is None:
        if isinstance(process_date, Column):
            processed_at = F.to_timestamp(F.date_add(process_date, 1))
        else:
            processed_at = close_of_day(process_date)
    pfd = process_date if isinstance(process_date, Column) else F.lit(process_date)
    pat = processed_at if isinstance(processed_at, Column) else F.lit(processed_at)
    return summary.withColumns(
        {
            "processed_for_date": pfd.cast(T.DateType()),
            "processed_at": pat.cast(T.TimestampType()),
        }
    )


def daily_summary(
    rows: DataFrame,
    process_date: dt.date,
    processed_at: dt.datetime | None = None,
    orders_unique: bool = False,
) -> DataFrame:
    """Summarize rows per ``(business_date, status)`` without filtering them.

    Status is grouped byte for byte (``PAID``, ``paid `` and the empty string
    are separate groups) and a null day forms its own group.  Counts are
    distinct, so a retried event does not add to them.  Aggregation is partial
    (map side) then final, so the shuffle carries one row per group per task.
    """
    agg = rows.groupBy("business_date", "status").agg(*summary_measures(orders_unique))
    return with_run_stamp(agg, process_date, processed_at).select(*SUMMARY_COLUMNS)


def summary_as_of(
    typed: DataFrame,
    window: ProcessingWindow,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """The daily run: window, as-of cutoff, latest event per order and day, summary."""
    current = latest_per_key(known_as_of(in_window(typed, window), window.cutoff))
    return daily_summary(current, window.process_date, processed_at, orders_unique=True)
