"""Approximate reports and the day-completeness forecast over a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.temporal import utc_day
from dayledger.operators import estimates
from dayledger.plans.views import latest_order_state, typed_events


def approx_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily status summary of the whole log with sketched distinct counts."""
    return estimates.approx_daily_summary(latest_order_state(spark, tables_dir))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 ingestion delay per business date."""
    return estimates.approx_lateness_quantiles(typed_events(spark, tables_dir))


def approx_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per month and overall."""
    return estimates.approx_customer_reach(typed_events(spark, tables_dir))


def day_completeness_forecast(
    spark: SparkSession, tables_dir: str, as_of_day: dt.date | None = None, horizon_days: int = 30
) -> DataFrame:
    """Forecast of the events each recent business date has still to receive.

    ``as_of_day`` defaults to the last UTC ingestion day in the log.
    """
    typed = typed_events(spark, tables_dir)
    if as_of_day is None:
        as_of_day = typed.agg(F.max(utc_day("ingested_at"))).first()[0]
    return estimates.day_completeness_forecast(typed, as_of_day, horizon_days)
