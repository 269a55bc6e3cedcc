"""The daily summary kept current by changes instead of recomputation.

A new event changes a day in few places: its order leaves the status it counted in and enters another one.
``updated_measures`` looks up the earlier events of the new events' orders, subtracts what those orders
contributed and adds what they contribute now.  A status loses a customer only with their last order in it,
so the other orders of the customers concerned are looked up too.  No other row of a day is shuffled.

Totals stay unrounded, since a rounded one cannot be changed exactly.  A maximum cannot be taken back: where
a status loses its latest event without a later one, that day is measured again from its events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.functions.money import six_places
from dayledger.functions.temporal import utc_day
from dayledger.model import ORDER_DAY_KEY, SUMMARY_COLUMNS, SUMMARY_KEY
from dayledger.operators.deliveries import fits_broadcast
from dayledger.operators.latest import latest_per_key
from dayledger.operators.summary import with_run_stamp

MEASURES_SCHEMA = (
    "business_date date, status string, orders_count bigint, customers_count bigint, exact_total decimal(38,6), max_ingested_at timestamp"
)
MEASURES = tuple(column.split()[0] for column in MEASURES_SCHEMA.split(", "))


def in_time(typed: DataFrame, lookback_days: int) -> DataFrame:
    """Events that a daily run can count: ingested at most ``lookback_days`` after their business date."""
    return typed.where(utc_day("ingested_at") <= F.date_add("business_date", lookback_days))


def day_measures(events: DataFrame) -> DataFrame:
    """The measures of every business date and status, from all its events."""
    return latest_per_key(events).groupBy(*SUMMARY_KEY).agg(
        F.count("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.sum(six_places("amount")).cast("decimal(38,6)").alias("exact_total"),
        F.max("ingested_at").alias("max_ingested_at"),
    )


def published_rows(measures: DataFrame, last_run: dt.date, lookback_days: int) -> DataFrame:
    """Measures as rows of the published summary, as the daily runs through ``last_run`` leave them."""
    total = F.coalesce(F.round("exact_total", 2).cast("double"), F.lit(0.0))
    run = F.least(F.date_add("business_date", lookback_days), F.lit(last_run))
    return with_run_stamp(measures.withColumn("total_amount", total), run).select(*SUMMARY_COLUMNS)


def _only(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.join(F.broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, how)


def _turn(events: DataFrame, new_ids: DataFrame) -> DataFrame:
    """The latest event of every order before (``side`` -1) and after (1) the new events came."""
    before = latest_per_key(_only(events, new_ids, "left_anti")).withColumn("side", F.lit(-1))
    return before.unionByName(latest_per_key(events).withColumn("side", F.lit(1)))


def updated_measures(stored: DataFrame, events: DataFrame, fresh: DataFrame, write_once: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The measures of the business dates of ``fresh`` events after these came.

    ``stored`` holds the measures before, for those dates at least.  ``events`` are all events of those dates
    that count, the fresh ones included.  ``write_once`` writes a DataFrame and reads it back.
    """
    days = [row[0] for row in fresh.select("business_date").distinct().collect()]  # one row per calendar day
    new_ids = fresh.select("event_id")
    turned = _turn(_only(events, fresh.select(*ORDER_DAY_KEY).distinct()), new_ids)
    moved = turned.groupBy(*(c for c in turned.columns if c != "side")).agg(F.sum("side").alias("side")).where("side != 0")
    moved = write_once(moved)
    customers = moved.select("business_date", "customer_id").distinct()
    orders = _only(events, customers).select(*ORDER_DAY_KEY).distinct()
    present = _only(_turn(_only(events, orders), new_ids), customers).select(*SUMMARY_KEY, "customer_id", "side").distinct()
    changes = moved.groupBy(*SUMMARY_KEY).agg(
        F.sum("side").alias("orders"),
        F.sum(F.col("side") * six_places("amount")).alias("total"),
        F.max(F.when(F.col("side") > 0, F.col("ingested_at"))).alias("gained"),
        F.max(F.when(F.col("side") < 0, F.col("ingested_at"))).alias("lost"),
    )
    changes = changes.join(present.groupBy(*SUMMARY_KEY).agg(F.sum("side").alias("customers")), list(SUMMARY_KEY), "left")
    both = stored.where(F.col("business_date").isin(days)).join(changes, list(SUMMARY_KEY), "full")
    latest = F.greatest("max_ingested_at", "gained")
    both = both.select(
        *SUMMARY_KEY,
        (F.coalesce("orders_count", F.lit(0)) + F.coalesce("orders", F.lit(0))).alias("orders_count"),
        (F.coalesce("customers_count", F.lit(0)) + F.coalesce("customers", F.lit(0))).alias("customers_count"),
        F.when(F.coalesce("exact_total", "total").isNotNull(), F.coalesce("exact_total", F.lit(0)) + F.coalesce("total", F.lit(0)))
        .cast("decimal(38,6)")
        .alias("exact_total"),
        latest.alias("max_ingested_at"),
        F.coalesce((F.col("lost") == latest) & ~F.equal_null("gained", latest), F.lit(False)).alias("unsure"),
    )
    both = write_once(both.where("orders_count > 0"))
    unsure = [row[0] for row in both.where("unsure").select("business_date").distinct().collect()]
    sure = both.where(~F.col("business_date").isin(unsure)).select(*MEASURES)
    return sure.unionByName(day_measures(events.where(F.col("business_date").isin(unsure)))) if unsure else sure
