"""Reports over the typed log: lateness, coverage, revisions, quality, activity.

Every report is one or two aggregations over the typed log, combined
map-side before the shuffle.  Where a report needs a per-row flag that depends
on other rows, it avoids a window over a possibly hot key: a re-send of
earlier content is found by an aggregation joined back on the content (with
adaptive execution a skewed join partition is split, a window partition is
not), and the previous status of an order comes from a range-partitioned sort
that spreads even one huge order over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.functions.money import exact_total
from dayledger.functions.temporal import utc_day
from dayledger.model import ProcessingWindow
from dayledger.operators.latest import latest_per_key
from dayledger.operators.summary import summary_measures

CANONICAL_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled", "refunded", "failed")


def lateness_days(day: str = "business_date", arrival: str = "ingested_at") -> Column:
    """Days between the business date and the UTC day of ingestion (may be negative)."""
    return F.datediff(utc_day(arrival), F.col(day)).cast(T.IntegerType())


def dated(typed: DataFrame) -> DataFrame:
    """Rows with both a business date and an ingestion time."""
    return typed.where(F.col("business_date").isNotNull() & F.col("ingested_at").isNotNull())


def late_arrival_profile(typed: DataFrame) -> DataFrame:
    """Events and distinct orders per business date and days of lateness."""
    return (
        dated(typed)
        .groupBy("business_date", lateness_days().alias("lateness_days"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("order_id").alias("orders"))
    )


def lookback_coverage(typed: DataFrame, max_lookback: int = 14) -> DataFrame:
    """Share of events each lookback ``0..max_lookback`` would catch.

    One pass computes every conditional count; ``stack`` turns the single row
    into one row per lookback length.  Negative lateness counts as 0.
    """
    late = F.greatest(lateness_days(), F.lit(0))
    counts = [F.count_if(late <= n).alias(f"c{n}") for n in range(max_lookback + 1)]
    wide = dated(typed).agg(F.count(F.lit(1)).alias("total"), *counts)
    pairs = ", ".join(f"{n}, c{n}" for n in range(max_lookback + 1))
    long = wide.selectExpr("total", f"stack({max_lookback + 1}, {pairs}) AS (lookback_days, covered)")
    return long.select(
        F.col("lookback_days").cast(T.IntegerType()).alias("lookback_days"),
        F.col("covered").cast(T.LongType()).alias("covered"),
        F.col("total").cast(T.LongType()).alias("total"),
        F.try_divide(F.col("covered"), F.col("total")).cast(T.DoubleType()).alias("share"),
    )


def missed_late_events(typed: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Events ingested more than ``lookback_days`` after their business date."""
    rows = dated(typed).withColumn("lateness_days", lateness_days())
    return rows.where(F.col("lateness_days") > lookback_days).select(
        "event_id", "order_id", "business_date", "ingested_at", "lateness_days"
    )


def stale_days(published: DataFrame, typed: DataFrame, published_days: DataFrame | None = None) -> DataFrame:
    """Published days the log has received events for after their last run's cutoff.

    ``published_days`` (one row per published business date with its latest
    ``processed_for_date``) is small: at most one row per calendar day.
    """
    days = published_days
    if days is None:
        days = published.groupBy("business_date").agg(F.max("processed_for_date").alias("processed_for_date"))
    late = (
        dated(typed)
        .join(days, "business_date")
        .where(F.col("ingested_at") >= F.to_timestamp(F.date_add("processed_for_date", 1)))
        .groupBy("business_date")
        .agg(F.count(F.lit(1)).alias("late_events"))
    )
    return (
        days.join(late, "business_date", "left")
        .select(
            "business_date",
            "processed_for_date",
            F.coalesce("late_events", F.lit(0)).cast(T.LongType()).alias("late_events"),
        )
        .withColumn("stale", F.col("late_events") > 0)
    )


def summary_revisions(
    typed: DataFrame, first_day: dt.date, last_day: dt.date, lookback_days: int = 2
) -> DataFrame:
    """Each day's totals as known at the end of each run that restated it.

    A day ``D`` is restated by the runs ``A = D .. D + L``.  Each event of day
    ``D`` is visible to the runs from the later of ``D`` and its ingestion day
    on, so it is emitted once per such run (at most ``L + 1`` copies) and the
    latest event per order is resolved per (day, run) in one shuffle.
    """
    rows = dated(typed).where(F.col("business_date").between(F.lit(first_day), F.lit(last_day)))
    first_run = F.greatest(F.col("business_date"), utc_day("ingested_at"))
    last_run = F.date_add(F.col("business_date"), lookback_days)
    visible = rows.where(first_run <= last_run).withColumn(
        "as_of_date", F.explode(F.sequence(first_run, last_run))
    )
    latest = latest_per_key(visible, ("order_id", "business_date", "as_of_date"))
    return latest.groupBy("business_date", "as_of_date", "status").agg(*summary_measures(orders_unique=True))


def summary_diff(earlier: DataFrame, later: DataFrame, shared: ProcessingWindow) -> DataFrame:
    """What the later run changed on the days both runs covered."""
    key = ["business_date", "status"]
    measures = ["orders_count", "customers_count", "total_amount", "max_ingested_at"]
    old = shared.contains("business_date")
    a = earlier.where(old).select(*key, F.lit(True).alias("_in_old"), *[F.col(m).alias(f"old_{m}") for m in measures])
    b = later.where(old).select(*key, F.lit(True).alias("_in_new"), *[F.col(m).alias(f"new_{m}") for m in measures])
    joined = a.join(b, key, "full")
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
    change = (
        F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed").otherwise("changed")
    )
    return joined.where(differs).select(
        *key,
        change.alias("change"),
        "old_orders_count",
        "new_orders_count",
        "old_total_amount",
        "new_total_amount",
    )


def status_transitions(typed: DataFrame) -> DataFrame:
    """Counts of (previous status, status) between consecutive events of an order and day.

    Events are ordered by ingestion time (nulls first), then id.
    """
    rows = typed.where(F.col("business_date").isNotNull())
    by_time = Window.partitionBy("order_id", "business_date").orderBy("ingested_at", "event_id")
    pairs = rows.select(F.lag(F.struct("status")).over(by_time).alias("previous"), F.col("status").alias("to_status"))
    followed = pairs.where(F.col("previous").isNotNull()).select(F.col("previous.status").alias("from_status"), "to_status")
    return followed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def cross_day_orders(typed: DataFrame) -> DataFrame:
    """Orders found on two or more business dates."""
    rows = typed.where(F.col("business_date").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.count_distinct("business_date").alias("days"),
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
    )
    return per_order.where(F.col("days") >= 2)


def amount_corrections(typed: DataFrame) -> DataFrame:
    """Orders whose amount changed across their events on one business date."""
    rows = typed.where(F.col("business_date").isNotNull())
    newest = F.struct(F.col("ingested_at"), F.col("event_id"))
    per_key = rows.groupBy("order_id", "business_date").agg(
        F.count_distinct("amount").alias("distinct_amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.max_by("amount", newest).alias("latest_amount"),
    )
    return per_key.where(F.col("distinct_amounts") > 1)


def customer_daily_activity(latest: DataFrame) -> DataFrame:
    """Orders, value and distinct statuses per customer and business date.

    ``latest`` holds one row per order and day, so orders are counted plainly.
    The aggregation is partial before the shuffle, so a very large account
    costs one partial row per task and day.
    """
    return latest.groupBy("business_date", "customer_id").agg(
        F.count("order_id").alias("orders"),
        exact_total("amount").alias("total_amount"),
        F.count_distinct("status").alias("statuses"),
    )


def top_customers(activity: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by value per business date, ties to the smaller id."""
    w = Window.partitionBy("business_date").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    ranked = activity.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "business_date", F.col("rank").cast(T.IntegerType()).alias("rank"), "customer_id", "total_amount", "orders"
    )


def status_rollup(current: DataFrame) -> DataFrame:
    """Totals per (day, status), per day and overall, distinct counts per level."""
    agg = current.rollup("business_date", "status").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        exact_total("amount").alias("total_amount"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast(T.IntegerType())
    return agg.select("business_date", "status", level.alias("level"), "orders_count", "customers_count", "total_amount")


def monthly_summary(latest: DataFrame) -> DataFrame:
    """Monthly totals by status from each order's latest state per day."""
    return latest.groupBy(F.trunc("business_date", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.count_distinct("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        exact_total("amount").alias("total_amount"),
    )


def ingestion_volume_by_hour(typed: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Events, distinct orders and late arrivals per UTC ingestion hour."""
    rows = typed.where(F.col("ingested_at").isNotNull())
    late = F.coalesce(lateness_days() > lookback_days, F.lit(False))
    return rows.groupBy(F.date_trunc("hour", "ingested_at").alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(late).alias("late_events"),
    )


def source_file_profile(typed: DataFrame) -> DataFrame:
    """Events, distinct orders and span of ingestion per loader file name."""
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def duplicate_retry_stats(typed: DataFrame) -> DataFrame:
    """Per business date: events, orders, distinct contents, re-sends and updates."""
    rows = typed.where(F.col("business_date").isNotNull())
    per_day = rows.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.struct("order_id", "status", "amount")).alias("contents"),
    )
    return per_day.withColumns(
        {
            "resends": F.col("events") - F.col("contents"),
            "updates": F.col("contents") - F.col("orders"),
        }
    )


def resent_flags(stored: DataFrame, content: Sequence[str] = ("order_id", "business_date", "status", "amount")) -> DataFrame:
    """``stored`` plus ``resent``: an earlier event (smaller id) has the same content.

    The first id per content is found by aggregation and joined back on the
    content key; adaptive execution splits a skewed join key.
    """
    key = list(content)
    first = stored.groupBy(*key).agg(F.min("event_id").alias("_first_id"))
    first = first.select(*[F.col(c).alias(f"_k_{c}") for c in key], "_first_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in key]
    joined = stored.join(first, cond, "left")
    return joined.select(*stored.columns, (F.col("event_id") > F.col("_first_id")).alias("resent"))


def data_quality_metrics(stored: DataFrame, typed_day: Column, typed_instant: Column, lookback_days: int = 2) -> DataFrame:
    """Quality counts per UTC ingestion day (null ingestion in one row).

    ``stored`` is the log as stored; ``typed_day`` / ``typed_instant`` are the
    strict parses of its business date and ingestion time.
    """
    flagged = resent_flags(stored).select(
        F.col("status"),
        F.col("resent"),
        typed_day.alias("bd"),
        utc_day(typed_instant).alias("ingest_day"),
    )
    late = F.coalesce(F.datediff("ingest_day", "bd") > lookback_days, F.lit(False))
    non_canonical = ~F.coalesce(F.col("status").isin(*CANONICAL_STATUSES), F.lit(False))
    return flagged.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bd").isNull()).alias("bad_business_date"),
        F.count_if(non_canonical).alias("non_canonical_status"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.coalesce("resent", F.lit(False))).alias("resent_rows"),
    )


def quarantine_reason(typed_day: Column, typed_instant: Column, status: Column) -> Column:
    """Why a stored event is unusable, or null; the first failing check wins."""
    blank = F.coalesce(status.rlike(r"^\s*\z"), F.lit(True))
    return (
        F.when(typed_day.isNull(), "bad_business_date")
        .when(typed_instant.isNull(), "bad_ingested_at")
        .when(blank, "empty_status")
    )


__all__ = [
    "CANONICAL_STATUSES",
    "amount_corrections",
    "cross_day_orders",
    "customer_daily_activity",
    "data_quality_metrics",
    "duplicate_retry_stats",
    "ingestion_volume_by_hour",
    "late_arrival_profile",
    "lateness_days",
    "lookback_coverage",
    "missed_late_events",
    "monthly_summary",
    "quarantine_reason",
    "resent_flags",
    "source_file_profile",
    "stale_days",
    "status_rollup",
    "status_transitions",
    "summary_diff",
    "summary_revisions",
    "top_customers",
]


def reconcile_published(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Published rows against the same days recomputed as of each day's last run.

    ``fresh`` holds, for every published business date, the summary as the
    log knows it at the end of that day's latest ``processed_for_date``.
    Rows that agree are dropped; ``change`` says whether a row exists only in
    the published table (``missing``), only in the recomputation (``new``), or
    in both with other measures (``changed``).
    """
    key = ["business_date", "status"]
    measures = ["orders_count", "customers_count", "total_amount", "max_ingested_at"]
    a = published.select(
        *key, F.lit(True).alias("_pub"), "processed_for_date", *[F.col(m).alias(f"published_{m}") for m in measures]
    )
    b = fresh.select(
        *key,
        F.lit(True).alias("_new"),
        F.col("processed_for_date").alias("_pfd"),
        *[F.col(m).alias(f"recomputed_{m}") for m in measures],
    )
    joined = a.join(b, key, "full")
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(f"published_{m}").eqNullSafe(F.col(f"recomputed_{m}"))
    change = F.when(F.col("_new").isNull(), "missing").when(F.col("_pub").isNull(), "new").otherwise("changed")
    return joined.where(differs).select(
        *key,
        F.coalesce("processed_for_date", "_pfd").alias("processed_for_date"),
        change.alias("change"),
        "published_orders_count",
        "recomputed_orders_count",
        "published_total_amount",
        "recomputed_total_amount",
    )
