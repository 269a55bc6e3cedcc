"""Approximate aggregates for very large windows, and a day-completeness forecast.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a
sketch is a few tens of kilobytes whatever the group's size, merges
map-side, and never holds a group's values.  At ``lgConfigK = 16`` the
relative standard error is about 0.4%, so counts stay well within 2%; while a
group has few distinct values the sketch keeps them as individual hash
coupons and the estimate is the exact count (barring a 32-bit coupon
collision, about one in 25,000 groups of 100 values).  Spark's older
``approx_count_distinct`` (HLL++) was measured off by one below 100 and up to
2.1% above, so it is not used.  Quantiles use Spark's Greenwald-Khanna
summaries (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.functions.money import exact_total
from dayledger.functions.temporal import utc_day

# log2 of the sketch's register count: 2^16 registers, ~0.4% standard error.
SKETCH_LG_K = 16
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def sketched_distinct(column: str) -> Column:
    """Aggregate: the sketched number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), SKETCH_LG_K)).cast(T.LongType())


def distinct_counts(
    rows: DataFrame,
    keys: Sequence[str],
    measures: dict[str, str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sketched distinct counts per group of ``keys`` in one aggregation.

    ``measures`` maps output names to counted columns; ``extra`` adds other
    aggregates computed in the same pass.
    """
    return rows.groupBy(*keys).agg(*[sketched_distinct(c).alias(name) for name, c in measures.items()], *extra)


def approx_daily_summary(latest: DataFrame) -> DataFrame:
    """Per day and status: approximate distinct orders and customers, exact total."""
    return distinct_counts(
        latest,
        ["business_date", "status"],
        {"orders_count": "order_id", "customers_count": "customer_id"},
        extra=[exact_total("amount").alias("total_amount")],
    ).select("business_date", "status", "orders_count", "customers_count", "total_amount")


def approx_customer_reach(typed: DataFrame) -> DataFrame:
    """Approximate distinct customers per month and overall (month null), exact events."""
    rows = typed.where(F.col("business_date").isNotNull()).select(
        F.trunc("business_date", "month").alias("month"), "customer_id"
    )
    measures = {"customers": "customer_id"}
    events = [F.count(F.lit(1)).alias("events")]
    monthly = distinct_counts(rows, ["month"], measures, events)
    overall = distinct_counts(rows.withColumn("_all", F.lit(0)), ["_all"], measures, events).select(
        F.lit(None).cast(T.DateType()).alias("month"), "customers", "events"
    )
    return monthly.select("month", "customers", "events").unionByName(overall)


def approx_lateness_quantiles(typed: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of ingestion delay in hours per business date."""
    rows = typed.where(F.col("business_date").isNotNull() & F.col("ingested_at").isNotNull())
    delay = (
        F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.to_timestamp(F.col("business_date")))
    ).cast(T.DoubleType()) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("business_date").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(
        "business_date",
        "events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def arrival_curve(typed: DataFrame, as_of_day: Column, horizon_days: int) -> DataFrame:
    """Share of a day's events that have arrived ``k`` days after it, ``k = 0..horizon``.

    Learned from days at least ``horizon_days`` old (whose arrivals are
    essentially complete), weighted by their events.  One row per ``k``.
    """
    rows = typed.where(F.col("business_date").isNotNull() & F.col("ingested_at").isNotNull())
    late = F.greatest(F.datediff(utc_day("ingested_at"), F.col("business_date")), F.lit(0))
    settled = rows.where(F.col("business_date") <= F.date_sub(as_of_day, horizon_days))
    counts = settled.groupBy(F.least(late, F.lit(horizon_days + 1)).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    upto = F.sum("n").over(_running("k"))
    curve = counts.select("k", F.try_divide(upto, total).alias("share"))
    return curve.where(F.col("k") <= horizon_days)


def _whole():
    return Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running(order: str):
    return Window.partitionBy(F.lit(0)).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def day_completeness_forecast(typed: DataFrame, as_of_day, horizon_days: int = 30) -> DataFrame:
    """Forecast how many more events each recent business date will receive.

    A day ``a`` days old has received ``observed`` events; the learned arrival
    curve says that is ``share(a)`` of its final count, so the forecast total
    is ``observed / share(a)`` and ``remaining`` the difference.  Only events
    ingested up to ``as_of_day`` are used, so the forecast can be checked
    against what arrived later.
    """
    day = F.lit(as_of_day).cast(T.DateType())
    known = typed.where(utc_day("ingested_at") <= day)
    curve = arrival_curve(known, day, horizon_days)
    recent = (
        known.where(F.col("business_date").isNotNull() & (F.col("business_date") > F.date_sub(day, horizon_days)))
        .where(F.col("business_date") <= day)
        .groupBy("business_date")
        .agg(F.count(F.lit(1)).alias("observed_events"))
        .withColumn("days_observed", F.datediff(day, F.col("business_date")))
    )
    # the curve has at most horizon_days + 1 rows, whatever the log's size
    joined = recent.join(F.broadcast(curve), recent["days_observed"] == curve["k"], "left")
    forecast = F.try_divide(F.col("observed_events"), F.col("share"))
    return joined.select(
        "business_date",
        F.col("days_observed").cast(T.IntegerType()).alias("days_observed"),
        "observed_events",
        F.col("share").alias("expected_share"),
        F.round(forecast, 1).alias("forecast_events"),
        F.round(F.greatest(forecast - F.col("observed_events"), F.lit(0.0)), 1).alias("forecast_remaining"),
    )
