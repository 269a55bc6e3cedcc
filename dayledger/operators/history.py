"""What the log showed at which time, from one pass over each order's events.

An event is its order's latest one from its own ingestion until that of the next event.  With that end beside
every event, any number of cutoffs can be answered without resolving the latest events again for each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dayledger.functions.money import exact_total
from dayledger.model import ORDER_DAY_KEY, SUMMARY_COLUMNS
from dayledger.operators.deliveries import fits_broadcast
from dayledger.operators.runs import BROADCAST_DAY_LIMIT, resolve_run_parameters
from dayledger.operators.summary import summary_measures, with_run_stamp

def by_arrival() -> WindowSpec:
    """The events of an order and day as they came."""
    return Window.partitionBy(*ORDER_DAY_KEY).orderBy(F.asc_nulls_first("ingested_at"), F.asc_nulls_first("event_id"))


def with_successors(typed: DataFrame) -> DataFrame:
    """``typed`` with ``is_latest`` and ``superseded_at``, the ingestion of the next event of its order and day."""
    follower = F.lead(F.lit(True)).over(by_arrival())
    return typed.withColumns({"is_latest": follower.isNull(), "superseded_at": F.lead("ingested_at").over(by_arrival())})


def end_of(day: str) -> Column:
    return F.to_timestamp(F.date_add(day, 1))


def latest_before(cutoff: Column) -> Column:
    """Whether an event with successors is the latest one ingested before ``cutoff``."""
    return F.coalesce((F.col("ingested_at") < cutoff) & (F.col("is_latest") | (F.col("superseded_at") >= cutoff)), F.lit(False))


def run_step_counts(typed: DataFrame, first: dt.date, last: dt.date, lookback_days: int) -> DataFrame:
    """What each step of the daily runs ``first..last`` keeps: window, cutoff, latest events, summary rows."""
    rows = typed.where(F.col("business_date").between(F.lit(first - dt.timedelta(days=lookback_days)), F.lit(last)))
    runs = F.sequence(F.greatest("business_date", F.lit(first)), F.least(F.date_add("business_date", lookback_days), F.lit(last)))
    counted = with_successors(rows).withColumn("process_date", F.explode(runs))
    cutoff = end_of("process_date")
    groups = counted.groupBy("process_date", "business_date", "status").agg(
        F.count("*").alias("window_events"),
        F.count_if(F.col("ingested_at") < cutoff).alias("known_events"),
        F.count_if(latest_before(cutoff)).alias("latest_orders"),
    )
    steps = "window_events", "known_events", "latest_orders"
    found = groups.groupBy("process_date").agg(*(F.sum(c).alias(c) for c in steps), F.count_if(F.col("latest_orders") > 0).alias("summary_rows"))
    days = typed.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("process_date"))
    return days.join(found, "process_date", "left").fillna(0)


def summary_lineage(typed: DataFrame) -> DataFrame:
    """The loader files behind each daily total: their events, and the orders and amounts that still count."""
    rows = with_successors(typed.where(F.col("business_date").isNotNull()))
    return rows.groupBy("business_date", "status", "source_file").agg(
        F.count("*").alias("events"),
        F.count_if("is_latest").alias("orders_count"),
        exact_total(F.when(F.col("is_latest"), F.col("amount"))).alias("total_amount"),
    )


def order_state_history(typed: DataFrame) -> DataFrame:
    """Every order's states, each from the event that brought it until the next change.

    Retries that change nothing start no state.  Of events ingested at once only the last was ever shown.
    """
    complete = typed.where("business_date is not null and ingested_at is not null")
    shown = with_successors(complete).where("is_latest or superseded_at > ingested_at")
    state = F.struct("customer_id", "status", "amount")
    began = shown.withColumn("began", ~F.equal_null(F.lag(state).over(by_arrival()), state)).where("began")
    columns = *ORDER_DAY_KEY, "event_id", "customer_id", "status", "amount", F.col("ingested_at").alias("known_from")
    return began.select(*columns, F.lead("ingested_at").over(by_arrival()).alias("known_to"))


def covered_days(requests: DataFrame, default_lookback: int = 2) -> DataFrame:
    """``from_run, run_id, attempt, process_date, business_date``: the days that each valid request restates.

    Requests are numbered from 1 in queue order, invalid ones included; there is one row for each requested run.
    """
    order = Window.orderBy("queued_at", "run_id", "attempt")
    numbers = requests.select("run_id", F.col("attempt").cast("int").alias("attempt"), F.row_number().over(order).alias("from_run"))
    runs = resolve_run_parameters(requests, default_lookback).where("valid").join(numbers, ["run_id", "attempt"])
    days = F.explode(F.sequence("window_start", "window_end")).alias("business_date")
    return runs.select("from_run", "run_id", "attempt", "process_date", days)


def summaries_by_run(typed: DataFrame, covered: DataFrame) -> DataFrame:
    """The rows that every run of ``covered_days`` writes, with ``from_run``, ``run_id`` and ``attempt``."""
    cutoffs = covered.select("business_date", "process_date").distinct()
    cutoffs = F.broadcast(cutoffs) if fits_broadcast(cutoffs, BROADCAST_DAY_LIMIT) else cutoffs
    rows = with_successors(typed.where("business_date is not null and ingested_at is not null"))
    shown = rows.join(cutoffs, "business_date").where(latest_before(end_of("process_date")))
    groups = shown.groupBy("business_date", "status", "process_date").agg(*summary_measures(orders_unique=True))
    written = covered.join(groups, ["business_date", "process_date"])
    return with_run_stamp(written, F.col("process_date")).select("from_run", "run_id", "attempt", *SUMMARY_COLUMNS)
