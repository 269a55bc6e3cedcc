"""Delivered batches against the stored log: completeness, keys, idempotent append.

The log's key is ``event_id`` and every event column is required.  A delivery
row with a null in any event column is skipped, a re-sent ``event_id`` never
changes the stored row, and when complete delivered rows for one new id differ
the earliest delivery wins (then the smallest ingestion text, status, amount,
business date, order, customer and file name; text by code point).

The log is far larger than a delivery.  Lookups of delivered ids in the log
therefore stream only the log's ``event_id`` column (pruned, with the ids'
range pushed to the scan) against the delivered ids, which are broadcast when
their count is checked to be small; otherwise both sides are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.model import EVENT_COLUMNS, ORDER_DAY_KEY
from dayledger.operators.latest import latest_per_key, top_per_key
from dayledger.operators.typing import typed_log

# Largest number of delivered ids shipped to every task as a broadcast lookup.
BROADCAST_ID_LIMIT = 2_000_000

# Tie-break among complete delivered rows for one id, after the delivery time.
DELIVERY_PREFERENCE = (
    "ingested_at",
    "status",
    "amount",
    "business_date",
    "order_id",
    "customer_id",
    "source_file",
)


def complete_rows(deliveries: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Delivered rows with every event column present."""
    return deliveries.where(_all_present(columns))


def first_delivery_per_event(complete: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest delivery, then the preference order."""
    order = [F.col("delivered_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in DELIVERY_PREFERENCE]
    return top_per_key(complete, ["event_id"], order).select(*EVENT_COLUMNS)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ID_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most that many + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def ids_in_log(log: DataFrame, ids: DataFrame, max_broadcast_rows: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """The distinct ``event_id`` values of ``ids`` that the log already holds.

    Only the log's id column is read, restricted to the ids' range (a pushed
    Parquet filter).  The candidate ids are broadcast when their checked count
    allows it, so the log is streamed without a shuffle.
    """
    wanted = ids.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    bounds = wanted.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return wanted.limit(0)
    stored = log.select("event_id").where(F.col("event_id").between(bounds["lo"], bounds["hi"]))
    lookup = F.broadcast(wanted) if fits_broadcast(wanted, max_broadcast_rows) else wanted
    return stored.join(lookup, "event_id", "left_semi").distinct()


def new_events(deliveries: DataFrame, log: DataFrame, write_once=None) -> DataFrame:
    """Complete delivered events whose id the log lacks, one row per id.

    ``write_once`` (a function writing a DataFrame to the shared folder and
    reading it back) lets the candidate rows be computed once for the size
    check, the id range and the lookup.
    """
    candidates = first_delivery_per_event(complete_rows(deliveries))
    if write_once is not None:
        candidates = write_once(candidates)
    known = ids_in_log(log, candidates)
    return candidates.join(known, "event_id", "left_anti").select(*EVENT_COLUMNS)


def append_if_absent(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The log after an idempotent append: stored rows unchanged, new ids added."""
    return log.select(*EVENT_COLUMNS).unionByName(new_events(deliveries, log))


def constraint_violations(deliveries: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, key: str = "event_id") -> DataFrame:
    """Violations of the log's not-null and unique-key constraints, per column.

    Nine rows: ``not_null`` for each event column and ``unique_key`` for the id
    (distinct non-null ids found in two or more rows), zero when clean.
    """
    nulls = deliveries.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    not_null = nulls.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, violations)").select(
        F.lit("not_null").alias("check_name"), "column_name", F.col("violations").cast(T.LongType())
    )
    repeated = (
        deliveries.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("violations"))
        .select(F.lit("unique_key").alias("check_name"), F.lit(key).alias("column_name"), F.col("violations").cast(T.LongType()))
    )
    return not_null.unionByName(repeated)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def stored_rows_for(log: DataFrame, ids: DataFrame, max_broadcast_rows: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """The stored rows whose ids appear in ``ids`` (columns prefixed ``stored_``).

    The log is streamed once, restricted to the ids' range, against the
    distinct candidate ids (broadcast when their checked count allows it).
    """
    wanted = ids.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    bounds = wanted.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
    ranged = log
    if bounds is not None and bounds["lo"] is not None:
        ranged = log.where(F.col("event_id").between(bounds["lo"], bounds["hi"]))
    lookup = F.broadcast(wanted) if fits_broadcast(wanted, max_broadcast_rows) else wanted
    stored = ranged.join(lookup, "event_id", "left_semi")
    return stored.select(
        F.col("event_id"),
        *[F.col(c).alias(f"stored_{c}") for c in EVENT_COLUMNS if c != "event_id"],
        F.lit(True).alias("_stored"),
    )


def delivery_batch_audit(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch: rows, incomplete rows, in-batch repeats, known and new events.

    ``incomplete + repeats + known_same + known_conflict + fresh = rows``.
    """
    present = _all_present(EVENT_COLUMNS)
    per_batch = deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~present).alias("incomplete"),
        F.count_if(present).alias("_complete"),
    )
    distinct_complete = complete_rows(deliveries).select("batch_id", "delivered_at", *EVENT_COLUMNS).distinct()
    stored = stored_rows_for(log, distinct_complete)
    matched = distinct_complete.join(stored, "event_id", "left")
    same = F.lit(True)
    for c in EVENT_COLUMNS:
        if c != "event_id":
            same = same & _same(F.col(c), F.col(f"stored_{c}"))
    known = F.coalesce(F.col("_stored"), F.lit(False))
    classified = matched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(known & same).alias("known_same"),
        F.count_if(known & ~same).alias("known_conflict"),
        F.count_if(~known).alias("fresh"),
    )
    out = per_batch.join(classified, "batch_id", "left")
    return out.select(
        "batch_id",
        "rows",
        "incomplete",
        (F.col("_complete") - F.coalesce("_distinct", F.lit(0))).alias("repeats"),
        F.coalesce("known_same", F.lit(0)).cast(T.LongType()).alias("known_same"),
        F.coalesce("known_conflict", F.lit(0)).cast(T.LongType()).alias("known_conflict"),
        F.coalesce("fresh", F.lit(0)).cast(T.LongType()).alias("fresh"),
    )


def _all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def conflicting_resends(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Per stored event and column: how many complete re-sends differ from the stored row."""
    complete = complete_rows(deliveries).select(*EVENT_COLUMNS)
    stored = stored_rows_for(log, complete)
    resent = complete.join(stored, "event_id")
    compared = [c for c in EVENT_COLUMNS if c != "event_id"]
    diffs = resent.select(
        "event_id",
        F.explode(
            F.array(
                *[
                    F.when(~_same(F.col(c), F.col(f"stored_{c}")), F.lit(c))
                    for c in compared
                ]
            )
        ).alias("column_name"),
    ).where(F.col("column_name").isNotNull())
    return diffs.groupBy("event_id", "column_name").agg(F.count(F.lit(1)).alias("deliveries"))


def typed_new_rows(new_rows: DataFrame) -> DataFrame:
    """New events typed like the log, with a null business date dropped."""
    return typed_log(new_rows).where(F.col("business_date").isNotNull())


def merge_latest(state: DataFrame, incoming: DataFrame, keys: Sequence[str] = ORDER_DAY_KEY) -> DataFrame:
    """Upsert typed ``incoming`` rows into a latest-state table keyed by order and day.

    Only keys touched by ``incoming`` are re-resolved: their state rows and the
    incoming rows compete under the latest-event rule; every other state row
    passes through untouched.
    """
    touched = incoming.select(*keys).distinct()
    lookup = F.broadcast(touched) if fits_broadcast(touched) else touched
    cols = state.columns
    untouched = state.join(lookup, list(keys), "left_anti").select(*cols)
    contested = state.join(lookup, list(keys), "left_semi").select(*cols).unionByName(incoming.select(*cols))
    return untouched.unionByName(latest_per_key(contested, keys).select(*cols))
