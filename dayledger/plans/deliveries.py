"""Delivered batches against the stored log, per tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.model import EVENT_COLUMNS
from dayledger.operators import deliveries as ops
from dayledger.operators.typing import typed_log
from dayledger.plans.sql_common import latest_cte, typed_log_cte
from dayledger.plans.views import latest_order_state
from dayledger.session import ensure_utc, write_once
from dayledger.sources.tables import read_deliveries, read_event_log


def new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered events an idempotent append would add to the log."""
    return ops.new_events(read_deliveries(spark, tables_dir), read_event_log(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and unique-key violations of the deliveries, per column."""
    return ops.constraint_violations(read_deliveries(spark, tables_dir))


def delivery_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: incomplete rows, repeats, known events and new events."""
    return ops.delivery_batch_audit(read_deliveries(spark, tables_dir), read_event_log(spark, tables_dir))


def conflicting_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events re-sent with different content, per differing column."""
    return ops.conflicting_resends(read_deliveries(spark, tables_dir), read_event_log(spark, tables_dir))


def merge_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-state table after upserting the new delivered events."""
    ensure_utc(spark)
    state = latest_order_state(spark, tables_dir)
    incoming = ops.typed_new_rows(
        ops.new_events(read_deliveries(spark, tables_dir), read_event_log(spark, tables_dir))
    )
    return ops.merge_latest(state, write_once(spark, incoming, "merge-incoming"))


def appended_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log plus the new delivered events (not written)."""
    return ops.append_if_absent(read_event_log(spark, tables_dir), read_deliveries(spark, tables_dir))


def typed_appended_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return typed_log(appended_log(spark, tables_dir).select(*EVENT_COLUMNS))


_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in EVENT_COLUMNS)

# DuckDB statements of what the functions above return.

FIRST_DELIVERIES_CTE = f"""firsts AS (
    SELECT {", ".join(EVENT_COLUMNS)} FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY delivered_at, ingested_at, status, amount,
                                     business_date, order_id, customer_id, source_file) AS rn
        FROM event_deliveries WHERE {_COMPLETE}
    ) WHERE rn = 1
)"""

NEW_EVENTS_SQL = f"""WITH {FIRST_DELIVERIES_CTE}
SELECT * FROM firsts WHERE event_id NOT IN (SELECT event_id FROM order_events)"""

APPEND_IF_ABSENT_SQL = f"""WITH {FIRST_DELIVERIES_CTE}
SELECT {", ".join(EVENT_COLUMNS)} FROM order_events
UNION ALL
SELECT * FROM firsts WHERE event_id NOT IN (SELECT event_id FROM order_events)"""

RESET_EVENT_LOG_SQL = f"""WITH {FIRST_DELIVERIES_CTE} SELECT * FROM firsts"""

CONSTRAINT_VIOLATIONS_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT 'not_null' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM event_deliveries"
        for c in EVENT_COLUMNS
    )
    + """
UNION ALL
SELECT 'unique_key', 'event_id', count(*) FROM (
    SELECT event_id FROM event_deliveries WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)"""
)

_SAME = " AND ".join(f"d.{c} IS NOT DISTINCT FROM o.{c}" for c in EVENT_COLUMNS if c != "event_id")

DELIVERY_BATCH_AUDIT_SQL = f"""WITH
totals AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE NOT ({_COMPLETE})) AS incomplete,
                  count(*) FILTER (WHERE {_COMPLETE}) AS complete
           FROM event_deliveries GROUP BY batch_id),
dc AS (SELECT DISTINCT * FROM event_deliveries WHERE {_COMPLETE}),
cls AS (SELECT d.batch_id, count(*) AS distinct_rows,
               count(*) FILTER (WHERE o.event_id IS NOT NULL AND {_SAME}) AS known_same,
               count(*) FILTER (WHERE o.event_id IS NOT NULL AND NOT ({_SAME})) AS known_conflict,
               count(*) FILTER (WHERE o.event_id IS NULL) AS fresh
        FROM dc d LEFT JOIN order_events o ON o.event_id = d.event_id GROUP BY d.batch_id)
SELECT t.batch_id, t.rows, t.incomplete, t.complete - coalesce(c.distinct_rows, 0) AS repeats,
       coalesce(c.known_same, 0) AS known_same, coalesce(c.known_conflict, 0) AS known_conflict,
       coalesce(c.fresh, 0) AS fresh
FROM totals t LEFT JOIN cls c ON c.batch_id IS NOT DISTINCT FROM t.batch_id"""

CONFLICTING_RESENDS_SQL = (
    "\nUNION ALL\n".join(
        f"""SELECT d.event_id, '{c}' AS column_name, count(*) AS deliveries
FROM event_deliveries d JOIN order_events o ON o.event_id = d.event_id
WHERE {" AND ".join("d." + x + " IS NOT NULL" for x in EVENT_COLUMNS)} AND d.{c} IS DISTINCT FROM o.{c}
GROUP BY d.event_id"""
        for c in EVENT_COLUMNS
        if c != "event_id"
    )
)

APPENDED_LOG_CTE = f"""{FIRST_DELIVERIES_CTE},
appended AS (
    SELECT {", ".join(EVENT_COLUMNS)} FROM order_events
    UNION ALL
    SELECT * FROM firsts WHERE event_id NOT IN (SELECT event_id FROM order_events)
)"""

MERGE_LATEST_STATE_SQL = f"""WITH {APPENDED_LOG_CTE},
{typed_log_cte("appended")},
{latest_cte("(SELECT * FROM typed WHERE business_date IS NOT NULL)")}
SELECT * FROM latest"""
