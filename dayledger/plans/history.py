"""Reports on how orders and published figures changed over time, per tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators import history as ops
from dayledger.operators.typing import typed_log
from dayledger.plans import defaults
from dayledger.plans.deliveries import APPENDED_LOG_CTE, typed_appended_log
from dayledger.plans.runs import RESOLVED_RUNS_CTE
from dayledger.plans.sql_common import EXACT_TOTAL, TYPED_LOG_CTE, typed_log_cte
from dayledger.plans.views import typed_events
from dayledger.session import ensure_utc, new_work_dir, write_once
from dayledger.sinks.version_store import read_versions, store_versions
from dayledger.sources.tables import read_event_log, read_published, read_table


def run_step_counts(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = defaults.FIRST_RUN,
    last: dt.date = defaults.BACKFILL_LAST,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """How many records each step of every daily run keeps."""
    return ops.run_step_counts(typed_events(spark, tables_dir), first, last, lookback_days)


def summary_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader files behind each daily total."""
    return ops.summary_lineage(typed_events(spark, tables_dir))


def order_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's states over time, deliveries included."""
    return ops.order_state_history(typed_appended_log(spark, tables_dir))


def published_summary_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the published summary, from the first one through all requested runs."""
    ensure_utc(spark)
    path = new_work_dir(spark, "summary-versions")
    first = read_published(spark, tables_dir).selectExpr("0 as from_run", "cast(null as string) as run_id", "cast(null as int) as attempt", "*")
    store_versions(first, first.select("business_date", "from_run").distinct(), path)
    covered = write_once(spark, ops.covered_days(read_table(spark, tables_dir, "run_requests")), "covered-days")
    bounds = covered.agg(F.min("business_date"), F.max("business_date")).first()
    typed = typed_log(read_event_log(spark, tables_dir)).where(F.col("business_date").between(*map(F.lit, bounds)))
    store_versions(ops.summaries_by_run(typed, covered), covered, path)
    return read_versions(spark, path)


# DuckDB statements of what the functions above return.

RUN_STEP_COUNTS_SQL = f"""WITH {TYPED_LOG_CTE},
runs AS (SELECT CAST(d AS DATE) AS p FROM unnest(generate_series(DATE '2025-11-01', DATE '2026-01-24', INTERVAL 1 DAY)) AS g(d)),
seen AS (SELECT p, t.*, ingested_at < CAST(p + 1 AS TIMESTAMP) AS known FROM runs JOIN typed t ON business_date BETWEEN p - 2 AND p),
latest AS (
    SELECT * FROM seen WHERE known
    QUALIFY row_number() OVER (PARTITION BY p, order_id, business_date ORDER BY ingested_at DESC, event_id DESC) = 1
)
SELECT p AS process_date,
       (SELECT count(*) FROM seen s WHERE s.p = r.p) AS window_events,
       (SELECT count(*) FROM seen s WHERE s.p = r.p AND known) AS known_events,
       (SELECT count(*) FROM latest l WHERE l.p = r.p) AS latest_orders,
       (SELECT count(DISTINCT (business_date, status)) FROM latest l WHERE l.p = r.p) AS summary_rows
FROM runs r"""

SUMMARY_LINEAGE_SQL = f"""WITH {TYPED_LOG_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, business_date ORDER BY ingested_at DESC NULLS LAST, event_id DESC) AS r
    FROM typed WHERE business_date IS NOT NULL
)
SELECT business_date, status, source_file, count(*) AS events, count(*) FILTER (r = 1) AS orders_count,
       COALESCE(CAST(round(sum(CAST(amount AS DECIMAL(28,6))) FILTER (r = 1), 2) AS DOUBLE), 0.0) AS total_amount
FROM ranked GROUP BY business_date, status, source_file"""

ORDER_STATE_HISTORY_SQL = f"""WITH {APPENDED_LOG_CTE},
{typed_log_cte("appended")},
shown AS (
    SELECT * FROM typed WHERE business_date IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, business_date, ingested_at ORDER BY event_id DESC) = 1
),
marked AS (
    SELECT *, lag((customer_id, status, amount)) OVER (PARTITION BY order_id, business_date ORDER BY ingested_at) AS before FROM shown
),
began AS (SELECT * FROM marked WHERE before IS NULL OR before <> (customer_id, status, amount))
SELECT order_id, business_date, event_id, customer_id, status, amount, ingested_at AS known_from,
       lead(ingested_at) OVER (PARTITION BY order_id, business_date ORDER BY ingested_at) AS known_to
FROM began"""

PUBLISHED_SUMMARY_VERSIONS_SQL = f"""WITH {TYPED_LOG_CTE},
{RESOLVED_RUNS_CTE},
numbered AS (SELECT *, CAST(row_number() OVER (ORDER BY queued_at, run_id, attempt) AS INTEGER) AS n FROM resolved),
days AS (
    SELECT n, run_id, attempt, process_date AS pfd,
           CAST(unnest(generate_series(process_date - lookback_days, process_date, INTERVAL 1 DAY)) AS DATE) AS business_date
    FROM numbered WHERE valid
),
covered AS (SELECT *, lead(n) OVER (PARTITION BY business_date ORDER BY n) AS next FROM days),
latest AS (
    SELECT t.*, pfd FROM typed t JOIN (SELECT DISTINCT business_date, pfd FROM days) d USING (business_date)
    WHERE ingested_at < CAST(pfd + 1 AS TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY order_id, business_date, pfd ORDER BY ingested_at DESC, event_id DESC) = 1
),
fresh AS (
    SELECT business_date, pfd, status, count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
           {EXACT_TOTAL} AS total_amount, max(ingested_at) AS max_ingested_at
    FROM latest GROUP BY business_date, pfd, status
)
SELECT business_date, status, n AS from_run, next AS to_run, run_id, attempt, orders_count, customers_count, total_amount,
       max_ingested_at, pfd AS processed_for_date, CAST(pfd + 1 AS TIMESTAMP) AS processed_at
FROM covered JOIN fresh USING (business_date, pfd)
UNION ALL
SELECT business_date, status, 0, (SELECT min(n) FROM days d WHERE d.business_date = p.business_date), NULL, NULL, orders_count,
       customers_count, total_amount, max_ingested_at, processed_for_date, processed_at
FROM published_summary p"""
