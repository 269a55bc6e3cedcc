"""Run requests, replays and backfills over a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators import runs as ops
from dayledger.operators.typing import stored_prefilter, typed_log
from dayledger.plans import defaults
from dayledger.plans.sql_common import EXACT_TOTAL, TYPED_LOG_CTE
from dayledger.session import ensure_utc
from dayledger.sources.tables import read_event_log, read_published, read_table


def resolve_run_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run's process date, lookback and window, or why it cannot run."""
    return ops.resolve_run_parameters(read_table(spark, tables_dir, "run_requests"))


def replay_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published summary after every valid requested run, in queue order."""
    ensure_utc(spark)
    return ops.replay(
        read_event_log(spark, tables_dir), read_published(spark, tables_dir), read_table(spark, tables_dir, "run_requests")
    )


def backfill_range(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = defaults.BACKFILL_FIRST,
    last: dt.date = defaults.BACKFILL_LAST,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """The published summary after daily runs ``first..last``, computed in one pass."""
    ensure_utc(spark)
    raw = stored_prefilter(
        read_event_log(spark, tables_dir),
        first_day=first - dt.timedelta(days=lookback_days),
        last_day=last,
        arrived_before=last + dt.timedelta(days=1),
    )
    return ops.backfill(typed_log(raw), read_published(spark, tables_dir), first, last, lookback_days)


# DuckDB statements of what the functions above return.

RESOLVED_RUNS_CTE = r"""c AS (
    SELECT run_id, attempt, logical_date, queued_at,
           CASE WHEN conf IS NULL OR trim(conf) = '' THEN '{}' ELSE conf END AS j
    FROM run_requests
),
k AS (
    SELECT *, json_valid(j) AND CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM c
),
v AS (
    SELECT *,
        CASE WHEN NOT ok THEN NULL
             WHEN json_type(j, '$.process_date') IS NULL THEN logical_date
             WHEN json_type(j, '$.process_date') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(j, '$.process_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(j, '$.process_date'), '%Y-%m-%d') AS DATE) END AS pd,
        CASE WHEN NOT ok THEN NULL
             WHEN json_type(j, '$.lookback_days') IS NULL THEN 2
             WHEN json_type(j, '$.lookback_days') IN ('UBIGINT', 'BIGINT')
                THEN CASE WHEN TRY_CAST(json_extract_string(j, '$.lookback_days') AS BIGINT) >= 0
                          THEN TRY_CAST(json_extract_string(j, '$.lookback_days') AS INTEGER) END
             WHEN json_type(j, '$.lookback_days') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(j, '$.lookback_days'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.lookback_days') AS INTEGER) END AS lb
    FROM k
),
resolved AS (
    SELECT run_id, attempt, queued_at, (ok AND pd IS NOT NULL AND lb IS NOT NULL) AS valid,
           CASE WHEN ok AND pd IS NOT NULL AND lb IS NOT NULL THEN pd END AS process_date,
           CASE WHEN ok AND pd IS NOT NULL AND lb IS NOT NULL THEN lb END AS lookback_days
    FROM v
)"""

RESOLVE_RUN_PARAMETERS_SQL = f"""WITH {RESOLVED_RUNS_CTE}
SELECT run_id, attempt, valid, process_date, lookback_days,
       CAST(process_date - lookback_days AS DATE) AS window_start, process_date AS window_end
FROM resolved"""

_PLANNED_SUMMARY = f"""known AS (
    SELECT t.*, p.process_date AS pfd FROM typed t JOIN plan p ON p.business_date = t.business_date
    WHERE t.ingested_at < CAST(p.process_date + 1 AS TIMESTAMP)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, business_date ORDER BY ingested_at DESC, event_id DESC) AS rn
    FROM known
),
fresh AS (
    SELECT business_date, status, count(DISTINCT order_id) AS orders_count,
           count(DISTINCT customer_id) AS customers_count, {EXACT_TOTAL} AS total_amount,
           max(ingested_at) AS max_ingested_at, pfd AS processed_for_date,
           CAST(pfd + 1 AS TIMESTAMP) AS processed_at
    FROM ranked WHERE rn = 1 GROUP BY business_date, status, pfd
)"""

REPLAY_RUN_REQUESTS_SQL = f"""WITH {TYPED_LOG_CTE},
{RESOLVED_RUNS_CTE},
days AS (
    SELECT CAST(unnest(generate_series(process_date - lookback_days, process_date, INTERVAL 1 DAY)) AS DATE) AS business_date,
           process_date, queued_at, run_id, attempt
    FROM resolved WHERE valid
),
plan AS (
    SELECT business_date, process_date FROM (
        SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY queued_at DESC, run_id DESC, attempt DESC) AS r
        FROM days) WHERE r = 1
),
{_PLANNED_SUMMARY}
SELECT business_date, status, orders_count, customers_count, total_amount, max_ingested_at, processed_for_date, processed_at
FROM published_summary WHERE business_date NOT IN (SELECT business_date FROM plan)
UNION ALL SELECT * FROM fresh"""

BACKFILL_RANGE_SQL = f"""WITH {TYPED_LOG_CTE},
plan AS (
    SELECT CAST(d AS DATE) AS business_date, least(CAST(d AS DATE) + 2, DATE '2026-01-24') AS process_date
    FROM unnest(generate_series(DATE '2026-01-08', DATE '2026-01-24', INTERVAL 1 DAY)) AS g(d)
),
{_PLANNED_SUMMARY}
SELECT business_date, status, orders_count, customers_count, total_amount, max_ingested_at, processed_for_date, processed_at
FROM published_summary WHERE business_date NOT BETWEEN DATE '2026-01-08' AND DATE '2026-01-24'
UNION ALL SELECT * FROM fresh"""
