"""The daily run's views of the log, one function per step, over a tables folder.

Each function reads only the columns it needs from ``order_events``; text
predicates implied by the window and cutoff are pushed into the Parquet scan
(``stored_prefilter``) before the strict typed filters run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.model import SUMMARY_COLUMNS, ProcessingWindow
from dayledger.operators.derive import order_log_from_events
from dayledger.operators.filters import in_window, known_as_of, known_by_end_of, outside_window
from dayledger.operators.latest import latest_per_key
from dayledger.operators.restate import restate
from dayledger.operators.summary import daily_summary, summary_as_of
from dayledger.operators.typing import stored_prefilter, typed_log
from dayledger.plans import defaults
from dayledger.plans.sql_common import TYPED_LOG_CTE, latest_cte, summary_select
from dayledger.session import ensure_utc
from dayledger.sources.tables import read_event_log, read_published, read_table


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return typed_log(read_event_log(spark, tables_dir))


def windowed_events(spark: SparkSession, tables_dir: str, window: ProcessingWindow, as_of: bool) -> DataFrame:
    """Typed events of the window (and known by the end of P when ``as_of``)."""
    ensure_utc(spark)
    raw = stored_prefilter(
        read_event_log(spark, tables_dir),
        first_day=window.start,
        last_day=window.end,
        arrived_before=window.process_date + dt.timedelta(days=1) if as_of else None,
    )
    rows = in_window(typed_log(raw), window)
    return known_as_of(rows, window.cutoff) if as_of else rows


def parse_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log with typed business dates and ingestion times; no row dropped."""
    return typed_events(spark, tables_dir)


def lookback_filter(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Typed events whose business date lies in ``[P - L, P]``; no cutoff, no dedup."""
    window = ProcessingWindow.of(process_date, lookback_days)
    return windowed_events(spark, tables_dir, window, as_of=False)


def ingestion_cutoff(
    spark: SparkSession, tables_dir: str, process_date: str | dt.date = defaults.PROCESS_DATE
) -> DataFrame:
    """Typed events ingested before the midnight ending P: the log as of P."""
    ensure_utc(spark)
    window = ProcessingWindow.of(process_date, 0)
    raw = stored_prefilter(read_event_log(spark, tables_dir), arrived_before=window.process_date + dt.timedelta(days=1))
    return known_by_end_of(typed_log(raw), window.process_date)


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest event per order and business date over the whole typed log."""
    typed = typed_events(spark, tables_dir)
    return latest_per_key(typed.where(F.col("business_date").isNotNull()))


def order_state_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = defaults.AS_OF_INSTANT
) -> DataFrame:
    """Point-in-time latest state: only events ingested before ``as_of`` count."""
    ensure_utc(spark)
    raw = stored_prefilter(read_event_log(spark, tables_dir), arrived_before=as_of.date() + dt.timedelta(days=1))
    typed = known_as_of(typed_log(raw), as_of)
    return latest_per_key(typed.where(F.col("business_date").isNotNull()))


def daily_status_summary(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """Summary of the whole typed log, unfiltered and not deduplicated."""
    window = ProcessingWindow.of(process_date, 0)
    return daily_summary(typed_events(spark, tables_dir), window.process_date, processed_at)


def daily_summary_as_of(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """The daily run's summary of ``[P - L, P]`` as known at the end of P."""
    window = ProcessingWindow.of(process_date, lookback_days)
    return summary_as_of(windowed_events(spark, tables_dir, window, as_of=True), window, processed_at)


def outside_window_rows(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Published rows outside the window: the part a restatement keeps."""
    window = ProcessingWindow.of(process_date, lookback_days)
    return outside_window(read_published(spark, tables_dir), window)


def restate_window(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """The published summary with the window replaced by a fresh daily run."""
    window = ProcessingWindow.of(process_date, lookback_days)
    fresh = daily_summary_as_of(spark, tables_dir, process_date, lookback_days, processed_at)
    return restate(read_published(spark, tables_dir), fresh, window)


def restate_empty_window(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.EMPTY_RESTATE_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Restating with zero new rows clears the window and keeps every other day."""
    ensure_utc(spark)
    window = ProcessingWindow.of(process_date, lookback_days)
    published = read_published(spark, tables_dir)
    empty = published.limit(0).select(*SUMMARY_COLUMNS)
    return restate(published, empty, window)


def events_order_summary(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.EVENTS_PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """The daily run over the order log derived from the shared ``events`` table."""
    ensure_utc(spark)
    window = ProcessingWindow.of(process_date, lookback_days)
    log = order_log_from_events(read_table(spark, tables_dir, "events"))
    return summary_as_of(log, window, processed_at)


# DuckDB statements of what the views above return for their default
# parameters, over the tables registered under their names.

PARSE_EVENT_LOG_SQL = f"WITH {TYPED_LOG_CTE} SELECT * FROM typed"

LOOKBACK_FILTER_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT * FROM typed WHERE business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-20'"""

INGESTION_CUTOFF_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT * FROM typed WHERE ingested_at < TIMESTAMP '2026-01-21 00:00:00'"""

LATEST_ORDER_STATE_SQL = f"""WITH {TYPED_LOG_CTE},
{latest_cte("(SELECT * FROM typed WHERE business_date IS NOT NULL)")}
SELECT * FROM latest"""

ORDER_STATE_AS_OF_SQL = f"""WITH {TYPED_LOG_CTE},
{latest_cte("(SELECT * FROM typed WHERE business_date IS NOT NULL AND ingested_at < TIMESTAMP '2026-01-15 00:00:00')")}
SELECT * FROM latest"""

DAILY_STATUS_SUMMARY_SQL = f"""WITH {TYPED_LOG_CTE}
{summary_select("typed", "2026-01-20", "2026-01-21 00:00:00")}"""

DAILY_SUMMARY_AS_OF_SQL = f"""WITH {TYPED_LOG_CTE},
{latest_cte("(SELECT * FROM typed WHERE business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-20' AND ingested_at < TIMESTAMP '2026-01-21 00:00:00')")}
{summary_select("latest", "2026-01-20", "2026-01-21 00:00:00")}"""

OUTSIDE_WINDOW_ROWS_SQL = """SELECT * FROM published_summary
WHERE business_date < DATE '2026-01-18' OR business_date > DATE '2026-01-20'"""

RESTATE_WINDOW_SQL = f"""WITH {TYPED_LOG_CTE},
{latest_cte("(SELECT * FROM typed WHERE business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-20' AND ingested_at < TIMESTAMP '2026-01-21 00:00:00')")},
fresh AS ({summary_select("latest", "2026-01-20", "2026-01-21 00:00:00")})
SELECT business_date, status, orders_count, customers_count, total_amount, max_ingested_at, processed_for_date, processed_at
FROM published_summary WHERE business_date NOT BETWEEN DATE '2026-01-18' AND DATE '2026-01-20'
UNION ALL SELECT * FROM fresh"""

RESTATE_EMPTY_WINDOW_SQL = """SELECT * FROM published_summary
WHERE business_date NOT BETWEEN DATE '2026-01-10' AND DATE '2026-01-12'"""

EVENTS_ORDER_SUMMARY_SQL = f"""WITH derived AS (
    SELECT (event_id * 7919) % 1000003 AS event_id,
           user_id * 3 + event_id % 3 AS order_id,
           user_id AS customer_id,
           event_type AS status,
           value AS amount,
           CAST(ts AS DATE) - CAST(greatest(event_id % 10 - 6, 0) AS INTEGER) AS business_date,
           CAST(date_trunc('hour', ts) AS TIMESTAMP) AS ingested_at
    FROM events
),
{latest_cte("(SELECT * FROM derived WHERE business_date BETWEEN DATE '2024-01-14' AND DATE '2024-01-16' AND ingested_at < TIMESTAMP '2024-01-17 00:00:00')")}
{summary_select("latest", "2024-01-16", "2024-01-17 00:00:00")}"""

