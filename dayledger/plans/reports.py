"""Reports over the stored log and the published summary, per tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.temporal import parse_day, parse_instant
from dayledger.model import ProcessingWindow
from dayledger.operators import profiles
from dayledger.operators.filters import in_window, known_as_of
from dayledger.operators.latest import latest_per_key
from dayledger.operators.runs import summary_at_planned_cutoffs
from dayledger.operators.typing import stored_prefilter, typed_log
from dayledger.plans import defaults
from dayledger.plans.sql_common import EXACT_TOTAL, TYPED_LOG_CTE, latest_cte, summary_select
from dayledger.plans.views import daily_summary_as_of, latest_order_state, typed_events
from dayledger.session import ensure_utc
from dayledger.sources.tables import read_event_log, read_published


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and orders per business date and days of lateness."""
    return profiles.late_arrival_profile(typed_events(spark, tables_dir))


def lookback_coverage(spark: SparkSession, tables_dir: str, max_lookback: int = defaults.MAX_LOOKBACK_STUDIED) -> DataFrame:
    """Share of events each lookback length would catch."""
    return profiles.lookback_coverage(typed_events(spark, tables_dir), max_lookback)


def missed_late_events(spark: SparkSession, tables_dir: str, lookback_days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """Events no daily run with this lookback ever counts."""
    return profiles.missed_late_events(typed_events(spark, tables_dir), lookback_days)


def stale_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published days that received events after their last run's cutoff."""
    ensure_utc(spark)
    return profiles.stale_days(read_published(spark, tables_dir), typed_events(spark, tables_dir))


def summary_revisions(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = defaults.REVISION_FIRST_DAY,
    last_day: dt.date = defaults.REVISION_LAST_DAY,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Totals of each day in ``[first_day, last_day]`` after each run that restated it."""
    ensure_utc(spark)
    raw = stored_prefilter(
        read_event_log(spark, tables_dir),
        first_day=first_day,
        last_day=last_day,
        arrived_before=last_day + dt.timedelta(days=lookback_days + 1),
    )
    return profiles.summary_revisions(typed_log(raw), first_day, last_day, lookback_days)


def summary_diff_between_runs(
    spark: SparkSession,
    tables_dir: str,
    earlier: dt.date = defaults.DIFF_EARLIER,
    later: dt.date = defaults.DIFF_LATER,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """What the later run changed on the days both runs covered."""
    before = daily_summary_as_of(spark, tables_dir, earlier, lookback_days)
    after = daily_summary_as_of(spark, tables_dir, later, lookback_days)
    later_window = ProcessingWindow.of(later, lookback_days)
    shared = ProcessingWindow.of(earlier, (earlier - later_window.start).days)
    return profiles.summary_diff(before, after, shared)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each status follows another within an order and day."""
    return profiles.status_transitions(typed_events(spark, tables_dir))


def cross_day_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders counted on more than one business date."""
    return profiles.cross_day_orders(typed_events(spark, tables_dir))


def amount_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount changed within a business date, with the latest amount."""
    return profiles.amount_corrections(typed_events(spark, tables_dir))


def customer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, value and statuses per customer and day from each order's latest event."""
    return profiles.customer_daily_activity(latest_order_state(spark, tables_dir))


def top_customers_by_amount(spark: SparkSession, tables_dir: str, top: int = defaults.TOP_CUSTOMERS) -> DataFrame:
    """The ``top`` customers by order value on each business date."""
    return profiles.top_customers(customer_daily_activity(spark, tables_dir), top)


def status_rollup(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Window totals by day and status, per day and overall."""
    ensure_utc(spark)
    window = ProcessingWindow.of(process_date, lookback_days)
    raw = stored_prefilter(
        read_event_log(spark, tables_dir),
        first_day=window.start,
        last_day=window.end,
        arrived_before=window.process_date + dt.timedelta(days=1),
    )
    current = latest_per_key(known_as_of(in_window(typed_log(raw), window), window.cutoff))
    return profiles.status_rollup(current)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals by status from each order's latest state per day."""
    return profiles.monthly_summary(latest_order_state(spark, tables_dir))


def ingestion_volume_by_hour(spark: SparkSession, tables_dir: str, lookback_days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """Loader volume per UTC hour: events, orders and late arrivals."""
    return profiles.ingestion_volume_by_hour(typed_events(spark, tables_dir), lookback_days)


def source_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, orders and ingestion span per loader file name."""
    return profiles.source_file_profile(typed_events(spark, tables_dir))


def duplicate_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date: exact re-sends versus genuine updates."""
    return profiles.duplicate_retry_stats(typed_events(spark, tables_dir))


def data_quality_metrics(spark: SparkSession, tables_dir: str, lookback_days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """Quality counts of the stored log per UTC ingestion day."""
    ensure_utc(spark)
    stored = read_event_log(spark, tables_dir)
    return profiles.data_quality_metrics(
        stored, parse_day(F.col("business_date")), parse_instant(F.col("ingested_at")), lookback_days
    )


def quarantined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events the daily job cannot use, with the reason."""
    ensure_utc(spark)
    stored = read_event_log(spark, tables_dir)
    reason = profiles.quarantine_reason(
        parse_day(F.col("business_date")), parse_instant(F.col("ingested_at")), F.col("status")
    )
    return stored.withColumn("reason", reason).where(F.col("reason").isNotNull())


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows that a recomputation as of each day's last run does not reproduce.

    Each published business date is recomputed from the log as it stood at
    the end of the day's latest ``processed_for_date`` (one scan, one
    shuffle, one aggregation for all days), so any difference points at
    events that changed after the run or at a publishing fault.
    """
    ensure_utc(spark)
    published = read_published(spark, tables_dir)
    plan = published.groupBy("business_date").agg(F.max("processed_for_date").alias("process_date"))
    fresh = summary_at_planned_cutoffs(typed_events(spark, tables_dir), plan)
    return profiles.reconcile_published(published, fresh)


# DuckDB statements of what the reports above return for their default parameters.

_DATED = "(SELECT * FROM typed WHERE business_date IS NOT NULL AND ingested_at IS NOT NULL)"
_LATENESS = "CAST(CAST(ingested_at AS DATE) - business_date AS INTEGER)"

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT business_date, {_LATENESS} AS lateness_days, count(*) AS events, count(DISTINCT order_id) AS orders
FROM {_DATED} GROUP BY ALL"""

LOOKBACK_COVERAGE_SQL = f"""WITH {TYPED_LOG_CTE},
d AS (SELECT greatest({_LATENESS}, 0) AS late FROM {_DATED}),
l AS (SELECT CAST(range AS INTEGER) AS lookback_days FROM range(0, 15))
SELECT l.lookback_days,
       (SELECT count(*) FROM d WHERE late <= l.lookback_days) AS covered,
       (SELECT count(*) FROM d) AS total,
       CAST((SELECT count(*) FROM d WHERE late <= l.lookback_days) AS DOUBLE) / (SELECT count(*) FROM d) AS share
FROM l"""

MISSED_LATE_EVENTS_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT event_id, order_id, business_date, ingested_at, {_LATENESS} AS lateness_days
FROM {_DATED} WHERE {_LATENESS} > 2"""

STALE_DAYS_REPORT_SQL = f"""WITH {TYPED_LOG_CTE},
days AS (SELECT business_date, max(processed_for_date) AS processed_for_date FROM published_summary GROUP BY 1),
counted AS (
    SELECT d.business_date, d.processed_for_date,
           (SELECT count(*) FROM {_DATED} t
             WHERE t.business_date = d.business_date
               AND t.ingested_at >= CAST(d.processed_for_date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_events
    FROM days d
)
SELECT *, late_events > 0 AS stale FROM counted"""

SUMMARY_REVISIONS_SQL = f"""WITH {TYPED_LOG_CTE},
runs AS (
    SELECT t.*, CAST(a.as_of AS DATE) AS as_of_date
    FROM {_DATED} t,
         LATERAL (SELECT unnest(generate_series(t.business_date, t.business_date + 2, INTERVAL 1 DAY)) AS as_of) a
    WHERE t.business_date BETWEEN DATE '2026-01-10' AND DATE '2026-01-20'
      AND t.ingested_at < CAST(CAST(a.as_of AS DATE) + 1 AS TIMESTAMP)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, business_date, as_of_date
                                 ORDER BY ingested_at DESC, event_id DESC) AS rn
    FROM runs
)
SELECT business_date, as_of_date, status,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
       {EXACT_TOTAL} AS total_amount, max(ingested_at) AS max_ingested_at
FROM ranked WHERE rn = 1 GROUP BY ALL"""


def _as_of_summary_sql(process_date: str, start: str, cutoff: str) -> str:
    filtered = (
        f"(SELECT * FROM typed WHERE business_date BETWEEN DATE '{start}' AND DATE '{process_date}' "
        f"AND ingested_at < TIMESTAMP '{cutoff}')"
    )
    return f"""(WITH {latest_cte(filtered)} {summary_select("latest", process_date, cutoff)})"""


SUMMARY_DIFF_BETWEEN_RUNS_SQL = f"""WITH {TYPED_LOG_CTE},
a AS (SELECT * FROM {_as_of_summary_sql("2026-01-19", "2026-01-17", "2026-01-20 00:00:00")} x
      WHERE business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-19'),
b AS (SELECT * FROM {_as_of_summary_sql("2026-01-20", "2026-01-18", "2026-01-21 00:00:00")} x
      WHERE business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-19')
SELECT coalesce(a.business_date, b.business_date) AS business_date,
       coalesce(a.status, b.status) AS status,
       CASE WHEN a.status IS NULL THEN 'added' WHEN b.status IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.orders_count AS old_orders_count, b.orders_count AS new_orders_count,
       a.total_amount AS old_total_amount, b.total_amount AS new_total_amount
FROM a FULL OUTER JOIN b ON a.business_date = b.business_date AND a.status = b.status
WHERE a.orders_count IS DISTINCT FROM b.orders_count
   OR a.customers_count IS DISTINCT FROM b.customers_count
   OR a.total_amount IS DISTINCT FROM b.total_amount
   OR a.max_ingested_at IS DISTINCT FROM b.max_ingested_at"""

STATUS_TRANSITIONS_SQL = f"""WITH {TYPED_LOG_CTE},
seq AS (
    SELECT status, lag(status) OVER w AS prev, row_number() OVER w AS rn
    FROM typed WHERE business_date IS NOT NULL
    WINDOW w AS (PARTITION BY order_id, business_date ORDER BY ingested_at ASC NULLS FIRST, event_id)
)
SELECT prev AS from_status, status AS to_status, count(*) AS transitions FROM seq WHERE rn > 1 GROUP BY ALL"""

CROSS_DAY_ORDERS_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT order_id, count(DISTINCT business_date) AS days, min(business_date) AS first_day, max(business_date) AS last_day
FROM typed WHERE business_date IS NOT NULL GROUP BY order_id HAVING count(DISTINCT business_date) >= 2"""

AMOUNT_CORRECTIONS_SQL = f"""WITH {TYPED_LOG_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, business_date
                                 ORDER BY ingested_at DESC NULLS LAST, event_id DESC) AS rn
    FROM typed WHERE business_date IS NOT NULL
)
SELECT order_id, business_date, count(DISTINCT amount) AS distinct_amounts, min(amount) AS min_amount,
       max(amount) AS max_amount, max(CASE WHEN rn = 1 THEN amount END) AS latest_amount
FROM ranked GROUP BY order_id, business_date HAVING count(DISTINCT amount) > 1"""

_LATEST_STATE = f"""{TYPED_LOG_CTE},
{latest_cte("(SELECT * FROM typed WHERE business_date IS NOT NULL)")}"""

CUSTOMER_DAILY_ACTIVITY_SQL = f"""WITH {_LATEST_STATE}
SELECT business_date, customer_id, count(DISTINCT order_id) AS orders, {EXACT_TOTAL} AS total_amount,
       count(DISTINCT status) AS statuses
FROM latest GROUP BY ALL"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""WITH {_LATEST_STATE},
act AS (SELECT business_date, customer_id, count(DISTINCT order_id) AS orders, {EXACT_TOTAL} AS total_amount
        FROM latest GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_date ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank
           FROM act)
SELECT business_date, rank, customer_id, total_amount, orders FROM ranked WHERE rank <= 10"""

STATUS_ROLLUP_SQL = f"""WITH {TYPED_LOG_CTE},
{latest_cte("(SELECT * FROM typed WHERE business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-20' AND ingested_at < TIMESTAMP '2026-01-21 00:00:00')")}
SELECT business_date, status, CAST(CASE grouping(business_date, status) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count, {EXACT_TOTAL} AS total_amount
FROM latest GROUP BY ROLLUP (business_date, status)"""

MONTHLY_SUMMARY_SQL = f"""WITH {_LATEST_STATE}
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, status, count(*) AS order_days,
       count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
       {EXACT_TOTAL} AS total_amount
FROM latest GROUP BY ALL"""

INGESTION_VOLUME_BY_HOUR_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT date_trunc('hour', ingested_at) AS ingest_hour, count(*) AS events, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE business_date < CAST(ingested_at AS DATE) - 2) AS late_events
FROM typed WHERE ingested_at IS NOT NULL GROUP BY ALL"""

SOURCE_FILE_PROFILE_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT source_file, count(*) AS events, count(DISTINCT order_id) AS orders,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM typed GROUP BY ALL"""

DUPLICATE_RETRY_STATS_SQL = f"""WITH {TYPED_LOG_CTE},
d AS (SELECT business_date, count(*) AS events, count(DISTINCT order_id) AS orders,
             count(DISTINCT (order_id, status, amount)) AS contents
      FROM typed WHERE business_date IS NOT NULL GROUP BY ALL)
SELECT *, events - contents AS resends, contents - orders AS updates FROM d"""

DATA_QUALITY_METRICS_SQL = f"""WITH {TYPED_LOG_CTE},
firsts AS (SELECT order_id, business_date, status, amount, min(event_id) AS first_id
           FROM order_events GROUP BY ALL),
flags AS (
    SELECT CAST(t.ingested_at AS DATE) AS ingest_day, t.business_date AS bd, o.status,
           o.event_id > f.first_id AS resent
    FROM order_events o
    JOIN typed t ON t.event_id = o.event_id
    JOIN firsts f ON f.order_id IS NOT DISTINCT FROM o.order_id AND f.business_date IS NOT DISTINCT FROM o.business_date
                 AND f.status IS NOT DISTINCT FROM o.status AND f.amount IS NOT DISTINCT FROM o.amount
)
SELECT ingest_day, count(*) AS rows,
       count(*) FILTER (WHERE bd IS NULL) AS bad_business_date,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('pending','paid','shipped','delivered','cancelled','refunded','failed')) AS non_canonical_status,
       count(*) FILTER (WHERE ingest_day - bd > 2) AS late_rows,
       count(*) FILTER (WHERE resent) AS resent_rows
FROM flags GROUP BY ALL"""

QUARANTINED_EVENTS_SQL = f"""WITH {TYPED_LOG_CTE},
r AS (
    SELECT o.*, CASE WHEN t.business_date IS NULL THEN 'bad_business_date'
                     WHEN t.ingested_at IS NULL THEN 'bad_ingested_at'
                     WHEN o.status IS NULL OR regexp_full_match(o.status, '\\s*') THEN 'empty_status' END AS reason
    FROM order_events o JOIN typed t ON t.event_id = o.event_id
)
SELECT * FROM r WHERE reason IS NOT NULL"""

SUMMARY_RECONCILIATION_SQL = f"""WITH {TYPED_LOG_CTE},
plan AS (SELECT business_date, max(processed_for_date) AS process_date FROM published_summary GROUP BY 1),
known AS (
    SELECT t.*, p.process_date AS pfd FROM typed t JOIN plan p ON p.business_date = t.business_date
    WHERE t.ingested_at < CAST(p.process_date + 1 AS TIMESTAMP)
),
{latest_cte("known")},
fresh AS (
    SELECT business_date, status, count(DISTINCT order_id) AS orders_count,
           count(DISTINCT customer_id) AS customers_count, {EXACT_TOTAL} AS total_amount,
           max(ingested_at) AS max_ingested_at, pfd
    FROM latest GROUP BY business_date, status, pfd
)
SELECT coalesce(p.business_date, f.business_date) AS business_date, coalesce(p.status, f.status) AS status,
       coalesce(p.processed_for_date, f.pfd) AS processed_for_date,
       CASE WHEN f.status IS NULL THEN 'missing' WHEN p.status IS NULL THEN 'new' ELSE 'changed' END AS change,
       p.orders_count AS published_orders_count, f.orders_count AS recomputed_orders_count,
       p.total_amount AS published_total_amount, f.total_amount AS recomputed_total_amount
FROM published_summary p FULL OUTER JOIN fresh f ON p.business_date = f.business_date AND p.status = f.status
WHERE p.orders_count IS DISTINCT FROM f.orders_count
   OR p.customers_count IS DISTINCT FROM f.customers_count
   OR p.total_amount IS DISTINCT FROM f.total_amount
   OR timezone('UTC', p.max_ingested_at) IS DISTINCT FROM f.max_ingested_at"""
