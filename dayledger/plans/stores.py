"""Jobs that write stores from a tables folder and return what they wrote.

Outputs go to fresh folders under the shared folder (``spark.checkpoint.dir``)
unless a path is given; each function returns the stored data read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.temporal import parse_day, parse_instant
from dayledger.model import EVENT_COLUMNS, TYPED_EVENT_SCHEMA, ProcessingWindow
from dayledger.operators import profiles
from dayledger.operators.filters import in_window
from dayledger.operators.typing import stored_prefilter, typed_log
from dayledger.plans import defaults
from dayledger.plans.sql_common import TYPED_LOG_CTE
from dayledger.session import ensure_utc, new_work_dir
from dayledger.sinks import event_log
from dayledger.sinks.csv_files import render_summary, write_staging
from dayledger.sources.csv_files import read_staging
from dayledger.sources.tables import read_deliveries, read_event_log, read_published


def window_extract(events: DataFrame, window: ProcessingWindow) -> DataFrame:
    """Stored rows of the window known by the end of P, text untouched, not deduplicated."""
    pre = stored_prefilter(
        events, first_day=window.start, last_day=window.end, arrived_before=window.process_date + dt.timedelta(days=1)
    )
    typed_day = parse_day(F.col("business_date"))
    typed_at = parse_instant(F.col("ingested_at"))
    return pre.where(window.contains(typed_day) & (typed_at < F.lit(window.cutoff))).select(*EVENT_COLUMNS)


def export_window(
    spark: SparkSession, events: DataFrame, staging_path: str, window: ProcessingWindow, single_file: bool = False
) -> int:
    """Write the window's extract to staging (overwriting it); return the row count."""
    ensure_utc(spark)
    return write_staging(window_extract(events, window), staging_path, single_file)


def extract_window(
    spark: SparkSession,
    tables_dir: str,
    process_date: str | dt.date = defaults.PROCESS_DATE,
    lookback_days: int = defaults.LOOKBACK_DAYS,
    staging_path: str | None = None,
) -> DataFrame:
    """Export one process date's window to a staging CSV and read the extract back."""
    window = ProcessingWindow.of(process_date, lookback_days)
    path = staging_path or f"{new_work_dir(spark, 'staging')}/orders_raw_window_{window.process_date.isoformat()}.csv"
    export_window(spark, read_event_log(spark, tables_dir), path, window)
    return read_staging(spark, path)


def staging_roundtrip(
    spark: SparkSession, tables_dir: str, staging_path: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write the whole log as staging CSV and read it back with the fixed schema."""
    ensure_utc(spark)
    path = staging_path or f"{new_work_dir(spark, 'staging')}/orders_raw_all.csv"
    write_staging(read_event_log(spark, tables_dir), path, single_file)
    return read_staging(spark, path)


def partition_event_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the typed log partitioned by business date and read it all back."""
    ensure_utc(spark)
    target = path or f"{new_work_dir(spark, 'typed-log')}/order_events"
    typed = typed_log(read_event_log(spark, tables_dir))
    typed.hint("rebalance", F.col("business_date")).write.mode("overwrite").partitionBy("business_date").parquet(target)
    return read_typed_log(spark, target)


def read_typed_log(spark: SparkSession, path: str, window: ProcessingWindow | None = None) -> DataFrame:
    """The partitioned typed log; a window read lists only the window's folders."""
    df = spark.read.schema(TYPED_EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)
    return in_window(df, window) if window is not None else df


def quarantine_bad_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write usable rows to the typed log and unusable rows, with a reason, apart.

    One pass labels every stored row; the labelled rows are written once to
    the shared folder and both outputs are written from that copy.  Returns
    the quarantined rows read back.
    """
    ensure_utc(spark)
    root = out_dir or new_work_dir(spark, "quarantine")
    stored = read_event_log(spark, tables_dir)
    day = parse_day(F.col("business_date"))
    at = parse_instant(F.col("ingested_at"))
    labelled = stored.select(
        *EVENT_COLUMNS,
        day.alias("_day"),
        at.alias("_at"),
        profiles.quarantine_reason(day, at, F.col("status")).alias("reason"),
    )
    labelled.write.mode("overwrite").parquet(f"{root}/labelled")
    rows = spark.read.parquet(f"{root}/labelled")
    usable = rows.where(F.col("reason").isNull()).select(
        "event_id", "order_id", "customer_id", "status", "amount",
        F.col("_day").alias("business_date"), F.col("_at").alias("ingested_at"), "source_file",
    )
    usable.hint("rebalance", F.col("business_date")).write.mode("overwrite").partitionBy("business_date").parquet(f"{root}/typed_log")
    rows.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    return spark.read.parquet(f"{root}/quarantine").select(*EVENT_COLUMNS, "reason")


def reset_event_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Create (or reset) an empty log, load the delivered events, read it back."""
    ensure_utc(spark)
    path = log_path or f"{new_work_dir(spark, 'log')}/order_events"
    event_log.create_or_reset(spark, path)
    event_log.append_new(spark, path, read_deliveries(spark, tables_dir))
    return event_log.read_log(spark, path)


def render_summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows rendered as the CSV and relational outputs store them."""
    ensure_utc(spark)
    return render_summary(read_published(spark, tables_dir))


def mart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published summary's business columns, ordered by date and status."""
    return read_published(spark, tables_dir).select(
        "business_date", "status", "orders_count", "customers_count", "total_amount", "max_ingested_at"
    ).orderBy("business_date", "status")



# DuckDB statements of what the functions above return.

EXTRACT_WINDOW_SQL = f"""WITH {TYPED_LOG_CTE}
SELECT o.* FROM order_events o JOIN typed t ON t.event_id = o.event_id
WHERE t.business_date BETWEEN DATE '2026-01-18' AND DATE '2026-01-20'
  AND t.ingested_at < TIMESTAMP '2026-01-21 00:00:00'"""

STAGING_ROUNDTRIP_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM order_events"

PARTITION_EVENT_LOG_SQL = f"WITH {TYPED_LOG_CTE} SELECT * FROM typed"


def _render(ts: str) -> str:
    utc = f"timezone('UTC', {ts})"
    return (
        f"CASE WHEN {ts} IS NULL THEN NULL WHEN strftime({utc}, '%f') = '000000' "
        f"THEN strftime({utc}, '%Y-%m-%d %H:%M:%S') ELSE strftime({utc}, '%Y-%m-%d %H:%M:%S.%f') END"
    )


RENDER_SUMMARY_TEXT_SQL = f"""SELECT strftime(business_date, '%Y-%m-%d') AS business_date, status,
       orders_count, customers_count, total_amount,
       {_render("max_ingested_at")} AS max_ingested_at,
       strftime(processed_for_date, '%Y-%m-%d') AS processed_for_date,
       {_render("processed_at")} AS processed_at
FROM published_summary"""

MART_REPORT_SQL = """SELECT business_date, status, orders_count, customers_count, total_amount, max_ingested_at
FROM published_summary ORDER BY business_date, status"""
