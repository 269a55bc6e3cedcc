"""CSV outputs: staging extracts of the log and the published summary file.

Both are written by Spark in parallel and quote fields the same way: double
quotes, doubled inside, so commas, quotes and newlines round-trip.  Leading
and trailing spaces are kept.  A null is written as an empty unquoted field and
an empty string as ``""``; the readers tell the two apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.temporal import render_day, render_instant
from dayledger.model import EVENT_COLUMNS, SUMMARY_COLUMNS, SUMMARY_KEY, ProcessingWindow
from dayledger.operators.restate import restate, validate_replacement
from dayledger.sinks.files import recover, swap_in
from dayledger.sources.csv_files import read_summary_csv

# Order of rows in a staging extract.
STAGING_ORDER = ("business_date", "order_id", "ingested_at", "event_id")

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_staging(events: DataFrame, path: str, single_file: bool = False) -> int:
    """Overwrite ``path`` with the events as a staging CSV extract; return the row count.

    Rows are ordered by business date, order, ingestion time and id.  Each
    part file has a header (also when there are no rows).  ``single_file``
    funnels the sorted rows through one task into one file with one header.
    The count is observed on the write itself (after the sort, so each row is
    counted once), not by a second pass.
    """
    rows = events.select(*EVENT_COLUMNS).orderBy(*STAGING_ORDER)
    if single_file:
        rows = rows.coalesce(1)
    seen = Observation("staging_export")
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(seen.get.get("rows", 0))


def render_summary(summary: DataFrame) -> DataFrame:
    """Summary rows as stored in text outputs: ISO dates, UTC instants, plain numbers."""
    return summary.select(
        render_day("business_date").alias("business_date"),
        F.col("status"),
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("customers_count").cast("bigint").alias("customers_count"),
        F.col("total_amount").cast("double").alias("total_amount"),
        render_instant("max_ingested_at").alias("max_ingested_at"),
        render_day("processed_for_date").alias("processed_for_date"),
        render_instant("processed_at").alias("processed_at"),
    )


def write_summary_csv(summary: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the rendered summary sorted by date, then status, as one file.

    The summary holds one row per day and status, so a single writing task
    stays small however large the log is.
    """
    rendered = render_summary(summary).orderBy(*SUMMARY_KEY).coalesce(1)
    rendered.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def replace_csv_window(
    spark: SparkSession, fresh: DataFrame, target: str, window: ProcessingWindow
) -> None:
    """Restate ``window`` inside the published CSV at ``target``.

    Rows outside the window are kept, the window's rows are replaced by
    ``fresh``, and the file is rewritten sorted.  The new file is written
    beside the target and swapped in, so the file being read is never
    overwritten.  New rows outside the window or with a repeated key are
    rejected before anything is written; a missing target counts as empty.
    """
    recover(spark, target)
    validate_replacement(fresh, window)
    current = read_summary_csv(spark, target)
    staged = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    write_summary_csv(restate(current, fresh, window).select(*SUMMARY_COLUMNS), staged)
    swap_in(spark, staged, target)
