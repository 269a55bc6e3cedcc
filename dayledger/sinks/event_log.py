"""The stored event log: create, reset, idempotent append and windowed reads.

The log keeps the eight event columns as delivered (text forms untouched) in
Parquet, partitioned by ``log_day``, the strictly typed business date (rows
whose date does not parse share the null partition).  Window reads therefore
list only the window's folders.

Appends are idempotent: only complete events whose ``event_id`` the log lacks
are written.  If a run stops part-way through an append, rerunning it adds
exactly the events still missing, never one twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.functions.temporal import parse_day
from dayledger.model import EVENT_COLUMNS, STORED_EVENT_SCHEMA, ProcessingWindow
from dayledger.operators.deliveries import new_events
from dayledger.session import new_work_dir, write_once

PARTITION = "log_day"
LOG_SCHEMA = T.StructType(list(STORED_EVENT_SCHEMA.fields) + [T.StructField(PARTITION, T.DateType())])


def _with_partition(events: DataFrame) -> DataFrame:
    return events.select(*EVENT_COLUMNS, parse_day(F.col("business_date")).alias(PARTITION))


def write_log(events: DataFrame, path: str, mode: str) -> None:
    """Write events by day; rows of a day are brought together first, so a day gets few files."""
    _with_partition(events).hint("rebalance", F.col(PARTITION)).write.mode(mode).partitionBy(PARTITION).parquet(path)


def replace_log_days(spark: SparkSession, path: str, rows: DataFrame, days: list[dt.date | None]) -> None:
    """Make ``rows`` all that the log holds for ``days`` (None: events without a valid date).

    The files that held those days are gone afterwards.  ``rows`` must not be read from the log itself.
    """
    spread = _with_partition(rows).hint("rebalance", F.col(PARTITION))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
    left = {row[0] for row in _with_partition(rows).select(PARTITION).distinct().collect()}  # one row per calendar day
    for day in set(days) - left:
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        spark.createDataFrame([], STORED_EVENT_SCHEMA).write.mode("overwrite").parquet(f"{path}/{PARTITION}={folder}")


def create_or_reset(spark: SparkSession, path: str) -> None:
    """Make ``path`` an empty log with the event schema (replacing any content)."""
    write_log(spark.createDataFrame([], STORED_EVENT_SCHEMA), path, "overwrite")


def read_log(spark: SparkSession, path: str, window: ProcessingWindow | None = None) -> DataFrame:
    """The stored log (eight columns); with ``window`` only its days are listed."""
    try:
        df = spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], STORED_EVENT_SCHEMA)
        raise
    if window is not None:
        df = df.where(window.contains(PARTITION))
    return df.select(*EVENT_COLUMNS)


def append_new(spark: SparkSession, path: str, deliveries: DataFrame) -> int:
    """Append the complete delivered events the log lacks; return how many.

    The new rows are computed against the log as stored now, written to the
    shared folder once (so the count and the append see the same rows), then
    appended.
    """
    fresh = new_events(deliveries, read_log(spark, path), lambda df: write_once(spark, df, "log-candidates"))
    staged = new_work_dir(spark, "log-append")
    fresh.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(STORED_EVENT_SCHEMA).parquet(staged)
    count = rows.count()
    if count:
        write_log(rows, path, "append")
    return count
