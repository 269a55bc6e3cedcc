"""The published summary stored as Parquet, in a folder per business date.

A window restatement writes only the window's days, window reads skip the others, and readers see every day
at every point of a change (see ``day_folders``).  A day that the new result does not mention ends empty.  A
run that stops part-way has changed nothing, and rerunning it completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.model import SUMMARY_COLUMNS, SUMMARY_SCHEMA, ProcessingWindow
from dayledger.operators.restate import validate_replacement
from dayledger.sinks.day_folders import DAY, current_days, day_folder, read_days, replace_days
from dayledger.sinks.files import FileSystem


def _by_day(summary: DataFrame) -> DataFrame:
    return summary.select(*SUMMARY_COLUMNS).repartition(DAY)


def write_partitioned(summary: DataFrame, path: str) -> None:
    """Make ``summary`` the whole content of the store (one file per day and task)."""
    replace_days(summary.sparkSession, _by_day(summary), path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with its explicit schema; a missing or empty store has no rows."""
    return read_days(spark, path, SUMMARY_SCHEMA)


def replace_parquet_window(spark: SparkSession, fresh: DataFrame, target: str, window: ProcessingWindow) -> None:
    """Restate ``window`` in the store at ``target``.

    New rows outside the window or with a repeated key are rejected before
    anything is written.
    """
    validate_replacement(fresh, window)
    replace_days(spark, _by_day(fresh), target, [day_folder(d) for d in window.days()])


def compact(spark: SparkSession, target: str) -> None:
    """Rewrite every day of the store as a single file, rows unchanged."""
    write_partitioned(read_partitioned(spark, target), target)


def file_counts(spark: SparkSession, target: str) -> dict[str, int]:
    """Data files per day (for checks of compaction)."""
    fs = FileSystem(spark, target)
    return {
        day: len([f for f in fs.list_files(f"{target}/{folder}") if f.endswith(".parquet")])
        for day, folder in current_days(spark, target).items()
    }
