"""Reading the stored tables of a deployment folder.

A deployment keeps one Parquet dataset per table under one folder:
``order_events`` (the stored event log), ``event_deliveries`` (incoming
batches), ``staged_lines`` (staged extracts line by line),
``published_summary`` (the mart) and ``run_requests`` (requested runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.model import STORED_EVENT_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with its eight columns in their stored (text) form."""
    return read_table(spark, tables_dir, "order_events").select(*STORED_EVENT_SCHEMA.fieldNames())


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_deliveries")


def read_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published daily summary, columns in summary order and types."""
    df = read_table(spark, tables_dir, "published_summary")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields]).select(
        *SUMMARY_COLUMNS
    )
