"""Readers of a table in day folders see every day at every point of a change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dayledger.model import SUMMARY_SCHEMA, ProcessingWindow
from dayledger.session import new_work_dir
from dayledger.sinks import day_folders, parquet_store
from dayledger.sinks.files import FileSystem
from dayledger.sources.tables import read_published

WINDOW = ProcessingWindow.of("2026-01-20", 2)


def content(spark, path):
    return sorted(map(str, parquet_store.read_partitioned(spark, path).collect()))


def test_every_day_can_be_read_between_the_steps_of_a_replacement(spark, tables_small, monkeypatch):
    path = new_work_dir(spark, "test-days")
    published = read_published(spark, tables_small)
    published.write.partitionBy("business_date").parquet(path)  # plain day folders
    before = content(spark, path)
    assert len(before) == published.count()
    fresh = published.where(WINDOW.contains("business_date")).withColumn("orders_count", F.lit(7).cast("long"))
    fresh = fresh.where("business_date <> date'2026-01-19'")
    seen = []

    def watched(method):
        def run(self, *args):
            if method.__name__ in ("rename", "write_text"):
                seen.append(content(spark, path))
            out = method(self, *args)
            if method.__name__ in ("rename", "write_text"):
                seen.append(content(spark, path))
            return out

        return run

    with monkeypatch.context() as patch:
        for name in ("rename", "write_text"):
            patch.setattr(FileSystem, name, watched(getattr(FileSystem, name)))
        parquet_store.replace_parquet_window(spark, fresh, path, WINDOW)
    after = sorted(map(str, published.where(~WINDOW.contains("business_date")).unionByName(fresh).collect()))
    assert seen == [before] * 3 + [after] and content(spark, path) == after
    assert len(day_folders.superseded(spark, path)) == 3


class Stopped(Exception):
    pass


def test_a_stopped_compaction_changes_nothing(spark, tables_small, monkeypatch):
    path = new_work_dir(spark, "test-days")
    parquet_store.write_partitioned(read_published(spark, tables_small), path)
    before = content(spark, path)

    def stop(self, src, dst):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", stop)
        with pytest.raises(Stopped):
            parquet_store.compact(spark, path)
    assert content(spark, path) == before
    parquet_store.compact(spark, path)
    assert content(spark, path) == before


def test_an_emptied_table_has_no_rows(spark, tables_small):
    path = new_work_dir(spark, "test-days")
    assert content(spark, path) == []
    parquet_store.write_partitioned(read_published(spark, tables_small), path)
    parquet_store.write_partitioned(spark.createDataFrame([], SUMMARY_SCHEMA), path)
    assert content(spark, path) == []
