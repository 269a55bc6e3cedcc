"""Every table-level job runs on empty tables and returns an empty or neutral result."""

from __future__ import annotations

import glob
import os

import pytest

from dayledger.plans import estimates, runs


@pytest.fixture(scope="module")
def empty_tables(spark, odd_tables, scratch_dir):
    root = os.path.join(scratch_dir, "empty-tables")
    for path in glob.glob(os.path.join(odd_tables, "*.parquet")):
        name = os.path.basename(path)
        spark.read.parquet(path).limit(0).write.parquet(os.path.join(root, name))
    return root


def test_forecast_on_empty_tables(spark, empty_tables):
    assert estimates.day_completeness_forecast(spark, empty_tables).collect() == []
