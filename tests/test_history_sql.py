"""Reports over time agree with their DuckDB statements, and past summaries can be read back."""

from __future__ import annotations

import pytest

from dayledger.plans import history, runs
from dayledger.sinks.version_store import summary_after
from dayledger.sources.tables import read_published
from tests.compare import assert_same_rows, duck, spark_rows

NAMES = ["run_step_counts", "summary_lineage", "order_state_history", "published_summary_versions"]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, tables, name):
    assert_same_rows(getattr(history, name)(spark, tables), duck(tables), getattr(history, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd_tables, name):
    assert_same_rows(getattr(history, name)(spark, odd_tables), duck(odd_tables), getattr(history, name.upper() + "_SQL"))


def test_first_and_last_summaries_are_read_back(spark, tables_small):
    versions = history.published_summary_versions(spark, tables_small)
    assert spark_rows(summary_after(versions, 0)) == spark_rows(read_published(spark, tables_small))
    assert spark_rows(summary_after(versions, 1_000_000)) == spark_rows(runs.replay_run_requests(spark, tables_small))
