"""Each report agrees with its DuckDB statement on the sample tables."""

from __future__ import annotations

import pytest

from dayledger.plans import reports
from tests.compare import assert_same_rows, duck

NAMES = [
    "late_arrival_profile",
    "lookback_coverage",
    "missed_late_events",
    "stale_days_report",
    "summary_revisions",
    "summary_diff_between_runs",
    "status_transitions",
    "cross_day_orders",
    "amount_corrections",
    "customer_daily_activity",
    "top_customers_by_amount",
    "status_rollup",
    "monthly_summary",
    "ingestion_volume_by_hour",
    "source_file_profile",
    "duplicate_retry_stats",
    "data_quality_metrics",
    "quarantined_events",
    "summary_reconciliation",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, tables, name):
    query = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd_tables, name):
    query = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(query(spark, odd_tables), duck(odd_tables), sql)
