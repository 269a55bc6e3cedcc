"""Store-writing jobs: what they write reads back as their DuckDB statements say."""

from __future__ import annotations

import os

import pytest
from dayledger.plans import deliveries, reports, stores
from dayledger.sources.tables import read_event_log
from tests.compare import assert_same_rows, duck

CASES = [
    (stores.extract_window, stores.EXTRACT_WINDOW_SQL),
    (stores.staging_roundtrip, stores.STAGING_ROUNDTRIP_SQL),
    (stores.partition_event_log, stores.PARTITION_EVENT_LOG_SQL),
    (stores.quarantine_bad_events, reports.QUARANTINED_EVENTS_SQL),
    (stores.reset_event_log, deliveries.RESET_EVENT_LOG_SQL),
    (stores.render_summary_text, stores.RENDER_SUMMARY_TEXT_SQL),
    (stores.mart_report, stores.MART_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_store_job_matches_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_store_job_matches_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), duck(odd_tables), sql)


def test_quarantine_splits_every_row(spark, tables, scratch_dir):
    out = os.path.join(scratch_dir, "q")
    bad = stores.quarantine_bad_events(spark, tables, out)
    good = spark.read.parquet(os.path.join(out, "typed_log"))
    assert bad.count() + good.count() == read_event_log(spark, tables).count()
