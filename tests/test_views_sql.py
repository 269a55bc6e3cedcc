"""Each view of the log agrees with its DuckDB statement on the sample tables."""

from __future__ import annotations

import pytest

from dayledger.plans import views
from tests.compare import assert_same_rows, duck

CASES = [
    (views.parse_event_log, views.PARSE_EVENT_LOG_SQL),
    (views.lookback_filter, views.LOOKBACK_FILTER_SQL),
    (views.ingestion_cutoff, views.INGESTION_CUTOFF_SQL),
    (views.latest_order_state, views.LATEST_ORDER_STATE_SQL),
    (views.order_state_as_of, views.ORDER_STATE_AS_OF_SQL),
    (views.daily_status_summary, views.DAILY_STATUS_SUMMARY_SQL),
    (views.daily_summary_as_of, views.DAILY_SUMMARY_AS_OF_SQL),
    (views.outside_window_rows, views.OUTSIDE_WINDOW_ROWS_SQL),
    (views.restate_window, views.RESTATE_WINDOW_SQL),
    (views.restate_empty_window, views.RESTATE_EMPTY_WINDOW_SQL),
    (views.events_order_summary, views.EVENTS_ORDER_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_view_matches_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_view_matches_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), duck(odd_tables), sql)
