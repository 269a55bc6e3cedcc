"""Delivery checks agree with their DuckDB statements on the sample tables."""

from __future__ import annotations

import pytest

from dayledger.plans import deliveries
from tests.compare import assert_same_rows, duck

CASES = [
    (deliveries.new_events, deliveries.NEW_EVENTS_SQL),
    (deliveries.appended_log, deliveries.APPEND_IF_ABSENT_SQL),
    (deliveries.constraint_violations, deliveries.CONSTRAINT_VIOLATIONS_SQL),
    (deliveries.delivery_batch_audit, deliveries.DELIVERY_BATCH_AUDIT_SQL),
    (deliveries.conflicting_resends, deliveries.CONFLICTING_RESENDS_SQL),
    (deliveries.merge_latest_state, deliveries.MERGE_LATEST_STATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_delivery_query_matches_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_delivery_query_matches_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), duck(odd_tables), sql)
