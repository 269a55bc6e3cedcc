"""Run resolution, replay and backfill agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from dayledger.plans import runs
from tests.compare import assert_same_rows, duck

CASES = [
    (runs.resolve_run_parameters, runs.RESOLVE_RUN_PARAMETERS_SQL),
    (runs.replay_run_requests, runs.REPLAY_RUN_REQUESTS_SQL),
    (runs.backfill_range, runs.BACKFILL_RANGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_run_query_matches_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_run_query_matches_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), duck(odd_tables), sql)
