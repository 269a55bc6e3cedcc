"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import datetime as dt
import math

from dayledger.plans import estimates, reports
from dayledger.plans.views import latest_order_state, typed_events
from tests.compare import duck


def within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.02 * exact


def test_approx_daily_summary_bounds(spark, tables):
    got = {(r.business_date, r.status): r for r in estimates.approx_daily_summary(spark, tables).collect()}
    con = duck(tables)
    exact = con.execute(
        reports.MONTHLY_SUMMARY_SQL.replace("CAST(date_trunc('month', business_date) AS DATE) AS month", "business_date AS month")
    ).fetchall()
    assert len(got) == len(exact)
    for month, status, _, orders, customers, total in exact:
        row = got[(month, status)]
        assert within(row.orders_count, orders) and within(row.customers_count, customers)
        assert row.total_amount == total


def test_approx_customer_reach_bounds(spark, tables):
    got = {r.month: r for r in estimates.approx_customer_reach(spark, tables).collect()}
    typed = typed_events(spark, tables).where("business_date IS NOT NULL")
    rows = typed.selectExpr("trunc(business_date, 'MM') AS m", "customer_id").collect()
    by_month = {}
    for m, c in rows:
        by_month.setdefault(m, []).append(c)
    by_month[None] = [c for _, c in rows]
    assert set(got) == set(by_month)
    for m, cs in by_month.items():
        assert within(got[m].customers, len({c for c in cs if c is not None}))
        assert got[m].events == len(cs)


def test_approx_lateness_quantiles_rank_bounds(spark, tables):
    got = {r.business_date: r for r in estimates.approx_lateness_quantiles(spark, tables).collect()}
    typed = typed_events(spark, tables).where("business_date IS NOT NULL AND ingested_at IS NOT NULL")
    rows = typed.select("business_date", "ingested_at").collect()
    by_day = {}
    for day, at in rows:
        micros = (at - dt.datetime.combine(day, dt.time())) // dt.timedelta(microseconds=1)
        by_day.setdefault(day, []).append(float(micros) / 3_600_000_000.0)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day].events == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a delay of {day}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_forecast_on_held_out_arrivals(spark, tables):
    """Forecast as of an earlier day, then compare with what actually arrived later."""
    as_of = dt.date(2026, 1, 10)
    fc = estimates.day_completeness_forecast(spark, tables, as_of_day=as_of, horizon_days=20).collect()
    typed = typed_events(spark, tables).where("business_date IS NOT NULL AND ingested_at IS NOT NULL")
    finals = dict(typed.groupBy("business_date").count().collect())
    assert fc
    errors_model, errors_naive = 0.0, 0.0
    for r in fc:
        actual = finals.get(r.business_date, 0)
        assert r.forecast_events >= r.observed_events
        errors_model += abs(r.forecast_events - actual)
        errors_naive += abs(r.observed_events - actual)
    assert errors_model < errors_naive
    assert latest_order_state(spark, tables).count() > 0
