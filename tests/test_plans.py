"""Physical plans: filters reach the scan, columns are pruned, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

from dayledger.plans import reports, runs, views


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_lines(text: str) -> list[str]:
    return [line for line in text.splitlines() if line.startswith("PushedFilters") or line.startswith("ReadSchema")]


def test_window_and_cutoff_reach_the_parquet_scan(spark, tables):
    text = plan_text(views.daily_summary_as_of(spark, tables))
    pushed = " ".join(line for line in scan_lines(text) if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(business_date,2026-01-18)" in pushed
    assert "LessThanOrEqual(business_date,2026-01-20)" in pushed
    assert "LessThan(ingested_at,2026-01-21)" in pushed
    assert "source_file" not in " ".join(line for line in scan_lines(text) if line.startswith("ReadSchema"))


def test_latest_event_uses_a_partial_group_limit_before_the_shuffle(spark, tables):
    text = plan_text(views.latest_order_state(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_summary_after_dedup_counts_orders_without_expand(spark, tables):
    text = plan_text(views.daily_summary_as_of(spark, tables))
    assert "Expand" not in text


def test_reports_read_only_their_columns(spark, tables):
    text = plan_text(reports.late_arrival_profile(spark, tables))
    schema = " ".join(line for line in scan_lines(text) if line.startswith("ReadSchema"))
    assert "source_file" not in schema and "amount" not in schema and "status" not in schema


def test_no_row_at_a_time_python_in_the_main_queries(spark, tables):
    for df in (
        views.daily_summary_as_of(spark, tables),
        views.latest_order_state(spark, tables),
        reports.customer_daily_activity(spark, tables),
        runs.backfill_range(spark, tables),
        runs.replay_run_requests(spark, tables),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_replay_scans_only_the_planned_days(spark, tables):
    text = plan_text(runs.replay_run_requests(spark, tables))
    assert any("GreaterThanOrEqual(business_date" in line for line in scan_lines(text))
