"""The daily-run rules on small hand-made logs, edge cases included.

A six-event sample log with a retry, a status update and an arrival two days
late fixes the expected outputs of a daily run; single-purpose rows, made up
for the tests, cover each edge case.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayledger.model import STORED_EVENT_SCHEMA, ProcessingWindow, parse_process_date
from dayledger.operators import deliveries as delivery_ops
from dayledger.operators.filters import in_window, known_as_of
from dayledger.operators.latest import latest_per_key
from dayledger.operators.summary import daily_summary, summary_as_of
from dayledger.operators.typing import typed_log

# The six-event sample log for process date 2026-03-16.
SAMPLE = [
    (202603161, 1001, 501, "paid", 120.0, "2026-03-15", "2026-03-15 08:00:00", "batch_001"),
    (202603162, 1002, 502, "paid", 80.0, "2026-03-15", "2026-03-15 08:01:00", "batch_001"),
    (202603163, 1001, 501, "paid", 120.0, "2026-03-15", "2026-03-15 08:05:00", "batch_001_retry"),
    (202603164, 1003, 503, "pending", 200.0, "2026-03-15", "2026-03-15 08:10:00", "batch_001"),
    (202603165, 1004, 504, "paid", 150.0, "2026-03-14", "2026-03-16 09:00:00", "batch_late"),
    (202603166, 1003, 503, "paid", 200.0, "2026-03-15", "2026-03-16 09:05:00", "batch_update"),
]


def shifted(days: int):
    """The sample log moved by ``days``, with ids that rise with them."""
    out = []
    for i, (_, order, cust, status, amount, bd, at, src) in enumerate(SAMPLE, start=1):
        d = dt.date.fromisoformat(bd) + dt.timedelta(days=days)
        t = dt.datetime.fromisoformat(at) + dt.timedelta(days=days)
        out.append((100 * days + i, order, cust, status, amount, d.isoformat(), str(t), src))
    return out


def log(spark, rows):
    return typed_log(spark.createDataFrame(rows, STORED_EVENT_SCHEMA))


def summary_rows(df):
    return sorted(
        (r.business_date.isoformat(), r.status, r.orders_count, r.customers_count, r.total_amount,
         str(r.max_ingested_at), r.processed_for_date.isoformat())
        for r in df.collect()
    )


def run(spark, rows, p, lookback):
    return summary_as_of(log(spark, rows), ProcessingWindow.of(p, lookback))


def test_window_is_closed_and_spans_lookback_plus_one_days():
    w = ProcessingWindow.of("2026-03-16", 2)
    assert (w.start, w.end) == (dt.date(2026, 3, 14), dt.date(2026, 3, 16))
    assert w.days() == [dt.date(2026, 3, 14), dt.date(2026, 3, 15), dt.date(2026, 3, 16)]
    assert ProcessingWindow.of("2026-03-16", 0).days() == [dt.date(2026, 3, 16)]


@pytest.mark.parametrize("p,lookback", [("2026-03-16", -1), ("16/03/2026", 2), ("2026-02-30", 2), ("2026-03-16", True)])
def test_bad_parameters_raise(p, lookback):
    with pytest.raises(ValueError):
        ProcessingWindow.of(p, lookback)


def test_sample_day_summary(spark):
    got = summary_rows(run(spark, SAMPLE, "2026-03-16", 2))
    assert got == [
        ("2026-03-14", "paid", 1, 1, 150.0, "2026-03-16 09:00:00", "2026-03-16"),
        ("2026-03-15", "paid", 3, 3, 400.0, "2026-03-16 09:05:00", "2026-03-16"),
    ]


def test_latest_event_wins(spark):
    rows = [
        (21, 7, 70, "shipped", 12.5, "2025-06-01", "2025-06-03 00:00:01", "late"),
        (22, 7, 70, "paid", 12.5, "2025-06-01", "2025-06-01 23:59:59", "early"),
    ]
    got = latest_per_key(log(spark, rows)).collect()
    assert [(r.event_id, r.status) for r in got] == [(21, "shipped")]


def test_summary_counts_distinct_orders_and_customers(spark):
    rows = [
        (31, 8, 70, "refunded", 0.1, "2025-06-01", "2025-06-01 10:00:00", "a"),
        (32, 9, 70, "refunded", 0.2, "2025-06-01", "2025-06-01 11:00:00", "a"),
        (33, 10, 71, "refunded", 5.0, "2025-06-01", "2025-06-01 12:00:00", "b"),
    ]
    (r,) = daily_summary(log(spark, rows), dt.date(2025, 6, 2)).collect()
    assert (r.orders_count, r.customers_count, r.total_amount) == (3, 2, 5.3)


def test_other_parameters(spark):
    assert summary_rows(run(spark, SAMPLE, "2026-03-15", 2)) == [
        ("2026-03-15", "paid", 2, 2, 200.0, "2026-03-15 08:05:00", "2026-03-15"),
        ("2026-03-15", "pending", 1, 1, 200.0, "2026-03-15 08:10:00", "2026-03-15"),
    ]
    assert summary_rows(run(spark, SAMPLE, "2026-03-16", 1)) == [
        ("2026-03-15", "paid", 3, 3, 400.0, "2026-03-16 09:05:00", "2026-03-16"),
    ]
    assert run(spark, SAMPLE, "2026-03-16", 0).count() == 0


def row(event_id, order_id, day, at, status="paid", amount=1.0, customer=1, src="s"):
    return (event_id, order_id, customer, status, amount, day, at, src)


def test_window_edges_and_cutoff_edges(spark):
    rows = [
        row(1, 1, "2026-03-13", "2026-03-13 00:00:00"),
        row(2, 2, "2026-03-14", "2026-03-14 00:00:00"),
        row(3, 3, "2026-03-16", "2026-03-16 23:59:59.999999"),
        row(4, 4, "2026-03-17", "2026-03-16 01:00:00"),
        row(5, 5, "2026-03-16", "2026-03-17 00:00:00"),
    ]
    w = ProcessingWindow.of("2026-03-16", 2)
    kept = known_as_of(in_window(log(spark, rows), w), w.cutoff)
    assert sorted(r.event_id for r in kept.collect()) == [2, 3]


def test_order_on_two_days_counts_on_both(spark):
    rows = [row(1, 7, "2026-03-15", "2026-03-15 01:00:00"), row(2, 7, "2026-03-16", "2026-03-16 01:00:00")]
    got = run(spark, rows, "2026-03-16", 2).collect()
    assert sorted((r.business_date.day, r.orders_count) for r in got) == [(15, 1), (16, 1)]


def test_tie_breaks(spark):
    same_time = [row(7, 1, "2026-03-15", "2026-03-15 08:00:00", "a"), row(9, 1, "2026-03-15", "2026-03-15 08:00:00", "b")]
    assert [r.event_id for r in latest_per_key(log(spark, same_time)).collect()] == [9]
    earlier_high = [row(7, 1, "2026-03-15", "2026-03-15 09:00:00"), row(9, 1, "2026-03-15", "2026-03-15 08:00:00")]
    assert [r.event_id for r in latest_per_key(log(spark, earlier_high)).collect()] == [7]
    null_high = [row(7, 1, "2026-03-15", "2026-03-15 09:00:00"), row(9, 1, "2026-03-15", "NULL")]
    assert [r.event_id for r in latest_per_key(log(spark, null_high)).collect()] == [7]


def test_existing_rank_like_column_is_preserved(spark):
    df = log(spark, [row(1, 1, "2026-03-15", "2026-03-15 08:00:00")]).withColumn("_rank", F.lit("mine"))
    got = latest_per_key(df).collect()
    assert got[0]["_rank"] == "mine"


def test_max_ingestion_over_mixed_separators(spark):
    rows = [row(1, 1, "2026-03-15", "2026-03-15T08:00:00"), row(2, 2, "2026-03-15", "2026-03-15 09:00:00")]
    (r,) = run(spark, rows, "2026-03-16", 2).collect()
    assert r.max_ingested_at == dt.datetime(2026, 3, 15, 9)


def test_exact_money(spark):
    rows = [row(1, 1, "2026-03-15", "2026-03-15 08:00:00", amount=0.004), row(2, 2, "2026-03-15", "2026-03-15 08:00:00", amount=0.004)]
    assert run(spark, rows, "2026-03-16", 2).first().total_amount == 0.01
    rows = [row(1, 1, "2026-03-15", "2026-03-15 08:00:00", amount=1.005)]
    assert run(spark, rows, "2026-03-16", 2).first().total_amount == 1.01


def test_bad_day_is_dropped_and_large_ids_survive(spark):
    rows = [row(1, 1, "nope", "2026-03-15 08:00:00"), row(3_000_000_000, 3_000_000_001, "2026-03-15", "2026-03-15 08:00:00")]
    got = run(spark, rows, "2026-03-16", 2).collect()
    assert [(r.orders_count) for r in got] == [1]
    assert latest_per_key(log(spark, rows)).where("business_date IS NOT NULL").first().event_id == 3_000_000_000


def test_result_does_not_depend_on_order_or_partitioning(spark):
    base = log(spark, SAMPLE + shifted(-1) + shifted(1))
    w = ProcessingWindow.of("2026-03-16", 3)
    want = summary_rows(summary_as_of(base, w))
    assert summary_rows(summary_as_of(base.repartition(7), w)) == want
    assert summary_rows(summary_as_of(base.orderBy(F.rand(3)), w)) == want


def test_stored_row_wins_over_resend(spark):
    stored = spark.createDataFrame([row(1, 1, "2026-03-15", "2026-03-15 08:00:00", amount=5.0)], STORED_EVENT_SCHEMA)
    resent = spark.createDataFrame(
        [("b1", dt.datetime(2026, 3, 20), *row(1, 1, "2026-03-15", "2026-03-15 08:00:00", amount=9.0))],
        "batch_id string, delivered_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_EVENT_SCHEMA),
    )
    out = delivery_ops.append_if_absent(stored, resent).collect()
    assert [(r.event_id, r.amount) for r in out] == [(1, 5.0)]


def test_process_date_parsing():
    assert parse_process_date("2026-03-16") == dt.date(2026, 3, 16)
    with pytest.raises(ValueError):
        parse_process_date("2026-3-16")


def test_transitions_of_a_hot_order(spark):
    """One order holds most events (made up); all of its pairs are counted."""
    from collections import Counter

    from dayledger.operators.profiles import status_transitions

    statuses = ["pending", "paid", "shipped", "paid", "paid", "refunded"]
    rows = [
        row(i, 42, "2026-03-15", f"2026-03-15 {i // 3600 % 24:02d}:{i // 60 % 60:02d}:{i % 60:02d}", statuses[i % 6])
        for i in range(6000)
    ]
    rows += [row(10_000 + i, 1000 + i % 50, "2026-03-16", "2026-03-16 01:00:00", statuses[i % 4]) for i in range(400)]
    df = log(spark, rows)
    got = {(r.from_status, r.to_status): r.transitions for r in status_transitions(df).collect()}
    ordered = sorted(
        ((r[1], r[5], r[6], r[0], r[3]) for r in rows),
        key=lambda t: (t[0], t[1], t[2], t[3]),
    )
    want = Counter()
    for a, b in zip(ordered, ordered[1:]):
        if (a[0], a[1]) == (b[0], b[1]):
            want[(a[4], b[4])] += 1
    assert got == dict(want)
    assert df.repartitionByRange(8, "order_id", "business_date", "ingested_at", "event_id").rdd.getNumPartitions() > 1


def test_event_later_than_the_lookback_is_missed_by_daily_runs_but_not_by_a_longer_one(spark):
    rows = [row(1, 1, "2026-03-10", "2026-03-10 08:00:00"), row(2, 2, "2026-03-10", "2026-03-13 08:00:00")]
    daily = [run(spark, rows, f"2026-03-{d:02d}", 2) for d in range(10, 14)]
    seen_by_daily = max(r.orders_count for df in daily for r in df.where("business_date = '2026-03-10'").collect())
    assert seen_by_daily == 1
    longer = run(spark, rows, "2026-03-13", 3).where("business_date = '2026-03-10'").first()
    assert longer.orders_count == 2


def test_latest_event_of_a_hot_key_across_many_tasks(spark):
    """One order and day holds a third of the rows (made up), spread over tasks."""
    hot = [row(i, 7, "2026-03-15", f"2026-03-15 {i % 24:02d}:00:00", "paid" if i % 2 else "pending") for i in range(3000)]
    rest = [row(10_000 + i, 100 + i, "2026-03-15", "2026-03-15 01:00:00") for i in range(6000)]
    df = log(spark, hot + rest).repartition(12)
    got = {r.order_id: r.event_id for r in latest_per_key(df).collect()}
    want_hot = max(hot, key=lambda r: (r[6], r[0]))[0]
    assert got[7] == want_hot and len(got) == 6001
