"""Measures changed event by event equal those measured from all events.  All events are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dayledger.model import  TYPED_EVENT_SCHEMA
from dayledger.operators.deltas import MEASURES, day_measures, updated_measures
from dayledger.session import new_work_dir, write_once
from dayledger.sinks.parquet_store import read_partitioned, write_partitioned

DAY = dt.date(2026, 1, 10)


def made_up_events(n: int, seed: int) -> list[tuple]:
    """Few orders, customers and statuses, so that orders move and statuses empty often."""
    pick = random.Random(seed)
    at = dt.datetime(2026, 1, 10)
    return [
        (i, pick.randint(1, 12), pick.randint(1, 4), pick.choice(["paid", "PAID", "", "sent"]), pick.choice([0.0, 1.005, 2.5]),
         DAY + dt.timedelta(days=pick.randint(0, 1)), at + dt.timedelta(hours=pick.randint(0, 30)), "f")
        for i in range(n)
    ]


def in_order(measures):
    return sorted(tuple(row) for row in measures.select(*MEASURES).collect())


@pytest.mark.parametrize("seed", range(3))
def test_changed_measures_equal_measured_ones(spark, seed):
    events = made_up_events(60, seed)
    stored = day_measures(spark.createDataFrame(events[:25], TYPED_EVENT_SCHEMA))
    for low, high in ((25, 27), (27, 60)):
        known = spark.createDataFrame(events[:high], TYPED_EVENT_SCHEMA)
        fresh = spark.createDataFrame(events[low:high], TYPED_EVENT_SCHEMA)
        days = {event[5] for event in events[low:high]}
        changed = updated_measures(stored, known, fresh, lambda df: write_once(spark, df, "test-changes"))
        assert in_order(changed) == in_order(day_measures(known.where(known.business_date.isin(days))))
        stored = day_measures(known)


def stored_form(events):
    return [(*event[:5], event[5].isoformat(), str(event[6]), event[7]) for event in events]


class Stopped(Exception):
    pass
