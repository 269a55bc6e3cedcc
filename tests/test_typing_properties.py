"""Strict typing of date and time text, against a plain-Python statement of the rule.

The strings are generated: canonical forms, near misses and random text.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayledger.functions.temporal import parse_day, parse_instant

DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INSTANT = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?")


def python_day(s):
    if s is None or not DAY.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def python_instant(s):
    m = INSTANT.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        base = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}:{m.group(3)}:{m.group(4)}")
    except ValueError:
        return None
    frac = m.group(5)
    return base + dt.timedelta(microseconds=int((frac[1:] + "000000")[:6])) if frac else base


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
days = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
)
times = st.builds(
    lambda h, mi, s, frac: f"{h:02d}:{mi:02d}:{s:02d}" + (f".{frac}" if frac else ""),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.one_of(st.none(), st.text(alphabet="0123456789", min_size=1, max_size=7)),
)
instants = st.builds(lambda d, sep, t: f"{d}{sep}{t}", days, st.sampled_from([" ", "T", "  ", "t", "_"]), times)
noise = st.text(alphabet="0123456789-: T./\n", max_size=30)
texts = st.lists(st.one_of(days, instants, noise, st.none()), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_typing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_day(F.col("s")).alias("d"), parse_instant(F.col("s")).alias("t")).collect()
    assert [r.d for r in got] == [python_day(v) for v in values]
    assert [r.t for r in got] == [python_instant(v) for v in values]
