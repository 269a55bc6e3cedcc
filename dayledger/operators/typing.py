"""Typing of the stored event log.

The log keeps every value as written.  ``typed_log`` parses the two time
columns strictly (see ``dayledger.functions.temporal``) and keeps every row
and every other value byte for byte: no trimming, no case folding, empty
strings stay empty.  ``stored_prefilter`` adds text predicates implied by a
window or a cutoff, which Spark can push into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.functions.temporal import as_day, as_instant


def typed_log(events: DataFrame, day: str = "business_date", arrival: str = "ingested_at") -> DataFrame:
    """Parse the business day and ingestion time; keep all rows and columns.

    Columns already typed (a date, a timestamp) pass through unchanged, so the
    operators accept both the stored log and typed test frames.
    """
    types = {f.name: f.dataType for f in events.schema.fields}
    cols = []
    for name in events.columns:
        if name == day:
            cols.append(as_day(F.col(name), types[name]).alias(name))
        elif name == arrival:
            cols.append(as_instant(F.col(name), types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return events.select(*cols)


def stored_prefilter(
    events: DataFrame,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    arrived_before: dt.date | None = None,
    day: str = "business_date",
    arrival: str = "ingested_at",
) -> DataFrame:
    """Text predicates implied by a typed window or cutoff, for scan pushdown.

    A canonical day text sorts like the day itself, and a canonical instant
    text starts with its day.  So a row whose *typed* day lies in
    ``[first_day, last_day]`` has text between the two ISO strings, and a row
    typed before midnight of ``arrived_before`` has text below that day's ISO
    string.  The predicates therefore only drop rows the typed filters drop
    too, and they reach the Parquet reader as pushed filters (row-group
    skipping on a log stored in ingestion order).  The exact typed filters
    must still be applied afterwards.
    """
    types = {f.name: f.dataType for f in events.schema.fields}
    out = events
    if isinstance(types.get(day), T.StringType):
        if first_day is not None:
            out = out.where(F.col(day) >= F.lit(first_day.isoformat()))
        if last_day is not None:
            # every canonical text of last_day is exactly its ISO string
            out = out.where(F.col(day) <= F.lit(last_day.isoformat()))
    if isinstance(types.get(arrival), T.StringType) and arrived_before is not None:
        out = out.where(F.col(arrival) < F.lit(arrived_before.isoformat()))
    return out
