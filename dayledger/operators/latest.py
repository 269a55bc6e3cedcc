"""Latest-event resolution: one row per key, the newest event winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.model import ORDER_DAY_KEY


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name not present in ``df`` (so helpers never overwrite input)."""
    name, i = base, 0
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    return name


def newest_first(order: Sequence[str | Column]) -> list[Column]:
    """Descending sort keys with nulls ranked below every value."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]


def top_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; the schema is unchanged.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most one row per key: a key holding a
    large share of the rows does not flood one reducer.
    """
    rank = fresh_name(rows, "_rank")
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str] = ORDER_DAY_KEY,
    newest: Sequence[str] = ("ingested_at", "event_id"),
) -> DataFrame:
    """The whole newest row per key: greatest ingestion time, then greatest id.

    Null ingestion times rank below every value.  Rows with a null key value
    form their own key like any other value.
    """
    return top_per_key(rows, keys, newest_first(newest))
