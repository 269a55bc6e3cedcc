"""Small steps that the document operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """What rows with the same id and text share; they are judged alike."""
    return F.xxhash64("doc_id", "text")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, room: int) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables of whole groups: about ``room`` bytes, or one larger group."""
    waiting, size = [], 0
    for batch in batches:
        while len(batch):
            step = batch[: max(1, len(batch) * room // max(batch.nbytes, 1))]
            batch = batch[len(step) :]
            if size >= room:
                new = step[key].to_numpy() != waiting[-1][key][-1].as_py()
                if new.any():
                    cut = int(np.argmax(new))
                    yield pa.Table.from_batches([*waiting, step[:cut]])
                    waiting, size, step = [], 0, step[cut:]
            waiting.append(step)
            size += step.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)
