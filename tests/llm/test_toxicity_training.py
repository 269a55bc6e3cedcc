"""The weights learnt from encoded documents made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dayledger.llm import toxicity


def test_blame_settles_on_what_only_marked_documents_have():
    documents = pa.array([[[0], [1]], [[0]], [[0, 1]], [[0], []]] * 5, pa.list_(pa.list_(pa.int32())))
    model = toxicity.fit(documents, np.array([1, 0, 1, 0] * 5), ["calm", "rude"])
    assert model.weights["rude"] > 1 > abs(model.weights["calm"])


def test_nothing_is_learnt_without_documents():
    empty = pa.array([], pa.list_(pa.list_(pa.int32())))
    assert toxicity.fit(empty, np.array([], np.int32), []).weights == {}
