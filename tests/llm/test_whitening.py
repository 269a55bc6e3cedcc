"""Whitening against a plain eigendecomposition, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayledger.llm import whitening


def written(spark, tmp_path, rows, kind="float"):
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").withColumns({"vector": F.lit("x"), "n": F.lit(0)})
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(tmp_path)).collect()


def made_up_vectors(size: int = 40) -> list[tuple]:
    """Correlated vectors with a constant dimension and a repeated one, and rows that cannot be used."""
    pick = np.random.default_rng(4)
    rows = pick.normal(size=(300, size)) @ pick.normal(size=(size, size)) * np.geomspace(1, 1e-2, size)
    rows[:, 3], rows[:, 5] = 0.25, rows[:, 4]
    good = [(i, row.astype(np.float32).tolist()) for i, row in enumerate(rows)]
    bad = [None, [], [1.0], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return good + good[:7] + [(1000 + i, vector) for i, vector in enumerate(bad)]


def test_components_and_values_equal_an_eigendecomposition(spark, tmp_path):
    rows = made_up_vectors()
    found = written(spark, tmp_path, rows)
    x = np.floor(64 * np.array([v for i, v in rows if i < 1000], np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert len(found) == n * 32 and {row["n"] for row in found} == {n}
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    deviation = dict(zip((i for i, _ in rows), ((n * x - total) ** 2).sum(axis=1).tolist(), strict=False))
    by_component = {(row["vec_id"], row["component"]): row for row in found}
    for component in range(1, 33):
        own = np.array([by_component[i, component]["whitened"] for i in range(300)])
        expected = centred[:300] @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(own * np.sign(own @ expected), expected, atol=1e-7)
        assert by_component[0, component]["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    assert all(row["deviation"] == deviation[row["vec_id"]] for row in found)
    assert found[0]["identity_error"] < 1e-9


def test_dimensions_without_variance_are_no_components(spark, tmp_path):
    rows = [(i, [float(i), -float(i), 1.0, float(i % 2)]) for i in range(50)]
    assert {row["component"] for row in written(spark, tmp_path, rows, "double")} == {1, 2}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3], ids=["empty", "null", "single", "equal"])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert written(spark, tmp_path, rows) == []


def test_huge_entries_have_no_exact_deviation(spark, tmp_path):
    rows = [(i, [float(i), 1e30 if i == 7 else float(i % 3)]) for i in range(50)]
    found = written(spark, tmp_path, rows)
    assert {row["vec_id"] for row in found if row["deviation"] is None} >= {7}
