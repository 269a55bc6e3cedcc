"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix.  A pass over them sums its Gram matrix, whose Cholesky
factor R makes the rows nearly orthonormal through a triangular solve; a small shift of the diagonal keeps
the factor stable where dimensions depend on each other.  Passes are repeated, each on the rows as the
factors so far leave them, until the Gram matrix is that of orthonormal rows.  The product of all factors
then has the singular values of the whole matrix, and its SVD gives the components.  Only matrices of
dimension by dimension travel to the driver.

Vectors are used in whole numbers, so many to a unit, and centred before they are multiplied.  Vectors that
are null, or hold null or non-finite entries, are left out; so are those of another length than most (of the
longer one in a tie).  A component without variance has no whitened values and is left out, as are all
components of a single vector or of equal ones.  Repeated rows count each time.  An empty table gives no rows.
Other columns than the id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whole numbers to a unit of a vector's entry, and what is added to them.
SCALE = 64
OFFSET = 1_000_000
#: Entries beyond this are cut to it, so that whole numbers can still be summed.
LARGEST = float(1 << 48)
COMPONENTS = 32
MAX_PASSES = 12
CONVERGED = 1e-11
#: The least share of the largest variance that is not taken for rounding.
LEAST_VARIANCE = 1e-26
Step = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1) + OFFSET


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` vectors as ``whole + rest / n``, exactly."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(vectors: DataFrame) -> Centre:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    total = whole_numbers(batch["vector"]).sum(axis=0)
                    columns = np.arange(len(total)), total, np.full(len(total), len(batch))
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["dimension", "total", "n"])

        found = vectors.mapInArrow(sums, "dimension long, total long, n long").groupBy("dimension")
        rows = found.agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect()
        n = rows[0]["n"] if rows else 0
        parts = [divmod(int(row["total"]), n) for row in rows]
        return Centre(n, np.array([whole for whole, _ in parts], np.int64), np.array([rest for _, rest in parts], np.int64))

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.n

    def deviation(self, rows: np.ndarray) -> pa.Array:
        """The sum of squares of ``n * row - total``, exactly; null where it is too large for a long."""
        exact = self.n * (rows - self.whole) - self.rest
        rough = ((self.n * self.centred(rows)) ** 2).sum(axis=1)
        return pa.array((exact**2).sum(axis=1), pa.int64(), mask=rough > 0.999 * 2**63)


def gram(vectors: DataFrame, step: Step, size: int) -> np.ndarray:
    """The Gram matrix of the rows that ``step`` makes of the vectors, summed by the tasks."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = step(whole_numbers(batch["vector"])) if len(batch) else np.zeros((0, size))
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(partial_sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in cells.collect():  # one number for each two dimensions
        total[row["cell"]] = row["value"]
    return total.reshape(size, size)


@dataclass(frozen=True)
class Whitening:
    """Components as columns, by falling ``variance``; ``explained`` is each one's share of the whole variance."""

    centre: Centre
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.centre.centred(rows) @ self.components / np.sqrt(self.variance)


def orthogonalised(centre: Centre, factors: Sequence[np.ndarray]) -> Step:
    """Centred rows after a triangular solve with each factor in turn."""

    def step(rows: np.ndarray) -> np.ndarray:
        rows = centre.centred(rows).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    return step


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of a table of ``vector`` rows of one length."""
    centre = Centre.of(vectors)
    size = len(centre.whole)
    factors: list[np.ndarray] = []
    product = np.eye(size)
    for _ in range(MAX_PASSES):
        found = gram(vectors, orthogonalised(centre, factors), size)
        # orthonormal rows have a Gram matrix that is its own square, also if some dimensions hold nothing
        if not found.any() or (factors and np.abs(found @ found - found).max() < CONVERGED):
            break
        shift = 11 * size * (size + 1) * np.finfo(float).eps / 2 * np.trace(found)
        factors.append(np.linalg.cholesky(found + shift * np.eye(size)).T)
        product = factors[-1] @ product
    if not size or not found.any():
        return Whitening(centre, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    _, singular, directions = np.linalg.svd(found @ product)
    variance = singular**2 / centre.n
    kept = int((variance[:components] > LEAST_VARIANCE * variance[0]).sum())
    return Whitening(centre, directions[:kept].T, variance[:kept], variance[:kept] / variance.sum())


def usable(table: DataFrame, vector: str) -> DataFrame:
    """``table`` with the vectors that can be whitened, as ``vector``."""
    finite = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    found = table.withColumn("vector", F.col(vector)).where(finite)
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (length["length"] if length else 0))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The whitened values of every usable row of ``embeddings``, a row for each component.

    ``deviation`` is the squared distance from the mean in exact whole numbers, and ``identity_error`` how
    far the covariance of all whitened rows is from the identity.
    """
    vectors = usable(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"), "embedding").select("vec_id", "vector")
    model = fit(vectors.select("vector"))
    kept = len(model.variance)
    error = np.abs(gram(vectors.select("vector"), model, kept) / max(model.centre.n, 1) - np.eye(kept)).max(initial=0.0)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = whole_numbers(batch["vector"])
                values = pa.FixedSizeListArray.from_arrays(pa.array(model(rows).ravel()), kept).cast(pa.list_(pa.float64())) if kept else pa.nulls(len(batch), pa.list_(pa.float64()))
                yield pa.record_batch([batch["vec_id"], model.centre.deviation(rows), values], ["vec_id", "deviation", "values"])

    rows = vectors.mapInArrow(whiten, "vec_id long, deviation long, values array<double>")
    rows = rows.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
    explained = F.get(F.array(*map(F.lit, model.explained.tolist())).cast("array<double>"), F.col("place"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
