"""Session settings the jobs rely on, and where they put intermediate data.

The library never creates or stops a session.  Jobs need two things from it:

* UTC as the session time zone, because stored times carry no offset and are
  UTC by definition;
* a shared folder for intermediate tables and job outputs, taken from
  ``spark.checkpoint.dir`` -- the folder every executor of the cluster can
  reach.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dayledger.sinks.files import FileSystem

UTC = "UTC"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[str | None] = ContextVar("intermediate_tables", default=None)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (stored times are UTC wall-clock text)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local-mode session (tests, a laptop), a
    fresh folder is made and registered as the checkpoint folder; on a cluster
    the setting is required, because intermediate data must live where every
    executor can read it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="dayledger-")
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster "
            "(it holds checkpoints and intermediate tables)"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{_scope.get() or shared_dir(spark) + '/dayledger'}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def intermediate_tables(spark: SparkSession, label: str) -> Iterator[None]:
    """Remove the folders that ``new_work_dir`` and ``write_once`` give out inside the block when it ends."""
    folder = new_work_dir(spark, label)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, folder).remove_own(folder)


def write_once(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Later steps then read the written rows instead of recomputing the plan
    (and a lost executor does not send them back to the sources).  The shuffle
    files of the write are dropped with it.
    """
    return _written(spark, df, new_work_dir(spark, label))


def settled(spark: SparkSession, label: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build``, written once; the tables written on the way to it are removed."""
    path = new_work_dir(spark, label)
    with intermediate_tables(spark, f"{label}-parts"):
        return _written(spark, build(), path)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
