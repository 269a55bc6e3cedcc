"""Every version of the published summary, kept for good.

Each run adds the rows it wrote and the days it restated, under its number; nothing stored before is touched.
When a version ended follows from the next run that restated its day, so it is worked out on reading.  Storing
a run again replaces just that run's own rows, so a stopped run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayledger.model import SUMMARY_COLUMNS

RUN = "from_run"


def store_versions(rows: DataFrame, covered: DataFrame, path: str) -> None:
    """Add runs: their summary rows and the days they restated (``from_run``, ``business_date``).

    Days are stored first: rows without their day would have no end.
    """
    for part, name in ((covered.select("business_date", RUN), "days"), (rows, "rows")):
        writer = part.repartition(RUN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(RUN).parquet(f"{path}/{name}")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions with ``from_run`` and ``to_run``, the run that replaced them (null while current)."""
    next_run = F.lead(RUN).over(Window.partitionBy("business_date").orderBy(RUN))
    days = spark.read.parquet(f"{path}/days").withColumn("to_run", next_run)
    rows = spark.read.parquet(f"{path}/rows").join(days, ["business_date", RUN])
    measures = [c for c in SUMMARY_COLUMNS if c not in ("business_date", "status")]
    return rows.select("business_date", "status", RUN, "to_run", "run_id", "attempt", *measures)


def summary_after(versions: DataFrame, run: int) -> DataFrame:
    """The published summary as it stood after ``run`` (0: before the first)."""
    return versions.where((F.col(RUN) <= run) & (F.col("to_run").isNull() | (F.col("to_run") > run))).select(*SUMMARY_COLUMNS)
