"""Connected components of links between numbered rows, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.session import write_once


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots; a root is the least node of its component.

    ``links`` has two long columns.  In turn, every node hands its larger neighbours, then its smaller
    ones, to the least node it knows, until each component is a star.  Nodes only ever send minima,
    so a node with very many links is no task of its own.
    """
    spark = links.sparkSession
    a, b = (F.col(name) for name in links.columns)
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    stars, before = write_once(spark, stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select("root", "low").where("root > low").union(least).distinct()
        stars = write_once(spark, small.toDF("node", "root"), "links")
