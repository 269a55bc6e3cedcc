"""An order log derived from a generic clickstream ``events`` table.

``events(event_id, ts, user_id, event_type, value, props)`` has no orders, so
one projection maps it onto the event schema: ids are scrambled so they are
not in time order, several orders share a customer, about 30% of events land
one to three days late, and ingestion is stamped on whole hours (ties).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def order_log_from_events(events: DataFrame) -> DataFrame:
    """Typed order events from ``events`` in one projection (UTC session).

    Rows with a null ``ts`` have neither a business date nor an ingestion time
    and are dropped by the window and cutoff filters downstream.
    """
    eid = F.col("event_id")
    lateness = F.greatest(eid % 10 - 6, F.lit(0)).cast(T.IntegerType())
    return events.select(
        ((eid * 7919) % 1000003).alias("event_id"),
        (F.col("user_id") * 3 + eid % 3).alias("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("event_type").alias("status"),
        F.col("value").alias("amount"),
        F.date_sub(F.to_date(F.col("ts")), lateness).alias("business_date"),
        F.date_trunc("hour", F.col("ts").cast(T.TimestampType())).alias("ingested_at"),
        F.concat(F.lit("batch_"), (eid % 4).cast(T.StringType())).alias("source_file"),
    )
