"""The latest event of every order and day, held in the state of a stream that follows the log.

The stream reads the log's own files: first those stored so far, then whatever appends add.  An append takes
each event id once, so re-sends never reach the stream.  Spark keeps one row per order and day in the stream's
checkpointed state, and every micro-batch writes the rows that it created or changed.

States are compared by ingestion time and event id alone.  Late events, replays and the cut of the batches
therefore do not change the outcome.  For very many orders, choose a state store that spills to disk with
``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.model import EVENT_COLUMNS, ORDER_DAY_KEY, TYPED_EVENT_SCHEMA
from dayledger.operators.latest import latest_per_key
from dayledger.operators.typing import typed_log
from dayledger.session import ensure_utc
from dayledger.sinks.event_log import LOG_SCHEMA
from dayledger.streaming.deliveries import DRAIN, run_stream


def changed_states(events: DataFrame) -> DataFrame:
    """The latest events that a micro-batch of typed events creates or changes (update mode).

    ``current_timestamp`` is the same for a whole micro-batch, also when it is repeated after a stop.

    Whole events are compared by sorting them.  They are dealt to the state's partitions first, so a task sorts its
    share of the keys and not all that it read, which can be millions of events of a large file.
    """
    seen = events.where(F.col("business_date").isNotNull()).withColumn("seen", F.current_timestamp())
    keys = {f"key_{c}": F.col(c) for c in ORDER_DAY_KEY}
    dealt = seen.withColumns(keys).repartition(*keys)
    state = F.max_by(F.struct(*EVENT_COLUMNS, "seen"), F.struct("ingested_at", "event_id")).alias("state")
    keyed = dealt.groupBy(*keys).agg(state, F.max("seen").alias("last_seen"))
    return keyed.where("state.seen = last_seen").select(*(f"state.{c}" for c in EVENT_COLUMNS))


def follow_latest_state(
    spark: SparkSession, log_path: str, out_path: str, checkpoint: str, trigger: dict | None = None, partitions: int | None = None
) -> None:
    """Write every new or changed state to a Parquet table, one ``batch`` folder per micro-batch."""
    ensure_utc(spark)

    def emit(states: DataFrame, batch_id: int) -> None:
        states.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    events = typed_log(spark.readStream.schema(LOG_SCHEMA).parquet(log_path).select(*EVENT_COLUMNS))
    writer = changed_states(events).writeStream.outputMode("update").foreachBatch(emit)
    run_stream(spark, writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)), partitions)


def read_emitted_states(spark: SparkSession, out_path: str) -> DataFrame:
    """The last state written for every order and day."""
    return latest_per_key(spark.read.schema(TYPED_EVENT_SCHEMA).parquet(out_path).select(*EVENT_COLUMNS))
