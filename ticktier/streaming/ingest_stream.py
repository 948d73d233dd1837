"""Loading of landed readings files as they arrive.

:func:`stream_ingest` leaves the books to Structured Streaming: its file sink and
checkpoint hold every row once, whatever is stopped or lost.  Jobs that also keep
tiers or charts current load each micro-batch with :func:`load_batch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticktier.plans.storage import partition_text
from ticktier.plans.tiers import TierStore
from ticktier.sources.ingest import DEFAULT_WINDOW, PartitionWindow, ingest_readings


def batch_tag(batch: DataFrame, batch_id: int) -> str:
    """A name for one micro-batch of one stream; the stream's id is kept with its checkpoint."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"batch-{stream.replace('-', '')}.{batch_id}"


def load_batch(store: TierStore, batch: DataFrame, tag: str, window: PartitionWindow = DEFAULT_WINDOW) -> DataFrame:
    """Validate a micro-batch, quarantine rejects and add the accepted rows, once for each ``tag``; returns these as stored."""
    # A batch of few files is read by few tasks, while rounding its samples is work for all.  One that many tasks
    # read is written where it is read.
    tasks = batch.sparkSession.sparkContext.defaultParallelism
    shared = 2 * batch.rdd.getNumPartitions() > tasks
    loaded = ingest_readings(batch if shared else batch.repartition(tasks), window)
    rejected = loaded.quarantine.withColumn("arrived", partition_text("day", F.col("ingest_time")))
    store.quarantine.write(rejected, tag, adds=True)
    store.append_raw(loaded.stored, tag, rebalance=not shared)
    return store.readings.written(tag)


def stream_ingest(stream: DataFrame, root: str, window: PartitionWindow = DEFAULT_WINDOW) -> list[StreamingQuery]:
    """Load what has landed into ``root/readings``, by day, and rejected rows into ``root/quarantine``.

    Progress is kept in ``root/checkpoints``: started again, the streams go on with new files.
    """
    loaded = ingest_readings(stream, window)
    sinks = {"readings": (loaded.stored, "sensed_time"), "quarantine": (loaded.quarantine, "ingest_time")}
    return [
        rows.withColumn("day", partition_text("day", F.col(time))).writeStream.format("parquet").partitionBy("day")
        .option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start(f"{root}/{name}")
        for name, (rows, time) in sinks.items()
    ]
