"""Keep all four tiers current from a stream of landed readings files.

Each micro-batch is validated and added to the raw table, then to every tier
bucket that its rows touch, in event time and however late they arrive.  Progress
lives in the stream checkpoint, so a stopped stream resumes with the next
unprocessed files, and a batch that comes again is known by its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticktier.plans.tiers import TierStore, add_to_tiers
from ticktier.schema import READINGS
from ticktier.sources.ingest import DEFAULT_WINDOW, PartitionWindow
from ticktier.streaming.ingest_stream import batch_tag, load_batch


def readings_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed wide readings files (Parquet) as a stream, with the fixed readings schema."""
    reader = spark.readStream.schema(READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def stream_rollup(store: TierStore, stream: DataFrame, checkpoint: str,
                  window: PartitionWindow = DEFAULT_WINDOW, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the rollup stream; ``available_now`` processes what has landed and stops."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        new = load_batch(store, batch, tag, window)
        days = {row[0] for row in new.select("day").distinct().collect()}  # bounded by the calendar
        add_to_tiers(store, new, days, tag, store.spark.sparkContext.defaultParallelism)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
