"""Alerts for sensors that stop delivering, kept current from a stream of readings files.

Every micro-batch merges its arrivals into the stored spans of the days that it
touches.  The alerts are read from these spans at any time: a silence shows while it
lasts, closes when the sensor is back, and is corrected by files that come late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticktier.operators.silence import arrival_spans, merge_spans, silence_alerts
from ticktier.plans.storage import Dataset
from ticktier.streaming.ingest_stream import batch_tag

SPANS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("until", T.TimestampType()),
    ]
)


def span_table(spark: SparkSession, root: str) -> Dataset:
    return Dataset(spark, f"{root}/spans", SPANS, ("day",))


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts after all batches so far."""
    return silence_alerts(span_table(spark, root).read())


def stream_silences(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the stream over what has landed (available-now trigger); started again, it goes on with new files."""
    table = span_table(stream.sparkSession, root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = arrival_spans(batch)
        days = ",".join(sorted(row[0] for row in new.select("day").distinct().collect()))  # bounded by the calendar
        if days:
            held = table.read(f"day={{{days}}}")
            table.write(merge_spans(held.unionByName(new)), batch_tag(batch, batch_id))

    return stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
