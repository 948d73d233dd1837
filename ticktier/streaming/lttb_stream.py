"""Chart table of downsampled sensor-hours, kept current from a stream of readings files.

Every micro-batch appends its valid rows to the raw table and recomputes the
chart of each sensor-hour it touches from all stored samples of that hour, so
late samples redo their hour instead of appending to it.  The chart table is
partitioned by day; only days holding a touched hour are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticktier.operators.lttb import lttb
from ticktier.operators.reshape import sample_points
from ticktier.plans.storage import Dataset, partition_text
from ticktier.plans.tiers import TierStore
from ticktier.sources.ingest import DEFAULT_WINDOW, PartitionWindow
from ticktier.streaming.ingest_stream import batch_tag, load_batch

SERIES = ["sensor_id", "sensor_name", "hour"]
CHART = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)


def chart_table(store: TierStore) -> Dataset:
    return Dataset(store.spark, f"{store.root}/chart", CHART, ("day",))


def redo_hours(store: TierStore, new: DataFrame, tag: str, threshold: int = 100) -> None:
    """Compute the charts of the sensor-hours that ``new`` stored rows touch again, from all their rows."""
    touched = new.select("sensor_id", "sensor_name", F.date_trunc("hour", "sensed_time").alias("hour")).distinct()
    days = ",".join(sorted(row[0] for row in new.select("day").distinct().collect()))  # bounded by the calendar
    raw = store.readings.read(f"arrived=*/day={{{days}}}").withColumn("hour", F.date_trunc("hour", "sensed_time"))
    fresh = lttb(sample_points(raw.join(touched, SERIES, "left_semi").drop("hour")), SERIES, threshold)
    kept = chart_table(store).read(f"day={{{days}}}").join(touched, SERIES, "left_anti").drop("day")
    chart_table(store).write(kept.unionByName(fresh).withColumn("day", partition_text("day", F.col("hour"))), tag)


def stream_lttb_hourly(store: TierStore, stream: DataFrame, checkpoint: str, threshold: int = 100,
                       window: PartitionWindow = DEFAULT_WINDOW) -> StreamingQuery:
    """Start the chart stream over what has landed (available-now trigger)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        redo_hours(store, load_batch(store, batch, tag, window), tag, threshold)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
