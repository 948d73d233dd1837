"""Silences of sensors, from the spans of time in which they delivered.

A span is a stretch of arrivals of one sensor within a day, without a pause of more than
five minutes.  Spans of several loads merge, whatever their order, so they are kept
current as readings arrive, and the alerts follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktier.functions.timefn import micros

#: A longer pause between two arrivals, in microseconds, is a silence.
PAUSE = 5 * 60 * 1_000_000


def arrival_spans(readings: DataFrame) -> DataFrame:
    """When each sensor gave a sign of life: the first and last arrival in every five minutes of a day.

    These are no longer than the pause, so nothing is lost, and a busy sensor is
    combined before the shuffle.  Rows without sensor id or arrival time say nothing.
    """
    alive = readings.where(F.col("sensor_id").isNotNull() & F.col("ingest_time").isNotNull())
    slot = F.floor(micros(F.col("ingest_time")) / PAUSE)
    spans = alive.groupBy("sensor_id", F.date_format("ingest_time", "yyyy-MM-dd").alias("day"), slot.alias("slot"))
    return spans.agg(F.min("ingest_time").alias("since"), F.max("ingest_time").alias("until")).drop("slot")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Spans without a silence between them as one, for each sensor and day."""
    order = Window.partitionBy("sensor_id", "day").orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("starts", F.coalesce(micros(F.col("since")) - micros(before) > PAUSE, F.lit(False)).cast("int"))
    numbered = starts.withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("sensor_id", "day", "number").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    return merged.select("sensor_id", "since", "until", "day")


def silence_alerts(spans: DataFrame) -> DataFrame:
    """One row per silence in merged spans: the arrival before it, and the one that ended it, if any.

    A sensor is still silent if another one was heard of more than five minutes after it.
    """
    heard = F.lit(spans.agg(F.max(micros(F.col("until")))).first()[0]).cast("long")
    back_at = F.lead("since").over(Window.partitionBy("sensor_id").orderBy("since"))
    pauses = spans.select("sensor_id", F.col("until").alias("silent_since"), back_at.alias("back_at"))
    return pauses.where(F.coalesce(micros(F.col("back_at")), heard) - micros(F.col("silent_since")) > PAUSE)
