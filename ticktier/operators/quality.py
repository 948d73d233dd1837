"""Data-quality reports over the raw feeds: rule breaches, alignment, coverage, repeats, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktier.functions.timefn import micros
from ticktier.schema import KEY_COLUMNS, SAMPLE_COLUMNS
from ticktier.sources.ingest import DEFAULT_WINDOW, PartitionWindow, bad_seconds, reasons


def validate_readings(readings: DataFrame) -> DataFrame:
    """One row per readings row that breaks a column rule, with sorted reason codes.

    ``bad_seconds`` lists the second numbers whose sample cannot be stored as
    numeric(10,4).  The partition range is a separate check.
    """
    tagged = readings.select(
        *KEY_COLUMNS,
        F.array_sort(reasons(readings, window=None)).alias("reasons"),
        bad_seconds(SAMPLE_COLUMNS).alias("bad_seconds"),
    )
    return tagged.where(F.size("reasons") > 0)


def quarantine_summary(readings: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> DataFrame:
    """Rejected rows per arrival day and reason; a row with several reasons counts under each."""
    tagged = readings.select(F.to_date("ingest_time").alias("ingest_day"), reasons(readings, window).alias("r"))
    return (
        tagged.where(F.size("r") > 0)
        .select("ingest_day", F.explode("r").alias("reason"))
        .groupBy("ingest_day", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_report(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of several feeds per arrival day and reason (``ingest_time`` and ``reasons`` of each feed)."""
    out = None
    for feed, rows in quarantined.items():
        part = rows.select(F.lit(feed).alias("feed"), F.to_date("ingest_time").alias("ingest_day"), "reasons")
        out = part if out is None else out.unionByName(part)
    reasons_apart = out.select("feed", "ingest_day", F.explode("reasons").alias("reason"))
    return reasons_apart.groupBy("feed", "ingest_day", "reason").agg(F.count(F.lit(1)).alias("rows"))


def check_alignment(df: DataFrame, unit: str = "minute", column: str = "sensed_time") -> DataFrame:
    """Rows whose ``column`` is not on a whole ``unit``, with the offset in microseconds.

    NULL times pass, as a CHECK constraint lets NULL through.
    """
    t = F.col(column)
    offset = micros(t) - micros(F.date_trunc(unit, t))
    return df.withColumn("offset_us", offset).where(F.col("offset_us") != 0)


def check_identity(master: DataFrame) -> DataFrame:
    """(sensor_id, sensor_name) pairs held by more than one register row; NULL names never breach."""
    return (
        master.where(F.col("sensor_name").isNotNull())
        .groupBy("sensor_id", "sensor_name")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def check_partition_coverage(df: DataFrame, window: PartitionWindow = DEFAULT_WINDOW,
                             column: str = "sensed_time") -> DataFrame:
    """Per UTC day, rows whose time has no provisioned day partition.

    The provisioned days are a contiguous range, so the check is a range predicate
    rather than a join against a calendar.
    """
    t = F.col(column)
    outside = t.isNotNull() & ~window.contains(t)
    return (
        df.where(outside)
        .groupBy(F.to_date(t).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min(t).alias("first_sensed"), F.max(t).alias("last_sensed"))
    )


def resent_minutes(stored: DataFrame) -> DataFrame:
    """Series-minutes held by more than one stored row, with their distinct arrivals."""
    return (
        stored.groupBy("sensor_id", "sensor_name", F.date_trunc("minute", "sensed_time").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingest_time").alias("arrivals"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .where(F.col("rows") > 1)
    )


def late_arrivals(stored: DataFrame, grace: dt.timedelta = dt.timedelta(minutes=2)) -> DataFrame:
    """Per series and UTC day, rows that arrived after their minute had been rolled up.

    A row is late when it arrives at least ``grace`` after the start of its minute,
    that is after the minute rollup that runs one minute past the minute's end.
    """
    minute = F.date_trunc("minute", "sensed_time")
    delay_us = micros(F.col("ingest_time")) - micros(minute)
    late = delay_us >= F.lit(int(grace.total_seconds() * 1_000_000))
    return (
        stored.select("sensor_id", "sensor_name", F.to_date("sensed_time").alias("day"),
                      late.alias("_late"), delay_us.alias("_delay"))
        .groupBy("sensor_id", "sensor_name", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
            F.max(F.when(F.col("_late"), F.col("_delay"))).alias("_max_delay"),
        )
        .where(F.col("late_rows") > 0)
        .select("sensor_id", "sensor_name", "day", "rows", "late_rows",
                F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"))
    )


SAMPLES = SAMPLE_COLUMNS
