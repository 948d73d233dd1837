"""Joins between readings and the sensor register.

The register is a small dimension.  It is broadcast only after its size has been checked; above the
limit the join falls back to a shuffle join, so a register that grows with the
fleet never overloads executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest register (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def small_enough(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most ``limit + 1`` rows)."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be within ``limit``."""
    return F.broadcast(df) if small_enough(df, limit) else df


def attach_sensor_names(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Inner join on sensor_id; each register row for the id yields one output row."""
    reg = master.select("sensor_id", F.col("sensor_name").alias("master_name"))
    joined = readings.join(maybe_broadcast(reg), "sensor_id", "inner")
    return joined.select("sensor_id", "sensor_name", "master_name", "sensed_time", "ingest_time")


def orphan_readings(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Sensor ids that send readings but have no register row.

    Readings are pre-aggregated per id before the anti-join, so the join sees one
    row per sending sensor, not one per reading.
    """
    per_id = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("sensed_time").alias("first_sensed"),
            F.max("sensed_time").alias("last_sensed"),
            F.array_sort(F.collect_set("sensor_name")).alias("names"),
        )
    )
    ids = master.select("sensor_id").distinct()
    return per_id.join(maybe_broadcast(ids), "sensor_id", "left_anti")


def identity_mismatch(readings: DataFrame, master: DataFrame) -> DataFrame:
    """(id, name) pairs sent in readings that the register does not hold for a registered id."""
    pairs = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("sensor_name").isNotNull())
        .groupBy("sensor_id", "sensor_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = (
        master.groupBy("sensor_id")
        .agg(F.array_sort(F.collect_set("sensor_name")).alias("registered"))
    )
    known = master.where(F.col("sensor_name").isNotNull()).select("sensor_id", "sensor_name").distinct()
    unmatched = pairs.join(known, ["sensor_id", "sensor_name"], "left_anti")
    return unmatched.join(names, "sensor_id", "inner").select(
        "sensor_id", "sensor_name", "rows", "registered"
    )
