"""Small reads for people: the head of each tier and one sensor's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.schema import TIER, TIER_COLUMNS


def preview_tiers(tiers: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each tier in (sensor_id, sensed_time, sensor_name) order.

    Each head is a top-k (``orderBy`` + ``limit`` plans as a take-ordered), so no
    tier is fully sorted.
    """
    out = None
    for name, df in tiers.items():
        head = df.orderBy("sensor_id", "sensed_time", "sensor_name").limit(n)
        head = head.select(F.lit(name).alias("tier"), *TIER_COLUMNS)
        out = head if out is None else out.unionByName(head)
    return out


def lookup_by_name(spark: SparkSession, path: str, name: str, start: dt.datetime, end: dt.datetime,
                   unit: str = "day") -> DataFrame:
    """Rows of a stored tier for one exact sensor name within ``[start, end)``.

    The day partitions outside the range are pruned, and the name equality is
    pushed into the Parquet scan, where row-group statistics of name-sorted files
    and Bloom filters skip everything else.
    """
    from ticktier.plans.storage import read_partitioned

    df = read_partitioned(spark, path, TIER, unit, start, end)
    return df.where(F.col("sensor_name") == F.lit(name)).select(*TIER_COLUMNS)
