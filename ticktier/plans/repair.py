"""Repair of a stored minute tier that lost, doubled or miscounted minutes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktier.plans.storage import Dataset, partition_text
from ticktier.schema import MEASURES, SERIES, TIER_COLUMNS

_KEY = [*SERIES, "sensed_time"]


def wrong_minutes(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``right`` that ``stored`` lacks (``missing``), has several of (``repeated``) or has otherwise (``wrong``)."""
    values = F.struct(*MEASURES)
    found = stored.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("stored_rows"), F.first(values).alias("_stored"))
    joined = right.join(found, _KEY, "left").withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("long"))
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(~F.col("_stored").eqNullSafe(values), "wrong")
    )
    return joined.select(*_KEY, status.alias("status"), "stored_rows", *MEASURES).where(F.col("status").isNotNull())


def repair_minutes(table: Dataset, right: DataFrame, listing: str) -> DataFrame:
    """Put the right rows in place of the wrong minutes of ``table``; returns what was repaired.

    The comparison is made once, and kept in the new folder ``listing``.  Other
    minutes keep their rows, and partitions without a wrong minute aren't rewritten.
    """
    part = partition_text("day", F.col("sensed_time"))
    stored = table.read()
    wrong_minutes(stored, right).withColumn("part", part).write.parquet(listing)
    listed = table.spark.read.parquet(listing)
    days = listed.select(F.col("part").cast("string")).distinct()  # bounded by the calendar
    kept = stored.join(F.broadcast(days), "part", "left_semi").join(listed.drop("part"), _KEY, "left_anti")
    columns = [*TIER_COLUMNS, "part"]
    table.write(kept.select(*columns).unionByName(listed.select(*columns)), f"repair-{uuid.uuid4().hex[:12]}")
    return listed.drop("part")
