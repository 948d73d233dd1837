"""Repair of sensor names as sent, by the names that the register holds for the sensor's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktier.operators.registry import maybe_broadcast

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_name(name: Column) -> Column:
    """``name`` without outer white space, a-z as A-Z, and every kind of dash as ``-``."""
    trimmed = F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.translate(F.regexp_replace(trimmed, r"\p{Pd}", "-"), _LOWER, _UPPER)


def name_repairs(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Names as sent that the register can put right: one row per (id, name), with the repaired name and its readings.

    A name is repaired to the registered name that equals its clean form or, failing
    that, to the longest one that a dash and a suffix follow.  A missing name is
    repaired if the id has one name only.  Repaired names need no further repair.
    """
    sent = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", "sensor_name").agg(F.count(F.lit(1)).alias("rows"))
    known = master.where(F.col("sensor_name").isNotNull()).select("sensor_id", clean_name(F.col("sensor_name")).alias("known")).distinct()
    clean = clean_name(F.col("sensor_name"))
    # Equal first, then longest; a missing name matches every name of its id.
    rank = F.when(clean == F.col("known"), F.lit(2_000_000_000)).when(
        F.col("sensor_name").isNull() | clean.startswith(F.concat("known", F.lit("-"))), F.length("known")
    )
    matched = sent.join(maybe_broadcast(known), "sensor_id").withColumn("rank", rank).where(F.col("rank").isNotNull())
    best = matched.groupBy("sensor_id", "sensor_name", "rows").agg(
        F.max_by("known", "rank").alias("repaired_name"), F.count(F.lit(1)).alias("matches")
    )
    certain = F.when(F.col("sensor_name").isNull(), F.col("matches") == 1).otherwise(F.col("sensor_name") != F.col("repaired_name"))
    return best.where(certain).select("sensor_id", "sensor_name", "repaired_name", "rows")


def with_repaired_names(readings: DataFrame, repairs: DataFrame) -> DataFrame:
    """All readings, those in ``repairs`` (of :func:`name_repairs`) under their repaired names."""
    repairs = maybe_broadcast(repairs.select(F.col("sensor_id").alias("_id"), F.col("sensor_name").alias("_name"), "repaired_name"))
    same = (F.col("sensor_id") == F.col("_id")) & F.col("sensor_name").eqNullSafe(F.col("_name"))
    joined = readings.join(repairs, same, "left").withColumn("sensor_name", F.coalesce("repaired_name", "sensor_name"))
    return joined.select(*readings.columns)
