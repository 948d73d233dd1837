"""Rollup tiers: minute, hour, day and week average / minimum / maximum per sensor.

Every tier row is keyed by the series ``(sensor_id, sensor_name)`` (names compare
exactly) and the bucket start ``sensed_time``.  The minute tier pools every
non-null sample of every raw row in the minute; each upper tier is built from the
tier below with an unweighted mean of the lower averages, the least minimum and
the greatest maximum.  ``avg`` is rounded to 4 decimals, halves away from zero,
at every tier.

Plan shape: samples are rounded and summed as integer ten-thousandths inside
whole-stage codegen, and every group-by does a partial aggregation before its
shuffle, so a hot sensor is pre-combined on the map side and only one row per
group and task crosses the network.  Each tier's shuffle is keyed by series and
bucket, never by sensor alone, so one chatty sensor spreads over many tasks.

The ``*_compat`` variants compute the tiers in as-written mode: they group
by the lower row's own ``sensed_time`` and only relabel it, so upper tiers do not
collapse to one row per bucket, and the week label depends on the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktier.functions.numeric import rounded_mean, to_sample_sql, units
from ticktier.functions.timefn import bucket_start, utc, week_start, weekday_sunday0
from ticktier.schema import SAMPLE_COLUMNS, SAMPLE_TYPE, SERIES, TIER_COLUMNS

_LOWER = {"hour": "minute", "day": "hour", "week": "day"}


def sample_rows(readings: DataFrame, label: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per sample slot (NULLs kept) with its rounded value in ten-thousandths.

    Works on stored numeric(10,4) rows and on accepted raw rows alike, since
    rounding an already rounded value changes nothing.  Exploding first keeps one
    small rounding expression per sample inside generated code; the partial
    aggregation that follows collapses the rows again before any shuffle.
    """
    listed = ", ".join(SAMPLE_COLUMNS)
    exploded = readings.select(
        "sensor_id", "sensor_name", label.alias("sensed_time"), "ingest_time", *extra,
        F.expr(f"explode(array({listed})) AS _x"),
    )
    already_stored = readings.schema[SAMPLE_COLUMNS[0]].dataType == SAMPLE_TYPE
    value = F.col("_x") if already_stored else F.expr(to_sample_sql("_x"))
    return exploded.select("sensor_id", "sensor_name", "sensed_time", "ingest_time", *extra, value.alias("_v"))


def _finish(grouped: DataFrame, label: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    out = [
        "sensor_id",
        "sensor_name",
        (label if label is not None else F.col("sensed_time")).alias("sensed_time"),
        rounded_mean("_su", "_sn").alias("avg"),
        F.col("_mn").alias("min"),
        F.col("_mx").alias("max"),
    ]
    return grouped.select(*out, *extra)


def _pooled_aggs() -> list[Column]:
    return [
        F.sum(units("_v")).alias("_su"),
        F.count("_v").alias("_sn"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
    ]


def rollup_minute(stored: DataFrame) -> DataFrame:
    """Minute tier from stored raw rows: pooled samples per series and minute."""
    parts = sample_rows(stored, bucket_start(F.col("sensed_time"), "minute"))
    return _finish(parts.groupBy(*SERIES, "sensed_time").agg(*_pooled_aggs()))


def minute_parts(stored: DataFrame) -> DataFrame:
    """What raw rows add to each series and minute: ``total`` and number of ``samples``, ``min`` and ``max``."""
    parts = sample_rows(stored, bucket_start(F.col("sensed_time"), "minute"))
    return parts.groupBy(*SERIES, "sensed_time").agg(*_pooled_aggs()).toDF(*SERIES, "sensed_time", "total", "samples", "min", "max")


def row_parts(stored: DataFrame) -> DataFrame:
    """What each stored row adds to its series and minute, in the columns of :func:`minute_parts`.

    Nothing is grouped, so this costs no shuffle where few rows share a minute.
    """
    rows = stored.selectExpr(*SERIES, "date_trunc('MINUTE', sensed_time) AS sensed_time", f"array({', '.join(SAMPLE_COLUMNS)}) AS _x")
    total = "aggregate(_x, CAST(0 AS DECIMAL(18,4)), (t, x) -> CAST(t + coalesce(x, 0) AS DECIMAL(18,4)))"
    return rows.selectExpr(*SERIES, "sensed_time", f"CAST({total} * 10000 AS BIGINT) AS total",
                           "CAST(size(array_compact(_x)) AS BIGINT) AS samples", "array_min(_x) AS min", "array_max(_x) AS max")


def merge_minutes(parts: DataFrame) -> DataFrame:
    """Minute tier from :func:`minute_parts` of any number of loads, with ``total`` and ``samples``."""
    merged = parts.groupBy(*SERIES, "sensed_time").agg(
        F.sum("total").alias("total"), F.sum("samples").alias("samples"), F.min("min").alias("min"), F.max("max").alias("max")
    )
    return merged.select(*SERIES, "sensed_time", rounded_mean("total", "samples").alias("avg"), "min", "max", "total", "samples")


def rollup_minute_compat(stored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Minute rollup as written: groups by the exact sensed time, then labels with the minute.

    ``by`` adds grouping columns (such as the run that took the rows) that are
    kept in the output.
    """
    grouped = sample_rows(stored, F.col("sensed_time"), by).groupBy(*SERIES, "sensed_time", *by).agg(
        *_pooled_aggs()
    )
    return _finish(grouped, label=bucket_start(F.col("sensed_time"), "minute"), extra=by)


def tier_label(tier: str, col: Column, week_first_day: str = "sunday") -> Column:
    """Bucket start of ``col`` for a tier."""
    if tier == "week":
        return week_start(col, week_first_day)
    return bucket_start(col, tier)


def _mean_aggs() -> list[Column]:
    return [
        F.sum(units("avg")).alias("_su"),
        F.count("avg").alias("_sn"),
        F.min("min").alias("_mn"),
        F.max("max").alias("_mx"),
    ]


def rollup_from_lower(lower: DataFrame, tier: str, week_first_day: str = "sunday") -> DataFrame:
    """One upper-tier row per series and bucket from the tier below."""
    labelled = lower.withColumn("sensed_time", tier_label(tier, F.col("sensed_time"), week_first_day))
    return _finish(labelled.groupBy(*SERIES, "sensed_time").agg(*_mean_aggs()))


def rollup_hour(minute_tier: DataFrame) -> DataFrame:
    """Hour tier from the minute tier (unweighted mean of minute averages)."""
    return rollup_from_lower(minute_tier, "hour")


def rollup_day(hour_tier: DataFrame) -> DataFrame:
    """Day tier from the hour tier."""
    return rollup_from_lower(hour_tier, "day")


def rollup_week(day_tier: DataFrame, week_first_day: str = "sunday") -> DataFrame:
    """Week tier from the day tier; weeks start on Sunday unless ``week_first_day='monday'``."""
    return rollup_from_lower(day_tier, "week", week_first_day)


def rollup_compat(lower: DataFrame, tier: str, as_of: dt.datetime | Column | None = None,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Upper-tier rollup as written: groups by the lower row's own sensed_time and relabels it.

    The hour and day labels truncate that time; the week label is ``as_of``'s date
    minus the lower day's weekday (Sunday 0), so it depends on the run date.
    """
    grouped = lower.groupBy(*SERIES, "sensed_time", *by).agg(*_mean_aggs())
    if tier == "week":
        if as_of is None:
            raise ValueError("the as-written week rollup needs as_of")
        run = as_of if isinstance(as_of, Column) else utc(as_of)
        label = F.to_timestamp(F.date_sub(F.to_date(run), weekday_sunday0(F.col("sensed_time"))))
    else:
        label = bucket_start(F.col("sensed_time"), tier)
    return _finish(grouped, label=label, extra=by)


def rollup_cascade(stored: DataFrame, week_first_day: str = "sunday") -> dict[str, DataFrame]:
    """All four tiers, each from the one below, as unmaterialised DataFrames."""
    minute = rollup_minute(stored)
    hour = rollup_hour(minute)
    day = rollup_day(hour)
    week = rollup_week(day, week_first_day)
    return {"minute": minute, "hour": hour, "day": day, "week": week}


def rollup_cascade_compat(stored: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """All four tiers in as-written mode over the whole raw table."""
    minute = rollup_minute_compat(stored)
    hour = rollup_compat(minute, "hour")
    day = rollup_compat(hour, "day")
    week = rollup_compat(day, "week", as_of)
    return {"minute": minute, "hour": hour, "day": day, "week": week}


def label_tiers(tiers: dict[str, DataFrame]) -> DataFrame:
    """Stack tiers into one DataFrame with a leading ``tier`` column."""
    out = None
    for name, df in tiers.items():
        part = df.select(F.lit(name).alias("tier"), *TIER_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out
