"""How much of each day every registered sensor delivered, and its longest silence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MINUTES = 1440


def fleet_availability(master: DataFrame, minute_tier: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per registered sensor and day from ``first`` to ``last``, silent ones included.

    A minute is covered if the tier has a mean for it under any name.
    ``longest_gap`` is the longest run of uncovered minutes within the day.
    """
    covered = minute_tier.where(F.col("avg").isNotNull()).select("sensor_id", F.col("sensed_time").alias("minute")).distinct()
    covered = covered.withColumn("day", F.to_date("minute"))
    of_day = F.hour("minute") * 60 + F.minute("minute")
    previous = F.lag(of_day, 1, -1).over(Window.partitionBy("sensor_id", "day").orderBy("minute"))
    days = covered.withColumns({"at": of_day, "gap": of_day - previous - 1}).groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.greatest(F.max("gap"), DAY_MINUTES - 1 - F.max("at")).cast("long").alias("longest_gap"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    )
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    fleet = master.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct().select("sensor_id", calendar)
    return fleet.join(days, ["sensor_id", "day"], "left").select(
        "sensor_id", "day", F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
        F.coalesce("longest_gap", F.lit(DAY_MINUTES)).cast("long").alias("longest_gap"), "first_minute", "last_minute",
    )
