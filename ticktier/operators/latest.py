"""The latest value of every registered sensor, for live dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktier.schema import SAMPLE_COLUMNS

_LAST_SECOND = "greatest(" + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN {i} END" for i, c in enumerate(SAMPLE_COLUMNS)) + ")"


def latest_values(master: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per registered sensor id: its latest sample, under any name, and its latest arrival.

    Of several samples for that second, the one that arrived last counts, then the
    largest.  Sensors that sent nothing have nulls.  Only a row's last sample can be
    the latest, so each stored row stays one row, and the aggregation combines them
    before its shuffle.
    """
    rows = stored.select("sensor_id", "sensed_time", "ingest_time", F.expr(_LAST_SECOND).alias("second"),
                         F.array(*SAMPLE_COLUMNS).alias("samples"))
    at = F.timestamp_add("SECOND", F.col("second"), F.date_trunc("minute", "sensed_time"))
    sample = F.struct(at.alias("sample_time"), "ingest_time", F.get("samples", F.col("second")).alias("value"))
    latest = rows.groupBy("sensor_id").agg(
        F.max(F.when(F.col("second").isNotNull(), sample)).alias("latest"), F.max("ingest_time").alias("last_arrival")
    )
    fleet = master.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    return fleet.join(latest, "sensor_id", "left").select("sensor_id", "latest.sample_time", "latest.value", "last_arrival")
