"""Stored rollup tiers: the back-fill cascade and cursor-driven incremental refresh.

Minute rows are stored with the sum and number of their samples.  New readings can
so be added to a minute without reading its old ones again, and a run reads nothing of
the raw table but the arrival days since its cursor.  The upper tiers are computed from
the tier below, for the partitions that changed there.

A run at ``as_of`` takes the rows that arrived from its last cursor up to ``as_of``,
truncated to the minute, and writes all tiers in one job.  The cursor is part of the
name of the folder that the job writes, so it moves when Spark marks the folder
complete: a crash before that changes nothing, and the next run repeats the work.

This assumes one writer per store and that a row is visible in the raw table
before the cursor passes its ``ingest_time``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktier.functions.numeric import rounded_mean_sql
from ticktier.functions.timefn import utc
from ticktier.operators import rollup
from ticktier.plans.storage import Dataset, enclosing, partition_text
from ticktier.schema import QUARANTINE, STORED_READINGS, TIER, TIER_COLUMNS, TIERS

#: ``total`` is the sum of a minute's samples in ten-thousandths; the upper tiers have none.
STORED_TIER = T.StructType([*TIER.fields, T.StructField("total", T.LongType()), T.StructField("samples", T.LongType())])
LOWER = {"hour": "minute", "day": "hour", "week": "day"}
_CURSOR = "%Y%m%dT%H%M"
#: So many days are written as they are dealt; more are first gathered into fewer files.
FEW_DAYS = 7


@dataclass(frozen=True)
class TierStore:
    """The raw table, the quarantine and the rollup tiers below ``root``."""

    spark: SparkSession
    root: str

    @cached_property
    def readings(self) -> Dataset:
        """Stored readings by day of arrival, which refreshes ask for, and day of measurement."""
        return Dataset(self.spark, f"{self.root}/raw", STORED_READINGS, ("arrived", "day"))

    @cached_property
    def quarantine(self) -> Dataset:
        return Dataset(self.spark, f"{self.root}/quarantine", QUARANTINE, ("arrived",))

    @cached_property
    def rollups(self) -> Dataset:
        return Dataset(self.spark, f"{self.root}/tiers", STORED_TIER, ("tier", "part"))

    def append_raw(self, stored: DataFrame, tag: str = "load", rebalance: bool = True) -> None:
        """Add validated rows (numeric(10,4) samples) to the raw table, once for each ``tag``."""
        days = stored.withColumns({"arrived": partition_text("day", F.col("ingest_time")), "day": partition_text("day", F.col("sensed_time"))})
        self.readings.write(days, tag, adds=True, rebalance=rebalance)

    def raw(self) -> DataFrame:
        return self.readings.read().drop(*self.readings.by)

    def arrivals(self, last: dt.datetime | None, curr: dt.datetime) -> tuple[DataFrame, set[str]]:
        """Raw rows that arrived from ``last`` up to ``curr``, and days that hold theirs.

        Only folders of the arrival days in between are looked at.
        """
        arrived = "*"
        if last is not None:
            arrived = ",".join(str(last.date() + dt.timedelta(days=i)) for i in range((curr.date() - last.date()).days + 1))
        held = self.readings.partitions(f"arrived={{{arrived}}}/day=*")
        rows = self.readings.read(folders=[f for folders in held.values() for f in folders]).where(F.col("ingest_time") < utc(curr))
        rows = rows if last is None else rows.where(F.col("ingest_time") >= utc(last))
        return rows, {key.split("/day=")[1] for key in held}

    def compat(self, tier: str) -> Dataset:
        """What the as-written job of a tier appended."""
        return Dataset(self.spark, f"{self.root}/{tier}_compat", TIER, ("part",))

    def folders(self) -> dict[str, list[str]]:
        """The folders that the raw table and each tier consist of."""
        tiers = {tier: self.rollups.partitions(f"tier={tier}/part=*") for tier in TIERS}
        return {name: [f for held in parts.values() for f in held] for name, parts in {"raw": self.readings.partitions(), **tiers}.items()}

    def tier(self, tier: str) -> DataFrame:
        return self.rollups.read(f"tier={tier}/part=*").select(*TIER_COLUMNS)

    def tiers(self) -> DataFrame:
        """All four tiers with a leading ``tier`` column."""
        return self.rollups.read().select("tier", *TIER_COLUMNS)

    def cursor(self) -> dt.datetime | None:
        """Up to which arrival time the tiers are rolled up."""
        runs = [name.split("-run-")[1] for name in self.rollups.generations() if "-run-" in name]
        return dt.datetime.strptime(runs[-1], _CURSOR) if runs else None


def _labelled(store: TierStore, tier: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a tier in the stored layout, with their partition."""
    missing = {c: F.lit(None).cast("long") for c in ("total", "samples") if c not in rows.columns}
    part = partition_text("week" if tier == "week" else "day", F.col("sensed_time"))
    return rows.withColumns({**missing, "tier": F.lit(tier), "part": part}).select(*STORED_TIER.fieldNames(), "tier", "part")


def backfill_cascade(store: TierStore, stored: DataFrame, week_first_day: str = "sunday") -> None:
    """Build all four tiers from raw rows, each written once and read back for the next."""
    rows = rollup.merge_minutes(rollup.minute_parts(stored))
    for tier in TIERS:
        if tier != "minute":
            rows = rollup.rollup_from_lower(store.tier(LOWER[tier]), tier, week_first_day)
        store.rollups.write(_labelled(store, tier, rows), f"built-{tier}")


def _upper(source: str, bucket: str) -> str:
    """SQL of an upper tier: unweighted means of the rows of ``source`` in each bucket."""
    mean = rounded_mean_sql("sum(CAST(avg * 10000 AS BIGINT))", "count(avg)")
    return (f"SELECT sensor_id, sensor_name, {bucket} AS sensed_time, {mean} AS avg, min(min) AS min, max(max) AS max "
            f"FROM {source} GROUP BY sensor_id, sensor_name, {bucket}")


_DAY = "date_format(sensed_time, 'yyyy-MM-dd')"

#: One run of all tiers.  What adds to the changed days is dealt by sensor once, as are the unchanged
#: days of their weeks, which serves every tier.
_RUN = f"""
WITH minute AS (
    SELECT sensor_id, sensor_name, sensed_time, {rounded_mean_sql("sum(total)", "sum(samples)")} AS avg,
        min(min) AS min, max(max) AS max, sum(total) AS total, sum(samples) AS samples
    FROM (SELECT /*+ REPARTITION(sensor_id, sensor_name) */ * FROM {{parts}}) GROUP BY sensor_id, sensor_name, sensed_time),
hour AS ({_upper("minute", "date_trunc('HOUR', sensed_time)")}),
day AS ({_upper("hour", "date_trunc('DAY', sensed_time)")}),
week AS ({_upper("(SELECT * FROM day UNION ALL SELECT /*+ REPARTITION(sensor_id, sensor_name) */ * FROM {other_days})",
                 "CAST(date_sub(sensed_time, dayofweek(sensed_time) - 1) AS TIMESTAMP)")})
SELECT 'minute' AS tier, {_DAY} AS part, * FROM minute
""" + "".join(
    f"UNION ALL SELECT '{tier}', {_DAY}, *, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM {tier}\n" for tier in ("hour", "day", "week")
)


def add_to_tiers(store: TierStore, new: DataFrame, days: set[str], tag: str, tasks: int | None = None) -> None:
    """Add raw rows, all measured on ``days``, to the tiers in one job, unless that of ``tag`` is done.

    Many rows should be dealt to a set number of ``tasks``.  Without one, Spark packs few rows into one task, but
    can't pack changed and other days alike where they need more, and leaves all shuffle partitions as they are;
    each then writes files of its own for every day and tier.
    """
    held, weeks = store.rollups.partitions("tier={minute,day}/part=*"), {enclosing("week", day) for day in days}
    minutes = [f for day in sorted(days) for f in held.get(f"tier=minute/part={day}", [])]
    other_days = [
        f for key, folders in held.items() for f in folders
        if key.startswith("tier=day/") and key.split("part=")[1] not in days and enclosing("week", key.split("part=")[1]) in weeks
    ]
    parts = rollup.row_parts(new)
    if minutes:
        parts = parts.union(store.rollups.read(folders=minutes).select(*parts.columns))
    run = _RUN.replace("REPARTITION(", f"REPARTITION({tasks}, ") if tasks else _RUN
    store.rollups.write(store.spark.sql(
        run, parts=parts, other_days=store.rollups.read(folders=other_days).select(*TIER_COLUMNS),
    ), tag, rebalance=len(days) > FEW_DAYS)


def refresh(store: TierStore, as_of: dt.datetime) -> dt.datetime:
    """Scheduled run: bring all tiers up to ``as_of``, truncated to the minute; returns their cursor."""
    curr, last = as_of.replace(second=0, microsecond=0), store.cursor()
    if last is not None and curr <= last:
        return last
    new, days = store.arrivals(last, curr)
    add_to_tiers(store, new, days, f"run-{curr.strftime(_CURSOR)}")
    return curr


def hourly_runs(start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """Whole hours from ``start`` to ``end`` inclusive."""
    return [start + dt.timedelta(hours=i) for i in range(int((end - start).total_seconds()) // 3600 + 1)]
