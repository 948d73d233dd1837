"""The cursor jobs in as-written mode, for comparison with the corrected refresh.

As written, every tier job appends the slice ``(cursor, trunc(now)]`` and moves
its cursor to ``trunc(now)``.  The minute job slices on arrival time, the others
on event time, and each groups by the lower row's own time.  Because the slice
includes the bucket still in progress and the cursor then passes it, rows that
arrive later than a few seconds after their minute (or lower rows appended after
the upper job ran) are never rolled up.

:func:`run_compat` is one run of one tier's job against stored tables.
:func:`replay_schedule` computes what a whole schedule of such runs appends, in
one distributed pass: it assigns every row to the single run that would take it
(or to none) and groups by that run, which is equivalent to executing the runs
one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktier.functions.timefn import bucket_range, utc
from ticktier.operators import rollup
from ticktier.plans.storage import partition_text
from ticktier.plans.tiers import LOWER, TierStore
from ticktier.schema import TIER, TIER_COLUMNS

# Initial value of every as-written cursor.
CURSOR_SEED = dt.datetime(1901, 10, 10)


def cursor_compat(store: TierStore, tier: str) -> dt.datetime | None:
    """The as-written job's cursor, which the name of its last append holds."""
    runs = store.compat(tier).generations()
    return dt.datetime.strptime(runs[-1].rsplit("-", 1)[1], "%Y%m%dT%H%M") if runs else None


def append_compat(store: TierStore, tier: str, rows: DataFrame, cursor: dt.datetime) -> DataFrame:
    """Append what a tier's job took, with its cursor in the same step; returns the stored rows."""
    tag = f"run-{cursor.strftime('%Y%m%dT%H%M')}"
    store.compat(tier).write(rows.withColumn("part", partition_text("day", F.col("sensed_time"))), tag, adds=True)
    return store.compat(tier).written(tag).select(*TIER_COLUMNS)


def run_compat(store: TierStore, tier: str, run_at: dt.datetime) -> DataFrame:
    """One as-written run of a tier's job at ``run_at``: append the slice and move the cursor; returns the new rows.

    The minute job slices raw rows that have arrived by their arrival time, the
    others slice the as-written tier below by its own time, the week job by day.
    """
    unit = "day" if tier == "week" else tier
    curr = run_at.replace(second=0, microsecond=0)
    curr = curr if unit == "minute" else curr.replace(minute=0) if unit == "hour" else curr.replace(hour=0, minute=0)
    last = cursor_compat(store, tier) or CURSOR_SEED
    if curr <= last:
        return store.spark.createDataFrame([], TIER)
    if tier == "minute":
        visible = store.raw().where(F.col("ingest_time") <= utc(run_at))
        rows = rollup.rollup_minute_compat(visible.where(bucket_range(F.col("ingest_time"), unit, last, curr)))
    else:
        lower = store.compat(LOWER[tier]).read().select(*TIER_COLUMNS)
        rows = rollup.rollup_compat(lower.where(bucket_range(F.col("sensed_time"), unit, last, curr)), tier, run_at)
    return append_compat(store, tier, rows, curr)


def _minute_run(first: dt.datetime, last: dt.datetime, seed: dt.datetime) -> Column:
    """The minute run (its cursor value) that takes a raw row, or NULL when none does."""
    offset = first - first.replace(second=0, microsecond=0)
    first_curr, last_curr = first - offset, last - (last - last.replace(second=0, microsecond=0))
    it = F.col("ingest_time")
    m = F.date_trunc("minute", it)
    within = F.timestamp_add("MICROSECOND", F.lit(int(offset.total_seconds() * 1_000_000)), m)
    return (
        F.when((it <= utc(first)) & (m > utc(seed)), utc(first_curr))
        .when((m > utc(first_curr)) & (m <= utc(last_curr)) & (it <= within), m)
    )


def _upper_run(bucket: Column, appended: Column, first_curr: dt.datetime, last_curr: dt.datetime,
               delay: dt.timedelta, step_curr: Column) -> Column:
    """Run time of the upper job that takes a lower row, or NULL.

    ``step_curr`` is the cursor of the run whose window ``(previous, curr]`` holds
    ``bucket``; the run happens ``delay`` after its cursor value.
    """
    delay_us = F.lit(int(delay.total_seconds() * 1_000_000))
    first_run = utc(first_curr + delay)
    run = F.timestamp_add("MICROSECOND", delay_us, step_curr)
    return (
        F.when((bucket <= utc(first_curr)) & (appended <= first_run), first_run)
        .when((bucket > utc(first_curr)) & (step_curr <= utc(last_curr)) & (appended <= run), run)
    )


def replay_schedule(stored: DataFrame, start: dt.datetime, end: dt.datetime,
                    seed: dt.datetime = CURSOR_SEED) -> dict[str, DataFrame]:
    """The four as-written tables after their schedules ran from ``start`` to ``end``.

    Schedules: minute jobs at second 5 of every minute, hour jobs at minute 1 of
    every hour, day jobs at 00:10, week jobs on Mondays at 02:00.
    """
    minute_first = start + dt.timedelta(seconds=5)
    minute_last = end - dt.timedelta(minutes=1) + dt.timedelta(seconds=5)
    five = dt.timedelta(seconds=5)
    taken = stored.withColumn("_run", _minute_run(minute_first, minute_last, seed)).where(F.col("_run").isNotNull())
    minute = rollup.rollup_minute_compat(taken, by=("_run",))
    minute = minute.withColumn("_appended", F.timestamp_add("SECOND", F.lit(five.seconds), F.col("_run")))

    def upper(lower: DataFrame, tier: str, unit: str, first_curr: dt.datetime, last_curr: dt.datetime,
              delay: dt.timedelta, step: Column) -> DataFrame:
        bucket = F.date_trunc(unit, "sensed_time")
        run = _upper_run(bucket, F.col("_appended"), first_curr, last_curr, delay, step)
        picked = lower.withColumn("_run", run).where(F.col("_run").isNotNull()).drop("_appended")
        out = rollup.rollup_compat(picked, tier, as_of=F.col("_run"), by=("_run",))
        return out.withColumnRenamed("_run", "_appended")

    hour_first = start.replace(minute=0, second=0, microsecond=0)
    hour_last = (end - dt.timedelta(hours=1)).replace(minute=0, second=0, microsecond=0)
    hour = upper(minute, "hour", "hour", hour_first, hour_last, dt.timedelta(minutes=1),
                 F.date_trunc("hour", "sensed_time"))
    day_first = start.replace(hour=0, minute=0, second=0, microsecond=0)
    day_last = (end - dt.timedelta(days=1)).replace(hour=0, minute=0, second=0, microsecond=0)
    day = upper(hour, "day", "day", day_first, day_last, dt.timedelta(minutes=10),
                F.date_trunc("day", "sensed_time"))
    first_monday = day_first + dt.timedelta(days=(7 - day_first.weekday()) % 7)
    last_monday = first_monday
    while last_monday + dt.timedelta(days=7) < end:
        last_monday += dt.timedelta(days=7)
    next_monday = F.to_timestamp(F.next_day(F.date_sub(F.to_date("sensed_time"), 1), "Mon"))
    week = upper(day, "week", "day", first_monday, last_monday, dt.timedelta(hours=2), next_monday)
    return {name: df.select(*TIER_COLUMNS) for name, df in
            {"minute": minute, "hour": hour, "day": day, "week": week}.items()}
