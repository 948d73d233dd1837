"""Runnable jobs over a folder of landed feed tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
table per feed (``readings``, ``array_readings``, ``second_samples``,
``csv_lines``, ``sensor_master``).  The deployment parameters of the
sensor fleet (partitions provisioned from 2024-06-01 up to seven days past the
2024-06-16 run, weekly runs on Monday 2024-06-17 02:00, and so on) are the
defaults below.  Jobs that persist tables write below the shared checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier import session
from ticktier.functions.numeric import to_sample_sql
from ticktier.functions.timefn import utc
from ticktier.operators import (
    availability, latest, lttb, names, percentiles, preview, quality, registry, reshape, rollup, spikes,
)
from ticktier.plans import backfill, compat, maintenance, repair, storage, tiers
from ticktier.schema import KEY_COLUMNS, SAMPLE_COLUMNS, TIER, TIERS
from ticktier.sources.ingest import (
    DEFAULT_WINDOW,
    Loaded,
    accepted_readings,
    ingest_array_readings,
    ingest_readings,
    ingest_second_samples,
    stored_readings,
)
from ticktier.sources import csv_drops, generate
from ticktier.sources.tables import read_feed

# Run date of the as-written weekly rollup (a Monday, 02:00 UTC).
WEEKLY_RUN = dt.datetime(2024, 6, 17, 2, 0)


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_feed(spark, tables_dir, name)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_readings(_feed(spark, tables_dir, "readings"), DEFAULT_WINDOW)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_readings(_feed(spark, tables_dir, "readings"), DEFAULT_WINDOW)


# ---------------------------------------------------------------- rollups


def minute_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute tier of the stored readings."""
    return rollup.rollup_minute(_accepted(spark, tables_dir))


def hour_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour tier built from the minute tier."""
    return rollup.rollup_hour(minute_tier(spark, tables_dir))


def day_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day tier built from the hour tier."""
    return rollup.rollup_day(hour_tier(spark, tables_dir))


def week_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week tier (weeks labelled by their Sunday) built from the day tier."""
    return rollup.rollup_week(day_tier(spark, tables_dir), "sunday")


def week_tier_monday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week tier with weeks labelled by their Monday."""
    return rollup.rollup_week(day_tier(spark, tables_dir), "monday")


def minute_tier_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollup in as-written mode (groups by exact sensed time)."""
    return rollup.rollup_minute_compat(_accepted(spark, tables_dir))


def hour_tier_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour rollup in as-written mode, over the minute tier."""
    return rollup.rollup_compat(minute_tier(spark, tables_dir), "hour")


def day_tier_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day rollup in as-written mode, over the hour tier."""
    return rollup.rollup_compat(hour_tier(spark, tables_dir), "day")


def week_tier_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week rollup in as-written mode, run on Monday 2024-06-17 02:00, over the day tier."""
    return rollup.rollup_compat(day_tier(spark, tables_dir), "week", WEEKLY_RUN)


# ---------------------------------------------------------------- reshaping


def readings_unpivoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readings row as sixty per-second rows."""
    return reshape.unpivot_seconds(_feed(spark, tables_dir, "readings"))


def readings_as_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readings row in the array layout."""
    return reshape.to_array_layout(_feed(spark, tables_dir, "readings"))


# ---------------------------------------------------------------- quality reports


def readings_rule_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rows that break the raw table's column rules."""
    return quality.validate_readings(_feed(spark, tables_dir, "readings"))


def readings_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected readings per arrival day and reason."""
    return quality.quarantine_summary(_feed(spark, tables_dir, "readings"), DEFAULT_WINDOW)


def readings_misaligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose sensed time is not on a whole minute."""
    df = _feed(spark, tables_dir, "readings").select("sensor_id", "sensor_name", "sensed_time", "ingest_time")
    return quality.check_alignment(df, "minute")


def readings_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored samples far outside their sensor's hour, which pass validation but spoil the averages."""
    return spikes.find_spikes(_accepted(spark, tables_dir))


def register_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register pairs that occur more than once."""
    return quality.check_identity(_feed(spark, tables_dir, "sensor_master"))


def readings_without_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, readings whose sensed time falls outside the provisioned partitions."""
    return quality.check_partition_coverage(_feed(spark, tables_dir, "readings"), DEFAULT_WINDOW)


def readings_resent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series-minutes delivered more than once."""
    return quality.resent_minutes(_accepted(spark, tables_dir))


def readings_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and day, stored readings that arrived after their minute's rollup."""
    return quality.late_arrivals(_accepted(spark, tables_dir))


# ---------------------------------------------------------------- register joins


def readings_with_register_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings joined to every register row of their sensor id."""
    return registry.attach_sensor_names(
        _feed(spark, tables_dir, "readings"), _feed(spark, tables_dir, "sensor_master")
    )


def unregistered_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor ids in readings without a register row."""
    return registry.orphan_readings(_feed(spark, tables_dir, "readings"), _feed(spark, tables_dir, "sensor_master"))


def repaired_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings into the raw table under names repaired from the register; lists the repairs."""
    store = _store(spark, "repaired-names")
    readings = _feed(spark, tables_dir, "readings")
    names.name_repairs(readings, _feed(spark, tables_dir, "sensor_master")).write.parquet(f"{store.root}/repairs")
    repairs = spark.read.parquet(f"{store.root}/repairs")
    store.append_raw(stored_readings(names.with_repaired_names(readings, repairs), DEFAULT_WINDOW))
    return repairs


def unregistered_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name) pairs in readings that the register does not hold for a registered id."""
    return registry.identity_mismatch(_feed(spark, tables_dir, "readings"), _feed(spark, tables_dir, "sensor_master"))



# ---------------------------------------------------------------- chart downsampling

CHART_POINTS = 100


def _second_sample_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _feed(spark, tables_dir, "second_samples")
    hour = F.date_trunc("hour", "sample_time")
    x_ms = (F.unix_micros(F.col("sample_time")) - F.unix_micros(hour)) / F.lit(1000)
    return s.select("sensor_id", "sensor_name", hour.alias("hour"), F.floor(x_ms).cast("double").alias("x"),
                    F.col("value").alias("y"))


def second_samples_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-hour of per-second samples downsampled to 100 chart points."""
    return lttb.lttb(_second_sample_points(spark, tables_dir), ["sensor_id", "sensor_name", "hour"], CHART_POINTS)


def second_samples_chart_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`second_samples_chart` with the as-written bucket bounds.

    Series that are too short are refused; a table ``lttb-refused-...`` in the
    shared folder lists them with their number of points.
    """
    points, series = _second_sample_points(spark, tables_dir), ["sensor_id", "sensor_name", "hour"]
    lttb.refused_series(points, series, CHART_POINTS).write.parquet(session.work_dir(spark, "lttb-refused"))
    return lttb.lttb(points, series, CHART_POINTS, compat=True)


def readings_hourly_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-hour of stored per-second readings downsampled to 100 chart points."""
    return lttb.lttb(reshape.sample_points(_accepted(spark, tables_dir)), ["sensor_id", "sensor_name", "hour"],
                     CHART_POINTS)


def minute_tier_daily_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor-day of minute averages downsampled to 100 chart points."""
    m = minute_tier(spark, tables_dir)
    pts = m.where(F.col("avg").isNotNull()).select(
        "sensor_id",
        "sensor_name",
        F.to_date("sensed_time").alias("day"),
        (F.hour("sensed_time") * 60 + F.minute("sensed_time")).cast("double").alias("x"),
        F.col("avg").cast("double").alias("y"),
    )
    return lttb.lttb(pts, ["sensor_id", "sensor_name", "day"], CHART_POINTS)


# ---------------------------------------------------------------- other feeds


def array_minute_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute tier of array-layout readings (60-element arrays only)."""
    loaded = ingest_array_readings(_feed(spark, tables_dir, "array_readings"), DEFAULT_WINDOW)
    return rollup.rollup_minute(loaded.stored)


def second_samples_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second samples packed into minute rows and rolled up through all four tiers."""
    loaded = ingest_second_samples(_feed(spark, tables_dir, "second_samples"), DEFAULT_WINDOW)
    return rollup.label_tiers(rollup.rollup_cascade(loaded.stored))


# ---------------------------------------------------------------- stored tiers

# Hourly schedule of the incremental refresh, and the late-data scenario's two runs.
FIRST_HOURLY_RUN = dt.datetime(2024, 6, 1, 1, 0)
LAST_HOURLY_RUN = dt.datetime(2024, 6, 19, 0, 0)
EARLY_RUN = dt.datetime(2024, 6, 8, 0, 0)
LATE_RUN = dt.datetime(2024, 6, 19, 0, 0)


def _store(spark: SparkSession, label: str) -> tiers.TierStore:
    return tiers.TierStore(spark, session.work_dir(spark, label))


def stored_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings into the raw table, build and store all four tiers, and read them back."""
    store = _store(spark, "cascade")
    store.append_raw(_stored(spark, tables_dir))
    tiers.backfill_cascade(store, store.raw())
    return store.tiers()


def stored_cascade_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four as-written tiers over the whole raw table, each stored, then read back."""
    root = session.work_dir(spark, "cascade-compat")
    built = rollup.rollup_cascade_compat(_accepted(spark, tables_dir), WEEKLY_RUN)
    out = {}
    for name, df in built.items():
        unit = "week" if name == "week" else "day"
        storage.write_partitioned(df, f"{root}/{name}", unit)
        out[name] = storage.read_partitioned(spark, f"{root}/{name}", TIER, unit)
    return rollup.label_tiers(out)


def percentile_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile per tier bucket; each tier's sketches are stored and merged into the next."""
    root, out = session.work_dir(spark, "percentiles"), None
    for tier in TIERS:
        built = percentiles.minute_sketches(_accepted(spark, tables_dir)) if tier == "minute" else percentiles.merged_sketches(lower, tier)
        unit = "week" if tier == "week" else "day"
        storage.write_partitioned(built, f"{root}/{tier}", unit)
        lower = storage.read_partitioned(spark, f"{root}/{tier}", built.schema, unit)
        rows = percentiles.percentiles(lower)
        rows = rows.select(F.lit(tier).alias("tier"), *rows.columns)
        out = rows if out is None else out.unionByName(rows)
    return out


def tier_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of each tier in key order (sensor_id, sensed_time, sensor_name)."""
    built = rollup.rollup_cascade(_accepted(spark, tables_dir))
    return preview.preview_tiers(built, 10)


def named_sensor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-tier rows of sensor 'GT-4521' from 2024-06-03 to 2024-06-05.

    The conditions reach the scan of the readings, so no other sensor is rolled up.
    Where the tier is stored, :func:`preview.lookup_by_name` reads it from there.
    """
    start, end = utc(dt.datetime(2024, 6, 3)), utc(dt.datetime(2024, 6, 5))
    wanted = (F.col("sensor_name") == "GT-4521") & (F.col("sensed_time") >= start) & (F.col("sensed_time") < end)
    return rollup.rollup_hour(rollup.rollup_minute(_accepted(spark, tables_dir).where(wanted)))


def minute_tier_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the minute tier partitioned by hour and read back 2024-06-05 06:00 to 18:00."""
    root = session.work_dir(spark, "minute-by-hour")
    storage.write_partitioned(minute_tier(spark, tables_dir), root, "hour")
    return storage.read_partitioned(spark, root, TIER, "hour", dt.datetime(2024, 6, 5, 6),
                                    dt.datetime(2024, 6, 5, 18), keep_partition=True)


def hourly_incremental_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four tiers after hourly cursor-driven runs from 2024-06-01 01:00 to 2024-06-19 00:00."""
    store = _store(spark, "incremental")
    store.append_raw(_stored(spark, tables_dir))
    for as_of in tiers.hourly_runs(FIRST_HOURLY_RUN, LAST_HOURLY_RUN):
        tiers.refresh(store, as_of)
    return store.tiers()


def late_data_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers built at 2024-06-08, then refreshed at 2024-06-19 with every later arrival folded in."""
    store = _store(spark, "late-data")
    store.append_raw(_stored(spark, tables_dir))
    tiers.refresh(store, EARLY_RUN)
    tiers.refresh(store, LATE_RUN)
    return store.tiers()


# ---------------------------------------------------------------- layouts and maintenance

COMPACTION_AS_OF = dt.datetime(2024, 6, 16)
COLD_AFTER = {"minute": dt.timedelta(days=5), "hour": dt.timedelta(days=5), "day": dt.timedelta(days=5),
              "week": dt.timedelta(weeks=5)}
RAW_BUCKETS = 32


def bucketed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store readings in 32 sensor buckets (sorted by time) and report each sensor's bucket and rows."""
    path = session.work_dir(spark, "bucketed")
    table = maintenance.write_bucketed(_stored(spark, tables_dir), path, RAW_BUCKETS, sort_by=["sensed_time"])
    return maintenance.bucket_counts(spark, table)


def readings_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export stored readings as header-less CSV files and read the written lines back."""
    path = session.work_dir(spark, "csv-export")
    maintenance.export_csv(_stored(spark, tables_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def stored_table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored size of the raw table and the four tiers."""
    store = _store(spark, "sizes")
    store.append_raw(_stored(spark, tables_dir))
    tiers.backfill_cascade(store, store.raw())
    return maintenance.table_sizes(spark, store.folders())


def raw_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and time span per day partition and sensor bucket of the stored raw table."""
    path = session.work_dir(spark, "layout")
    stored = _stored(spark, tables_dir).withColumn("day", F.to_date("sensed_time"))
    table = maintenance.write_bucketed(stored, path, RAW_BUCKETS, sort_by=["sensed_time"], partition_by=["day"])
    return maintenance.layout_report(spark, table)


def _load_in_arrival_order(store: tiers.TierStore, stored: DataFrame) -> None:
    """Load the raw table the way it fills in production: appended in arrival order, many small files."""
    store.append_raw(stored.repartitionByRange("ingest_time"), rebalance=False)


def compacted_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact raw partitions older than five days (as of 2024-06-16) and report rows per partition."""
    store, cutoff = _store(spark, "compact-raw"), COMPACTION_AS_OF - COLD_AFTER["day"]
    _load_in_arrival_order(store, _stored(spark, tables_dir))
    cold = maintenance.compact_partitions(
        store.readings, lambda key: maintenance.is_cold(key.split("day=")[1], "day", cutoff), ("sensor_id", "sensed_time")
    )
    days = sorted({key.split("day=")[1] for key in cold})
    return store.readings.read().groupBy(F.col("day").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "compacted", F.col("day").cast("string").isin(days)
    )


def compacted_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact cold partitions of the four stored tiers and report rows per tier partition."""
    store = _store(spark, "compact-tiers")
    store.append_raw(_stored(spark, tables_dir))
    tiers.backfill_cascade(store, store.raw())

    def cold(key: str) -> bool:
        tier, part = (value.split("=")[1] for value in key.split("/"))
        return maintenance.is_cold(part, "week" if tier == "week" else "day", COMPACTION_AS_OF - COLD_AFTER[tier])

    done = maintenance.compact_partitions(store.rollups, cold, ("sensor_id", "sensed_time"))
    rows = store.rollups.read().groupBy("tier", "part").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select("tier", F.col("part").cast("date").alias("start"), "rows",
                       F.concat(F.lit("tier="), "tier", F.lit("/part="), "part").isin(done).alias("compacted"))


RETENTION_AS_OF = dt.datetime(2024, 6, 19, 2, 30)
KEPT_FOR = dt.timedelta(days=7)


def expired_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop partitions older than seven days (as of 2024-06-19 02:30) from all tables; lists every partition.

    The tables are made here, in a database of their own, so the job may run the statements.
    """
    root = session.work_dir(spark, "expiry")
    database = root.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    rows, out = _stored(spark, tables_dir), None
    for name in ["raw", *TIERS]:
        table, unit = f"{database}.{name}_rows", {"minute": "hour", "week": "week"}.get(name, "day")
        if name != "raw":
            rows = rollup.rollup_minute(rows) if name == "minute" else rollup.rollup_from_lower(rows, name)
        maintenance.save_partitioned(rows, table, unit)
        rows = spark.table(table).drop("start")
        report = f"{root}/report/{name}"
        spark.table(table).groupBy("start").agg(F.count(F.lit(1)).alias("rows")).write.parquet(report)
        built = spark.read.schema("start string, rows long").parquet(report)
        out = [*(out or []), (name, unit, table, built)]
    found = None
    for name, unit, table, built in out:
        expired = maintenance.expiry_statements(spark, table, unit, RETENTION_AS_OF - KEPT_FOR)
        for statement in expired.values():
            spark.sql(statement)
        start = F.to_timestamp(F.rpad("start", 13, "T00"), "yyyy-MM-dd'T'HH")
        part = built.select(F.lit(name).alias("table"), start.alias("start"), "rows", F.col("start").isin(list(expired)).alias("dropped"))
        found = part if found is None else found.unionByName(part)
    return found


# ---------------------------------------------------------------- generators

#: Sensors of a generated register; sizing runs take the fleet's own size where that is larger.
REGISTER_SIZE = 1024
GENERATOR_SEED = 42
GRID_START = dt.datetime(2024, 6, 1)
GRID_MINUTES = 1440
SIZING_DAYS = 7


def generated_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic register of 1,024 sensors (seed 42) in the sensor_master layout."""
    schema = _feed(spark, tables_dir, "sensor_master").schema
    return generate.generate_sensor_master(spark, REGISTER_SIZE, GENERATOR_SEED).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def register_minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row at every minute of 2024-06-01."""
    return generate.sensor_time_grid(_feed(spark, tables_dir, "sensor_master"), GRID_START, GRID_MINUTES)


def sizing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate a week of readings for a fleet of the register's size, store and roll up; rows and bytes per table."""
    fleet = _feed(spark, tables_dir, "sensor_master").agg(F.count_distinct("sensor_id")).first()[0]
    sensors = max(REGISTER_SIZE, fleet)
    return backfill.sizing_backfill(_store(spark, "sizing"), sensors, GRID_START, SIZING_DAYS, GENERATOR_SEED)


# ---------------------------------------------------------------- as-written cursor jobs

COMPAT_SCHEDULE_START = dt.datetime(2024, 6, 1)
COMPAT_SCHEDULE_END = dt.datetime(2024, 6, 19)


def minute_cursor_runs_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by the as-written minute job run every minute (second 5) until 2024-06-18 23:59:05."""
    return _appended_minutes(_store(spark, "minute-compat"), tables_dir)


def _appended_minutes(store: tiers.TierStore, tables_dir: str) -> DataFrame:
    """What these runs append to the as-written minute table, stored there with the last run's cursor."""
    built = compat.replay_schedule(_accepted(store.spark, tables_dir), COMPAT_SCHEDULE_START, COMPAT_SCHEDULE_END)
    return compat.append_compat(store, "minute", built["minute"], COMPAT_SCHEDULE_END - dt.timedelta(minutes=1))


def cursor_runs_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four as-written tables after their own schedules ran from 2024-06-01 to 2024-06-19."""
    built = compat.replay_schedule(_accepted(spark, tables_dir), COMPAT_SCHEDULE_START, COMPAT_SCHEDULE_END)
    return rollup.label_tiers(built)


MANUAL_RUNS = [dt.datetime(2024, 6, 10, 2), dt.datetime(2024, 6, 17, 2)]


def manual_runs_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the four as-written jobs appends when called by hand on two Mondays."""
    store = _store(spark, "manual-compat")
    store.append_raw(_stored(spark, tables_dir))
    out = None
    for run_at in MANUAL_RUNS:
        for tier in TIERS:
            rows = compat.run_compat(store, tier, run_at)
            rows = rows.select(utc(run_at).alias("run"), F.lit(tier).alias("tier"), *rows.columns)
            out = rows if out is None else out.unionByName(rows)
    return out


def repaired_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that the as-written schedule got wrong, after their repair in the stored minute tier."""
    store = _store(spark, "repair")
    _appended_minutes(store, tables_dir)
    return repair.repair_minutes(store.compat("minute"), minute_tier(spark, tables_dir), f"{store.root}/repaired")


# ---------------------------------------------------------------- all feeds

def _all_feeds(spark: SparkSession, tables_dir: str) -> dict[str, Loaded]:
    return {
        "readings": ingest_readings(_feed(spark, tables_dir, "readings")),
        "array_readings": ingest_array_readings(_feed(spark, tables_dir, "array_readings")),
        "second_samples": ingest_second_samples(_feed(spark, tables_dir, "second_samples")),
        "csv_lines": csv_drops.ingest_csv_drops(_feed(spark, tables_dir, "csv_lines")),
    }


def _all_feeds_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw table, loaded from all four feeds."""
    store = _store(spark, "all-feeds")
    for feed, loaded in _all_feeds(spark, tables_dir).items():
        store.append_raw(loaded.stored, feed)
    return store.raw()


def all_feeds_minute_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all four feeds into one raw table and roll that table up to the minute tier."""
    return rollup.rollup_minute(_all_feeds_stored(spark, tables_dir))


def fleet_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value and arrival of every registered sensor, across all feeds."""
    return latest.latest_values(_feed(spark, tables_dir, "sensor_master"), _all_feeds_stored(spark, tables_dir))


def all_feeds_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of all four feeds per arrival day and reason."""
    return quality.quarantine_report({name: x.quarantine for name, x in _all_feeds(spark, tables_dir).items()})


def sensor_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes delivered and longest silence of every registered sensor on every provisioned day."""
    last = (DEFAULT_WINDOW.end - dt.timedelta(days=1)).date()
    return availability.fleet_availability(
        _feed(spark, tables_dir, "sensor_master"), all_feeds_minute_tier(spark, tables_dir), DEFAULT_WINDOW.start.date(), last
    )


def csv_drop_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV drop files: rows to the raw table, other lines to quarantine; what became of each line."""
    root = session.work_dir(spark, "csv-drops")
    # Parsed once, for both tables and the report.
    csv_drops.load_lines(_feed(spark, tables_dir, "csv_lines")).write.parquet(f"{root}/parsed")
    results = csv_drops.line_results(spark.read.parquet(f"{root}/parsed"))
    stored = results.where(F.size("reasons") == 0)
    tiers.TierStore(spark, root).append_raw(stored.select(
        *KEY_COLUMNS, *[F.get("samples", F.lit(i)).alias(c) for i, c in enumerate(SAMPLE_COLUMNS)]
    ))
    quarantined = results.where(F.size("reasons") > 0).select("file_name", "line_number", "reasons", "line")
    quarantined.write.parquet(f"{root}/quarantined-lines")
    return results
