"""Properties: exact rounding, LTTB against a plain loop, incremental equals batch, safe rewrites."""

import contextlib
import datetime as dt
import io
import random
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest
from brute_lttb import lttb_points
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticktier.functions.numeric import to_sample
from ticktier.operators import lttb, rollup
from ticktier.operators.availability import fleet_availability
from ticktier.plans import compat, repair, storage, tiers
from ticktier.schema import STORED_READINGS, TIER
from ticktier.session import work_dir
from ticktier.sources import csv_drops
from ticktier.sources.ingest import stored_readings
from ticktier.sources.tables import read_feed


def _expected_round(x: float):
    d = Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return d if abs(d) <= Decimal("999999.9999") else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1.2e6, max_value=1.2e6, allow_nan=False), min_size=1, max_size=40))
def test_sample_rounding_is_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", to_sample("x").alias("v"))
    for r in df.collect():
        assert r.v == _expected_round(r.x)


def test_sample_rounding_near_ties(spark):
    values = [1.23455, 2.00005, -2.00005, 0.00015, -0.00015, 999999.99995, 999999.9999499999, 1e6,
              123456.78905, 4.99999e-5, 5e-5, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(to_sample("x").alias("a"), F.col("x").try_cast("decimal(10,4)").alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_lttb_matches_plain_loop(spark):
    rnd = random.Random(11)
    rows = []
    for s in range(24):
        n = rnd.choice([3, 60, 101, 150, 700, 1500])
        for i in range(n):
            x = float(rnd.randint(0, n // 3)) if s % 3 == 0 else float(i)
            y = float(rnd.choice([1, 2])) if s % 4 == 0 else round(rnd.gauss(0, 5), 4)
            rows.append((s, None if s % 5 == 0 else "n", x, y))
    rows.append((99, "n", float("nan"), 1.0))
    df = spark.createDataFrame(rows, "s long, name string, x double, y double")
    got = {}
    for r in lttb.lttb(df, ["s", "name"], 100).collect():
        got.setdefault((r.s, r.name), {})[r.position] = (r.x, r.y)
    series = {}
    for s, name, x, y in rows:
        if x == x:
            series.setdefault((s, name), []).append((x, y))
    for key, pts in series.items():
        assert [got[key][i] for i in sorted(got[key])] == lttb_points(pts, 100)
    assert (99, "n") not in got


def test_lttb_takes_runs_of_points_in_portions(spark):
    rnd, rows, series = random.Random(5), [], {}
    for s, minutes in enumerate([1, 3, 40, 40, 60]):
        for minute in range(minutes):
            for _ in range(rnd.choice([1, 1, 3])):  # sent again, with other values
                run = [rnd.choice([None, float("nan"), 1.5, round(rnd.gauss(0, 5), 4)]) for _ in range(60)]
                rows.append((s, minute * 60.0, run))
                series.setdefault(s, []).extend((minute * 60.0 + i, y) for i, y in enumerate(run) if y is not None and y == y)
    rnd.shuffle(rows)
    df = spark.createDataFrame([*rows, (9, 0.0, [None]), (9, 60.0, None)], "s long, x double, y array<double>")
    at_once = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(at_once)
    spark.conf.set(at_once, 7)
    try:
        got = {(r.s, r.position): (r.x, r.y) for r in lttb.lttb(df, ["s"], 100).collect()}
    finally:
        spark.conf.set(at_once, before)
    assert got == {(s, i): p for s, points in series.items() for i, p in enumerate(lttb_points(points, 100), 1)}


def _window_rows(spark, tables_dir, end):
    stored = stored_readings(read_feed(spark, tables_dir, "readings"))
    return stored.where(F.col("ingest_time") < F.lit(end))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hourly_runs_equal_one_late_run_and_batch(spark, sf001):
    end = dt.datetime(2024, 6, 3)
    raw = _window_rows(spark, sf001, end)
    hourly, once = (tiers.TierStore(spark, work_dir(spark, name)) for name in ("hourly", "once"))
    for store in (hourly, once):
        store.append_raw(raw)
    for as_of in tiers.hourly_runs(dt.datetime(2024, 6, 2, 17), end):
        tiers.refresh(hourly, as_of)
    tiers.refresh(once, end)
    batch = _rows(rollup.label_tiers(rollup.rollup_cascade(raw)))
    assert _rows(hourly.tiers()) == _rows(once.tiers()) == batch
    done = hourly.rollups.generations()
    assert tiers.refresh(hourly, end) == hourly.cursor() == end
    assert hourly.rollups.generations() == done and len(done) == 8


def test_a_run_deals_rows_once_and_writes_them_where_they_are(spark, sf001):
    store = tiers.TierStore(spark, work_dir(spark, "stages"))
    store.append_raw(_window_rows(spark, sf001, dt.datetime(2024, 6, 4)))
    tiers.refresh(store, dt.datetime(2024, 6, 3, 5))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("one-run", "one run")
    try:
        tiers.refresh(store, dt.datetime(2024, 6, 3, 6))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {s for job in tracker.getJobIdsForGroup("one-run") for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in stages if tracker.getStageInfo(s) and tracker.getStageInfo(s).numCompletedTasks]
    assert 0 < len(ran) <= 3


def test_row_parts_add_up_to_the_minutes(spark, sf001):
    raw = _window_rows(spark, sf001, dt.datetime(2024, 6, 4))
    raw = raw.union(raw.limit(50)).union(raw.limit(5).selectExpr(
        "sensor_id", "sensor_name", "sensed_time + INTERVAL 9 DAYS", "ingest_time", *["CAST(NULL AS DECIMAL(10,4))"] * 60))
    merged = rollup.merge_minutes(rollup.row_parts(raw)).select(*TIER.fieldNames())
    assert _rows(merged) == _rows(rollup.rollup_minute(raw))


def test_a_refresh_looks_at_new_arrival_days_only(spark, sf001):
    store = tiers.TierStore(spark, work_dir(spark, "arrival-days"))
    store.append_raw(_window_rows(spark, sf001, dt.datetime(2024, 6, 8)))
    rows, days = store.arrivals(dt.datetime(2024, 6, 5, 23), dt.datetime(2024, 6, 6, 1))
    assert {f.split("arrived=")[1][:10] for f in rows.inputFiles()} == {"2024-06-05", "2024-06-06"}
    assert {r[0] for r in rows.select("day").distinct().collect()} <= days
    assert len(store.readings.read().inputFiles()) > len(rows.inputFiles())


def test_a_job_that_crashed_changes_nothing_and_is_made_up_for(spark, sf001):
    raw = _window_rows(spark, sf001, dt.datetime(2024, 6, 4))
    store = tiers.TierStore(spark, work_dir(spark, "crash"))
    store.append_raw(raw)
    tiers.refresh(store, dt.datetime(2024, 6, 3))
    before = _rows(store.tiers())
    # What a job leaves that is lost while its files are moved into place: some of them, and no mark.
    left = f"{store.rollups.path}/generation=00000002-set-run-20240604T0000"
    some = store.rollups.read().limit(3).collect()
    spark.createDataFrame(some, store.rollups.read().schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("tier", "part").parquet(left)
    assert _rows(store.tiers()) == before and store.cursor() == dt.datetime(2024, 6, 3)
    tiers.refresh(store, dt.datetime(2024, 6, 4))
    assert _rows(store.tiers()) == _rows(rollup.label_tiers(rollup.rollup_cascade(raw)))
    store.append_raw(raw)
    assert store.raw().count() == raw.count()  # a load that comes again


@pytest.fixture
def far_zone(monkeypatch):
    """Another time zone for this process; the tables' times stay UTC."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_the_process_clock_does_not_matter(spark, sf001, far_zone):
    from ticktier.plans import jobs

    row = (1, "a", *(dt.datetime(2024, 6, 2, 0, m, tzinfo=dt.timezone.utc) for m in (10, 11)), *[Decimal(1)] * 60)
    store = tiers.TierStore(spark, work_dir(spark, "zone"))
    store.append_raw(spark.createDataFrame([row], STORED_READINGS))
    tiers.refresh(store, dt.datetime(2024, 6, 2, 1))
    found = {(r.tier, r.t) for r in store.tiers().selectExpr("tier", "string(sensed_time) t").collect()}
    assert found == {("minute", "2024-06-02 00:10:00"), *((t, "2024-06-02 00:00:00") for t in ("hour", "day", "week"))}
    report = jobs.expired_partitions(spark, sf001).selectExpr("table", "string(start) start", "rows", "dropped").collect()
    ends = {"minute": dt.timedelta(hours=1), "week": dt.timedelta(days=7)}
    for r in report:
        assert r.dropped == (dt.datetime.fromisoformat(r.start) + ends.get(r.table, dt.timedelta(days=1)) <= dt.datetime(2024, 6, 12, 2, 30))
    assert {r.dropped for r in report if r.table == "minute"} == {True, False}


def test_csv_lines_are_cleaned(spark):
    # Made-up drop-file lines: a header, CRLF, quoted names, a cut line, bad fields and a file sent again.
    good = "7,SA-1,2024-06-02 10:00:00+00,2024-06-02 10:01:00.5+00," + ",".join(["1.5"] * 59 + [""])
    lines = [
        ("f.csv", 1, "sensor_id,sensor_name,sensed_time,ingest_time"),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, good.replace("SA-1", '"SA,""1"')),
        ("f.csv", 4, good[:40]),
        ("f.csv", 5, good.replace("1.5", "n/a", 1)),
        ("f.csv", 6, ""),
        ("f.csv", 7, "\r"),
        ("f.csv", 8, good.replace("1.5", "NaN", 1).replace("SA-1", " SA-1 with a long name")),
        ("f.csv", 9, good.replace("1.5", "1.00005", 1).replace("1.5", "-12e-1", 1)),
        ("f.csv", 10, good.replace("1.5", "999999.99995", 1)),
        ("f.csv", 11, good.replace("2024-06-02 10:00", "2024-07-02 10:00", 1).replace("SA-1", "")),
        ("f_retry1.csv", 2, good + "\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    found = {(r.file_name, r.line_number): r for r in csv_drops.line_results(csv_drops.load_lines(df)).collect()}
    reasons = {n: r.reasons for (f, n), r in found.items() if f == "f.csv"}
    assert reasons == {
        2: [], 3: [], 4: ["malformed"], 5: ["malformed"], 8: ["name_too_long", "sample_out_of_range"], 9: [],
        10: ["sample_out_of_range"], 11: ["outside_partitions", "sensor_name_null"],
    }
    assert found["f.csv", 3].sensor_name == 'SA,"1' and found["f.csv", 3].line is None
    assert found["f.csv", 9].samples[:3] == [Decimal("1.0001"), Decimal("-1.2000"), Decimal("1.5000")]
    assert found["f.csv", 5].line == lines[4][2] and found["f.csv", 5].sensor_id is None
    stored = csv_drops.ingest_csv_drops(df).stored.orderBy("sensor_name").collect()
    assert len(stored) == 4 and stored[0].sec_59 is None
    assert stored[0].ingest_time == dt.datetime(2024, 6, 2, 10, 1, 0, 500000)


def test_availability_counts_minutes_and_the_longest_silence(spark):
    t = dt.datetime(2024, 6, 2)
    covered = [(1, "a", 0, "1"), (1, "b", 0, "1"), (1, "a", 10, "1"), (1, "a", 20, None), (1, "a", 1439, "2"), (9, "a", 5, "1")]
    covered += [(2, "a", m, "1") for m in range(1440)]
    rows = [(i, name, t + dt.timedelta(minutes=m), v) for i, name, m, v in covered]
    tier = spark.createDataFrame(rows, "sensor_id long, sensor_name string, sensed_time timestamp, avg string")
    master = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")], "sensor_id long, sensor_name string")
    got = fleet_availability(master, tier, dt.date(2024, 6, 2), dt.date(2024, 6, 3)).collect()
    found = {(r.sensor_id, r.day.day): (r.minutes, r.longest_gap, r.first_minute, r.last_minute) for r in got}
    silent = (0, 1440, None, None)
    last = t + dt.timedelta(minutes=1439)
    assert len(got) == 6 and found == {
        (1, 2): (3, 1428, t, last), (1, 3): silent, (2, 2): (1440, 0, t, last), (2, 3): silent, (3, 2): silent, (3, 3): silent,
    }


def test_repair_makes_the_stored_minutes_right(spark):
    def tier(rows):
        times = [(1, "a", dt.datetime(2024, 6, day, 0, m), *[None if v is None else Decimal(v)] * 3) for day, m, v in rows]
        return spark.createDataFrame(times, TIER)

    right = tier([(2, 0, 1), (2, 1, 2), (2, 2, None), (2, 3, 4), (3, 0, 5)])
    store = tiers.TierStore(spark, work_dir(spark, "repair"))
    wrong = tier([(2, 0, 1), (2, 1, 2), (2, 1, 2), (2, 2, 3), (3, 0, 5)])
    table, stored = store.compat("minute"), compat.append_compat(store, "minute", wrong, dt.datetime(2024, 6, 4))
    assert _rows(stored) == _rows(wrong)
    untouched = table.partitions("part=2024-06-03")
    found = repair.repair_minutes(table, right, f"{store.root}/first").collect()
    assert {r.sensed_time.minute: (r.status, r.stored_rows) for r in found} == {1: ("repeated", 2), 2: ("wrong", 1), 3: ("missing", 0)}
    assert _rows(table.read().drop("part")) == _rows(right) and table.partitions("part=2024-06-03") == untouched
    assert repair.repair_minutes(table, right, f"{store.root}/second").count() == 0


def test_rejected_rows_of_all_feeds_are_counted(spark, sf001):
    from ticktier.plans import jobs

    rows = {(r.feed, r.ingest_day, r.reason): r.rows for r in jobs.all_feeds_quarantine(spark, sf001).collect()}
    own = {(r.ingest_day, r.reason): r.rows for r in jobs.readings_quarantine_summary(spark, sf001).collect()}
    assert {k[1:]: n for k, n in rows.items() if k[0] == "readings"} == own
    lines = csv_drops.load_lines(read_feed(spark, sf001, "csv_lines")).where("array_contains(reasons, 'malformed')").count()
    assert rows.get(("csv_lines", None, "malformed"), 0) == lines


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_name_lookup_prunes_partitions_and_pushes_the_name(spark, sf001):
    from ticktier.operators.preview import lookup_by_name
    from ticktier.plans import jobs

    root = work_dir(spark, "lookup")
    storage.write_partitioned(jobs.hour_tier(spark, sf001), root, "day", sort_by=["sensor_name", "sensed_time"])
    plan = _plan(lookup_by_name(spark, root, "GT-4521", dt.datetime(2024, 6, 3), dt.datetime(2024, 6, 5)))
    assert "(day#" in plan and "< 2024-06-05)" in plan and "EqualTo(sensor_name,GT-4521)" in plan


def test_minute_rollup_plan_stays_in_the_jvm(spark, sf001):
    from ticktier.plans import jobs

    plan = _plan(jobs.minute_tier(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(") == 1 and "partial_sum" in plan


@pytest.mark.parametrize("unit", ["hour", "day", "week"])
def test_partition_values_round_trip(spark, unit):
    path = work_dir(spark, f"part-{unit}")
    df = spark.createDataFrame([(dt.datetime(2024, 6, 2, 13, 45),)], "sensed_time timestamp")
    storage.write_partitioned(df, path, unit)
    back = storage.read_partitioned(spark, path, df.schema, unit, keep_partition=True).collect()[0]
    assert back.sensed_time == dt.datetime(2024, 6, 2, 13, 45) and back[unit] is not None


def test_bucket_range_is_left_open_and_right_closed(spark):
    from ticktier.functions.timefn import bucket_range

    times = [dt.datetime(2024, 6, 2, 9, 59, 59), dt.datetime(2024, 6, 2, 10, 0, 30), dt.datetime(2024, 6, 2, 10, 1, 2),
             dt.datetime(2024, 6, 2, 10, 2), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    pick = df.where(bucket_range(F.col("t"), "minute", dt.datetime(2024, 6, 2, 10, 0), dt.datetime(2024, 6, 2, 10, 1)))
    assert [r.t for r in pick.collect()] == [dt.datetime(2024, 6, 2, 10, 1, 2)]
    same = dt.datetime(2024, 6, 2, 10, 0)
    assert df.where(bucket_range(F.col("t"), "minute", same, same)).count() == 0
    assert df.where(bucket_range(F.col("t"), "minute", None, same)).count() == 2
    with pytest.raises(ValueError):
        bucket_range(F.col("t"), "minute", dt.datetime(2024, 6, 3), same)


def test_stream_ingest_loads_rows_and_quarantine_once(spark, sf001):
    from ticktier.streaming.ingest_stream import stream_ingest
    from ticktier.streaming.rollup_stream import readings_stream

    root = work_dir(spark, "ingest-stream")
    readings = read_feed(spark, sf001, "readings")
    for part in ("ingest_time < '2024-06-08'", "ingest_time >= '2024-06-08' OR ingest_time IS NULL", "false"):
        readings.where(part).write.mode("append").parquet(f"{root}/landing")
        for query in stream_ingest(readings_stream(spark, f"{root}/landing", 1), f"{root}/store"):
            query.awaitTermination()
    stored = stored_readings(readings)
    assert _rows(spark.read.parquet(f"{root}/store/readings").select(*stored.columns)) == _rows(stored)
    assert spark.read.parquet(f"{root}/store/quarantine").count() == readings.count() - stored.count()


def test_time_literals_do_not_depend_on_the_process_clock(spark, monkeypatch):
    from ticktier.functions.timefn import utc

    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        assert spark.range(1).select(utc(dt.datetime(2024, 6, 1, 5)).cast("string")).first()[0] == "2024-06-01 05:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
