"""Latest values, percentiles, spikes, name repairs and silence alerts, against plain Python over small and landed rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from ticktier.operators import latest, names, percentiles, silence
from ticktier.plans import jobs, tiers
from ticktier.schema import READINGS, SAMPLE_COLUMNS, STORED_READINGS, TIERS
from ticktier.session import work_dir
from ticktier.sources.ingest import stored_readings
from ticktier.sources.tables import read_feed
from ticktier.streaming.rollup_stream import readings_stream
from ticktier.streaming.silence_stream import current_alerts, stream_silences

NOON = dt.datetime(2024, 6, 5, 12, tzinfo=dt.timezone.utc)


def _minutes(n):
    return NOON + dt.timedelta(minutes=n)


def _reading(sensor, minute, samples, name="GT-1", arrived=None, number=float):
    """A made-up row: ``samples`` maps second numbers to values."""
    values = [number(samples[i]) if i in samples else None for i in range(60)]
    return (sensor, name, _minutes(minute), _minutes(minute + 1) if arrived is None else _minutes(arrived), *values)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_latest_values_of_small_rows(spark):
    late = _reading(1, 0, {3: 9}, arrived=60, number=Decimal)
    stored = spark.createDataFrame(
        [
            _reading(1, 1, {0: 1, 7: 2}, arrived=2, number=Decimal),
            _reading(1, 1, {7: 5}, arrived=3, number=Decimal),
            _reading(1, 1, {7: 4}, "other", arrived=3, number=Decimal),
            late, late,
            _reading(1, 9, {}, arrived=10, number=Decimal),
            _reading(2, 9, {}, number=Decimal),
            _reading(8, 9, {1: 1}, number=Decimal),
        ],
        STORED_READINGS,
    )
    master = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (3, "c"), (3, "c")], "sensor_id long, sensor_name string")
    got = {r.sensor_id: r for r in latest.latest_values(master, stored).withColumn("s", F.date_format("sample_time", "HH:mm:ss"))
           .withColumn("a", F.date_format("last_arrival", "HH:mm")).collect()}
    assert {k: (r.s, r.value, r.a) for k, r in got.items()} == {
        1: ("12:01:07", Decimal(5), "13:00"), 2: (None, None, "12:10"), 3: (None, None, None)
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_values_of_all_feeds(spark, scale):
    got = {r.sensor_id: (r.t, r.value, r.a) for r in jobs.fleet_latest_values(spark, data_dir(scale)).selectExpr(
        "sensor_id", "unix_micros(sample_time) t", "value", "unix_micros(last_arrival) a").collect()}
    best, arrived = {}, {}
    minute = F.unix_micros(F.date_trunc("minute", "sensed_time"))
    raw = jobs._all_feeds_stored(spark, data_dir(scale)).select("sensor_id", minute, F.unix_micros("ingest_time"), *SAMPLE_COLUMNS)
    for sensor, start, arrival, *samples in raw.toLocalIterator():
        arrived[sensor] = max(arrived.get(sensor, arrival), arrival)
        for second, value in enumerate(samples):
            if value is not None:
                sample = (start + second * 1_000_000, arrival, value)
                best[sensor] = max(best.get(sensor, sample), sample)
    fleet = {r[0] for r in read_feed(spark, data_dir(scale), "sensor_master").select("sensor_id").collect()}
    assert got == {s: (*(best[s][::2] if s in best else (None, None)), arrived.get(s)) for s in fleet}


def test_percentiles_stay_within_their_error_in_every_tier(spark, sf001):
    buckets = defaultdict(list)
    raw = stored_readings(read_feed(spark, sf001, "readings"))
    labels = [F.unix_micros(jobs.rollup.tier_label(tier, F.col("sensed_time"))) for tier in TIERS]
    for sensor, name, minute, hour, day, week, *samples in raw.select("sensor_id", "sensor_name", *labels, *SAMPLE_COLUMNS).toLocalIterator():
        for tier, start in zip(TIERS, (minute, hour, day, week)):
            buckets[tier, sensor, name, start] += [v for v in samples if v is not None]
    got = jobs.percentile_tiers(spark, sf001).withColumn("sensed_time", F.unix_micros("sensed_time")).collect()
    assert len(got) == len(buckets)
    for row in got:
        values = buckets[row.tier, row.sensor_id, row.sensor_name, row.sensed_time]
        assert row.samples == len(values)
        for column, q in percentiles.QUANTILES.items():
            if values:
                assert sum(v < row[column] for v in values) <= (q + 0.005) * len(values)
                assert sum(v <= row[column] for v in values) >= (q - 0.005) * len(values)
            else:
                assert row[column] is None


def test_name_repairs_of_small_rows(spark):
    master = spark.createDataFrame([(1, "GT-1 "), (1, "GT-1-B"), (2, "SA-2"), (2, "sa-2"), (3, None)], "sensor_id long, sensor_name string")
    sent = {(1, "gt‑1"): "GT-1", (1, " GT-1-b-fw9.1"): "GT-1-B", (1, None): None, (1, "GT-12"): None, (1, "GT-1"): None,
            (2, None): "SA-2", (2, "SA-2-v7"): "SA-2", (3, "x"): None, (4, "SA-2 "): None, (None, "sa-2"): None}
    readings = _readings(spark, [_reading(sensor, 0, {0: 1}, name) for sensor, name in sent for _ in range(2)])
    repairs = names.name_repairs(readings, master)
    assert _rows(repairs) == sorted(((*key, to, 2) for key, to in sent.items() if to), key=repr)
    repaired = names.with_repaired_names(readings, repairs)
    assert _rows(repaired.select("sensor_id", "sensor_name")) == sorted(((s, to or name) for (s, name), to in sent.items() for _ in range(2)), key=repr)
    assert names.name_repairs(repaired, master).count() == 0


def _plain_alerts(arrivals):
    out, end = set(), max(t for _, t in arrivals)
    for sensor in {s for s, _ in arrivals}:
        times = sorted({t for s, t in arrivals if s == sensor})
        for at, back in zip(times, [*times[1:], None]):
            if (back or end) - at > dt.timedelta(minutes=5):
                out.add((sensor, at.timestamp(), back and back.timestamp()))
    return out


def test_silences_close_and_change_as_files_arrive_in_any_order(spark):
    files = [
        [(1, 0), (1, 5), (2, 0), (2, 0)],
        [(1, 40), (2, 1), (None, 3), (3, 700), (3, 725)],
        [(1, 20), (2, 2000)],  # splits the silence of sensor 1
        [(1, 10), (1, 15), (1, 24), (1, 29), (1, 34), (1, 35)],  # withdraws it
        [(3, 719.999), (3, 720.001), (3, 714.9)],  # around midnight
    ]
    root, seen = work_dir(spark, "silences"), []
    for number, file in enumerate(files):
        _readings(spark, [_reading(s, 0, {}, None, arrived=m) for s, m in file]).coalesce(1).write.parquet(f"{root}/landing/{number}")
        # Each file is read by a stream that starts anew from its checkpoint.
        stream_silences(readings_stream(spark, f"{root}/landing/*", 1), root, f"{root}/checkpoint").awaitTermination()
        seen += [(s, _minutes(m)) for s, m in file if s is not None]
        got = current_alerts(spark, root).selectExpr("sensor_id", "unix_micros(silent_since) / 1e6D", "unix_micros(back_at) / 1e6D").collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain_alerts(seen)


def test_no_arrivals_give_no_alerts(spark):
    nothing = silence.arrival_spans(_readings(spark, []))
    assert silence.silence_alerts(silence.merge_spans(nothing)).count() == 0


def test_listings_are_kept_for_complete_folders_only(spark):
    store = tiers.TierStore(spark, work_dir(spark, "listings"))
    rows = spark.createDataFrame([_reading(1, 0, {0: 1}, number=Decimal)], STORED_READINGS)
    assert store.readings.generations() == []
    store.append_raw(rows, "a")
    assert len(store.readings.generations()) == 1 and store.raw().count() == 1
    tiers.TierStore(spark, store.root).append_raw(rows, "b")  # another process
    assert len(store.readings.generations()) == 2 and store.raw().count() == 2
