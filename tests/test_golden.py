"""Worked examples: rollups with NULLs, ties and week edges; cursor runs; LTTB bucket bounds."""

import datetime as dt
from decimal import Decimal

import pytest

from ticktier.operators import lttb, rollup
from ticktier.plans import compat, tiers
from ticktier.schema import STORED_READINGS
from ticktier.session import work_dir

D = Decimal


def _row(t, samples, ingest=None):
    vals = [D(str(v)) if v is not None else None for v in samples] + [None] * (60 - len(samples))
    return (1, "SA-1", t, ingest or t + dt.timedelta(minutes=1), *vals)


# One series in June 2024; samples fill from sec_00 and the rest are NULL.
GOLDEN = [
    _row(dt.datetime(2024, 6, 1, 23, 59), [5]),
    _row(dt.datetime(2024, 6, 2, 10, 0), [1, 2, 3]),
    _row(dt.datetime(2024, 6, 2, 10, 1), [10]),
    _row(dt.datetime(2024, 6, 2, 11, 0), ["0.0001", "0.0002"]),
    _row(dt.datetime(2024, 6, 2, 11, 1), []),
    _row(dt.datetime(2024, 6, 3, 0, 0), [-4, 8]),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, STORED_READINGS)


def _text(d):
    return None if d is None else f"{d.normalize():f}"


def _measures(df):
    return sorted(((r.sensed_time, _text(r.avg), _text(r.min), _text(r.max)) for r in df.collect()), key=repr)


def _sorted(rows):
    return sorted(rows, key=repr)


def _t(*a):
    return dt.datetime(*a)


def test_minute_tier_keeps_all_null_rows_and_rounds_ties_up(golden):
    got = _measures(rollup.rollup_minute(golden))
    assert got == _sorted([
        (_t(2024, 6, 1, 23, 59), "5", "5", "5"),
        (_t(2024, 6, 2, 10, 0), "2", "1", "3"),
        (_t(2024, 6, 2, 10, 1), "10", "10", "10"),
        (_t(2024, 6, 2, 11, 0), "0.0002", "0.0001", "0.0002"),
        (_t(2024, 6, 2, 11, 1), None, None, None),
        (_t(2024, 6, 3, 0, 0), "2", "-4", "8"),
    ])


def test_upper_tiers_are_unweighted_and_collapse_per_bucket(golden):
    built = rollup.rollup_cascade(golden)
    assert _measures(built["hour"]) == _sorted([
        (_t(2024, 6, 1, 23), "5", "5", "5"),
        (_t(2024, 6, 2, 10), "6", "1", "10"),
        (_t(2024, 6, 2, 11), "0.0002", "0.0001", "0.0002"),
        (_t(2024, 6, 3, 0), "2", "-4", "8"),
    ])
    assert _measures(built["day"]) == _sorted([
        (_t(2024, 6, 1), "5", "5", "5"),
        (_t(2024, 6, 2), "3.0001", "0.0001", "10"),
        (_t(2024, 6, 3), "2", "-4", "8"),
    ])
    assert _measures(built["week"]) == _sorted([(_t(2024, 5, 26), "5", "5", "5"), (_t(2024, 6, 2), "2.5001", "-4", "10")])


def test_monday_weeks(golden):
    day = rollup.rollup_cascade(golden)["day"]
    assert _measures(rollup.rollup_week(day, "monday")) == _sorted([
        (_t(2024, 5, 27), "4.0001", "0.0001", "10"),
        (_t(2024, 6, 3), "2", "-4", "8"),
    ])


def test_as_written_upper_tiers_relabel_without_collapsing(golden):
    minute = rollup.rollup_minute(golden)
    assert len(_measures(rollup.rollup_compat(minute, "hour"))) == 6
    hour = rollup.rollup_cascade(golden)["hour"]
    assert _measures(rollup.rollup_compat(hour, "day")) == _sorted([
        (_t(2024, 6, 1), "5", "5", "5"),
        (_t(2024, 6, 2), "0.0002", "0.0001", "0.0002"),
        (_t(2024, 6, 2), "6", "1", "10"),
        (_t(2024, 6, 3), "2", "-4", "8"),
    ])
    day = rollup.rollup_cascade(golden)["day"]
    assert _measures(rollup.rollup_compat(day, "week", dt.datetime(2024, 6, 10, 2))) == _sorted([
        (_t(2024, 6, 4), "5", "5", "5"),
        (_t(2024, 6, 9), "2", "-4", "8"),
        (_t(2024, 6, 10), "3.0001", "0.0001", "10"),
    ])


def test_as_written_minute_cursor_loses_a_row(spark):
    # Rows A, B and C arrive at 10:00:00, 10:00:30 and 10:01:02 (made up for the test).
    arrivals = [_t(2024, 6, 2, 10, 0, 0), _t(2024, 6, 2, 10, 0, 30), _t(2024, 6, 2, 10, 1, 2)]
    rows = [_row(a.replace(second=0) - dt.timedelta(minutes=1), [i + 1], ingest=a) for i, a in enumerate(arrivals)]
    store = tiers.TierStore(spark, work_dir(spark, "cursor-golden"))
    store.append_raw(spark.createDataFrame(rows, STORED_READINGS))
    taken = []
    for run in [_t(2024, 6, 2, 10, 0, 5), _t(2024, 6, 2, 10, 1, 5), _t(2024, 6, 2, 10, 2, 5)]:
        taken.append(compat.run_compat(store, "minute", run).count())
    values = sorted(_text(r.avg) for r in store.compat("minute").read().collect())
    assert taken == [1, 1, 0] and values == ["1", "3"]
    assert compat.cursor_compat(store, "minute") == _t(2024, 6, 2, 10, 2)


def test_replay_matches_individual_runs(spark):
    start = _t(2024, 6, 2, 22)  # a Sunday night, so that day and week jobs run too
    arrivals = [start + dt.timedelta(minutes=m, seconds=s) for m in (0, 1, 2, 59, 60, 119, 121) for s in (0, 3, 40)]
    rows = [_row(a.replace(second=0) - dt.timedelta(minutes=1), [i % 7], ingest=a) for i, a in enumerate(arrivals)]
    raw = spark.createDataFrame(rows, STORED_READINGS)
    store = tiers.TierStore(spark, work_dir(spark, "cursor-replay"))
    store.append_raw(raw)
    for m in (0, 1, 2, 3, 59, 60, 61, 119, 120, 121, 122):
        compat.run_compat(store, "minute", start + dt.timedelta(minutes=m, seconds=5))
    replayed = compat.replay_schedule(raw, start, start + dt.timedelta(minutes=123))["minute"]
    assert _measures(replayed) == _measures(store.compat("minute").read())
    for tier, lower in (("hour", "minute"), ("day", "hour"), ("week", "day")):
        run = _t(2024, 6, 3, 2)
        new = compat.run_compat(store, tier, run)
        assert _measures(new) == _measures(rollup.rollup_compat(store.compat(lower).read(), tier, run))
        assert compat.run_compat(store, tier, run).count() == 0


SERIES = {"spike": [0, 1, 5, 2, 0, 3, 9, 4], "zigzag": [0, 4, 1, 3, 2], "flat": [7] * 8, "short": [1, 2, 3, 4]}


def _lttb_x(spark, compat_mode, names):
    rows = [(k, float(i + 1), float(y)) for k in names for i, y in enumerate(SERIES[k])]
    out = lttb.lttb(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], 4, compat_mode)
    got = {}
    for r in out.orderBy("k", "position").collect():
        got.setdefault(r.k, []).append(int(r.x))
    return got


def test_lttb_published_bounds(spark):
    assert _lttb_x(spark, False, list(SERIES)) == {
        "spike": [1, 3, 7, 8], "zigzag": [1, 2, 3, 5], "flat": [1, 2, 5, 8], "short": [1, 2, 3, 4],
    }


def test_lttb_as_written_bounds(spark):
    assert _lttb_x(spark, True, ["spike", "zigzag", "flat"]) == {
        "spike": [1, 3, 5, 8], "zigzag": [1, 1, 2, 5], "flat": [1, 1, 4, 8],
    }


def test_lttb_as_written_refuses_short_series_alone(spark):
    assert _lttb_x(spark, True, ["short", "spike"]) == {"spike": [1, 3, 5, 8]}
    rows = [(k, float(i), float(y)) for k in SERIES for i, y in enumerate(SERIES[k])] + [("short", None, 1.0)]
    refused = lttb.refused_series(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], 4).collect()
    assert [tuple(r) for r in refused] == [("short", 4)]


def test_lttb_rejects_tiny_threshold(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0)], "k string, x double, y double")
    with pytest.raises(ValueError):
        lttb.lttb(df, ["k"], 2)
