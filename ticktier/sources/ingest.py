"""Validated ingestion of the four feeds into the raw table layout.

The raw table has column rules: the four key columns are
required, names hold at most 16 characters, samples must fit numeric(10,4), and a
row must fall into a provisioned day partition.  Parquet cannot enforce any of
that, so every loader here splits its input into stored rows (samples rounded to
4 decimals, halves away from zero) and quarantined rows with their reasons.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktier.functions.timefn import utc
from ticktier.functions.numeric import OVERFLOW_AT, out_of_range_sql
from ticktier.schema import KEY_COLUMNS, MAX_NAME_LENGTH, SAMPLE_COLUMNS, SECONDS

# Reason codes, in the order of the columns they check.
REASONS = [
    "sensor_id_null",
    "sensor_name_null",
    "sensed_time_null",
    "ingest_time_null",
    "name_too_long",
    "sample_out_of_range",
    "outside_partitions",
]


@dataclass(frozen=True)
class PartitionWindow:
    """The provisioned day partitions: from the back-fill start up to ``as_of`` plus a horizon.

    Partitions are created ahead of time for ``horizon_days`` days; a row whose
    sensed time falls outside ``[start, end)`` has no partition to land in.
    """

    start: dt.datetime = dt.datetime(2024, 6, 1)
    as_of: dt.datetime = dt.datetime(2024, 6, 16)
    horizon_days: int = 7

    @property
    def end(self) -> dt.datetime:
        return self.as_of + dt.timedelta(days=self.horizon_days)

    def contains(self, col: Column) -> Column:
        return (col >= utc(self.start)) & (col < utc(self.end))


DEFAULT_WINDOW = PartitionWindow()


def _present(reason: str, cond: Column) -> Column:
    return F.when(cond, F.lit(reason))


def _compact(items: list[Column]) -> Column:
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def any_sample_out_of_range_sql(columns: list[str]) -> str:
    """SQL: some sample of the row cannot be stored.

    ``greatest`` skips NULLs and orders NaN above every number, so one comparison of
    the largest magnitude covers NaN, infinities and overflow; the generated code
    stays small enough for the JIT compiler, which a sixty-way OR would not.
    """
    listed = ", ".join(f"abs(`{c}`)" for c in columns)
    return f"coalesce(greatest({listed}) >= {OVERFLOW_AT}, false)"


def any_sample_out_of_range(columns: list[str]) -> Column:
    return F.expr(any_sample_out_of_range_sql(columns))


def bad_seconds(columns: list[str]) -> Column:
    """Ascending second numbers whose sample cannot be stored."""
    items = ", ".join(f"CASE WHEN {out_of_range_sql(c)} THEN {i} END" for i, c in enumerate(columns))
    return F.expr(f"filter(array({items}), x -> x IS NOT NULL)")


def _window_sql(window: PartitionWindow) -> str:
    return (f"(sensed_time >= TIMESTAMP '{window.start.isoformat(sep=' ')}' "
            f"AND sensed_time < TIMESTAMP '{window.end.isoformat(sep=' ')}')")


def key_rules_sql() -> list[tuple[str, str]]:
    """(reason, breach condition) for the key-column rules shared by all feeds."""
    return [
        ("sensor_id_null", "sensor_id IS NULL"),
        ("sensor_name_null", "sensor_name IS NULL"),
        ("sensed_time_null", "sensed_time IS NULL"),
        ("ingest_time_null", "ingest_time IS NULL"),
        ("name_too_long", f"char_length(sensor_name) > {MAX_NAME_LENGTH}"),
    ]


def rules_sql(window: PartitionWindow | None, samples: list[str] = SAMPLE_COLUMNS) -> list[tuple[str, str]]:
    """(reason, breach condition) for every raw-table rule, in rule order."""
    rules = key_rules_sql() + [("sample_out_of_range", any_sample_out_of_range_sql(samples))]
    if window is not None:
        rules.append(("outside_partitions", f"(sensed_time IS NOT NULL AND NOT {_window_sql(window)})"))
    return rules


def reasons(df: DataFrame | None = None, window: PartitionWindow | None = DEFAULT_WINDOW) -> Column:
    """All rule breaches of a wide readings row, in rule order (empty array when valid).

    With ``window=None`` the partition range is not checked.
    """
    items = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in rules_sql(window))
    return F.expr(f"filter(array({items}), x -> x IS NOT NULL)")


def valid(window: PartitionWindow | None = DEFAULT_WINDOW, samples: list[str] = SAMPLE_COLUMNS) -> Column:
    """True for a row the raw table accepts; a plain predicate that stays inside codegen."""
    breaches = " OR ".join(f"coalesce({cond}, false)" for _, cond in rules_sql(window, samples))
    return F.expr(f"NOT ({breaches})")


@dataclass
class Loaded:
    """Result of a load: rows the raw table accepts and rows set aside with reasons."""

    stored: DataFrame
    quarantine: DataFrame


def _store_projection() -> list[str]:
    # Rows are validated first, so a plain cast rounds (halves away from zero) and never fails.
    return KEY_COLUMNS + [f"try_cast({c} AS DECIMAL(10,4)) AS {c}" for c in SAMPLE_COLUMNS]


def ingest_readings(readings: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> Loaded:
    """Split wide readings into stored rows (numeric(10,4) samples) and quarantined rows."""
    stored = readings.where(valid(window)).selectExpr(*_store_projection())
    quarantine = readings.where(~valid(window)).withColumn("reasons", reasons(readings, window))
    return Loaded(stored, quarantine)


def stored_readings(readings: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> DataFrame:
    """The rows of ``readings`` that the raw table stores, samples as numeric(10,4)."""
    return ingest_readings(readings, window).stored


def accepted_readings(readings: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> DataFrame:
    """The rows the raw table accepts, samples not yet rounded.

    Rollups round each sample as they read it, so they can start from these rows
    and skip materialising sixty decimal columns per row.
    """
    return readings.where(valid(window))


def array_to_wide(df: DataFrame) -> DataFrame:
    """Array-layout rows to the wide layout; element i (0-based) becomes sec_i."""
    return df.selectExpr(
        *KEY_COLUMNS,
        *[f"get(samples, {i}) AS {c}" for i, c in enumerate(SAMPLE_COLUMNS)],
        "size(samples) AS n_samples",
    )


def ingest_array_readings(arrays: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> Loaded:
    """Load array-layout readings: exactly 60 elements required, then the raw-table rules."""
    wide = array_to_wide(arrays)
    bad_len = F.coalesce(F.col("n_samples") != SECONDS, F.lit(True))
    ok = valid(window) & ~bad_len
    stored = wide.where(ok).selectExpr(*_store_projection())
    quarantine = wide.where(~ok).withColumn(
        "reasons", F.concat(reasons(wide, window), _compact([_present("bad_length", bad_len)]))
    ).drop("n_samples")
    return Loaded(stored, quarantine)


def pack_seconds(samples: DataFrame) -> DataFrame:
    """Per-second samples to one wide row per (sensor_id, sensor_name, minute).

    Two samples in one second resolve to the larger one; the minute's ingest_time is
    the latest upload time.  Flags whether any sample was unreadable or unstorable.
    Partial aggregation runs before the shuffle, so a hot sensor does not land in one
    task.
    """
    prepared = samples.selectExpr(
        "sensor_id",
        "sensor_name",
        "date_trunc('minute', sample_time) AS sensed_time",
        "ingest_time",
        "second(sample_time) AS _sec",
        "value",
        f"CAST(coalesce({out_of_range_sql('value')}, false) AS INT) AS _bad",
    )
    return prepared.groupBy("sensor_id", "sensor_name", "sensed_time").agg(
        F.max("ingest_time").alias("ingest_time"),
        F.max("_bad").alias("_bad"),
        *[F.expr(f"max(CASE WHEN _sec = {i} THEN value END)").alias(c) for i, c in enumerate(SAMPLE_COLUMNS)],
    )


def ingest_second_samples(samples: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> Loaded:
    """Pack per-second samples into minute rows, then apply the raw-table rules per minute."""
    packed = pack_seconds(samples)
    ok = valid(window) & (F.col("_bad") == 0)
    stored = packed.where(ok).selectExpr(*_store_projection())
    bad_group = F.col("_bad") == 1
    quarantine = (
        packed.where(~ok)
        .withColumn("reasons", reasons(packed, window))
        .withColumn(
            "reasons",
            F.when(bad_group & ~F.array_contains("reasons", "sample_out_of_range"),
                   F.array_union("reasons", F.array(F.lit("sample_out_of_range")))).otherwise(F.col("reasons")),
        )
        .drop("_bad")
    )
    return Loaded(stored, quarantine)
