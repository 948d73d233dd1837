"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest
from compare import diff, duck, duck_rows, spark_rows

from ticktier.plans import jobs
from ticktier.plans import reference_sql as sql

CASES = {
    "minute": (jobs.minute_tier, sql.MINUTE_TIER),
    "hour": (jobs.hour_tier, sql.HOUR_TIER),
    "day": (jobs.day_tier, sql.DAY_TIER),
    "week": (jobs.week_tier, sql.WEEK_TIER),
    "week_monday": (jobs.week_tier_monday, sql.WEEK_TIER_MONDAY),
    "minute_compat": (jobs.minute_tier_compat, sql.MINUTE_TIER_COMPAT),
    "hour_compat": (jobs.hour_tier_compat, sql.HOUR_TIER_COMPAT),
    "day_compat": (jobs.day_tier_compat, sql.DAY_TIER_COMPAT),
    "week_compat": (jobs.week_tier_compat, sql.WEEK_TIER_COMPAT),
    "unpivot": (jobs.readings_unpivoted, sql.UNPIVOT_SECONDS),
    "arrays": (jobs.readings_as_arrays, sql.TO_ARRAY_LAYOUT),
    "validate": (jobs.readings_rule_breaches, sql.VALIDATE_READINGS),
    "quarantine": (jobs.readings_quarantine_summary, sql.QUARANTINE_SUMMARY),
    "alignment": (jobs.readings_misaligned, sql.CHECK_ALIGNMENT),
    "identity": (jobs.register_duplicates, sql.CHECK_IDENTITY),
    "coverage": (jobs.readings_without_partition, sql.CHECK_PARTITION_COVERAGE),
    "resent": (jobs.readings_resent, sql.RESENT_MINUTES),
    "late": (jobs.readings_late, sql.LATE_ARRIVALS),
    "attach": (jobs.readings_with_register_names, sql.ATTACH_SENSOR_NAMES),
    "orphans": (jobs.unregistered_senders, sql.ORPHAN_READINGS),
    "mismatch": (jobs.unregistered_names, sql.IDENTITY_MISMATCH),
    "array_minute": (jobs.array_minute_tier, sql.ARRAY_MINUTE_TIER),
    "second_samples": (jobs.second_samples_tiers, sql.SECOND_SAMPLES_TIERS),
    "cascade": (jobs.stored_cascade, sql.ALL_TIERS),
    "cascade_compat": (jobs.stored_cascade_compat, sql.ALL_TIERS_COMPAT),
    "preview": (jobs.tier_preview, sql.PREVIEW_TIERS),
    "history": (jobs.named_sensor_history, sql.SENSOR_HISTORY_GT_4521),
    "minute_by_hour": (jobs.minute_tier_by_hour, sql.MINUTE_TIER_HOURS_JUNE_5),
    "late_data": (jobs.late_data_tiers, sql.ALL_TIERS),
    "export": (jobs.readings_csv_export, sql.EXPORT_CSV),
    "compact_raw": (jobs.compacted_raw, sql.COMPACTED_RAW),
    "compact_tiers": (jobs.compacted_tiers, sql.COMPACTED_TIERS),
    "grid": (jobs.register_minute_grid, sql.SENSOR_TIME_GRID),
    "minute_cursor_runs": (jobs.minute_cursor_runs_compat, sql.MINUTE_CURSOR_RUNS_COMPAT),
    "spikes": (jobs.readings_spikes, sql.SPIKES),
    "name_repairs": (jobs.repaired_names, sql.NAME_REPAIRS),
}

# Quick enough to run against the odd tables (nulls, repeats) as well.
ODD = ["minute", "hour", "week", "minute_compat", "validate", "quarantine", "resent", "late", "orphans",
       "mismatch", "array_minute", "second_samples", "identity", "alignment", "spikes", "name_repairs"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, query = CASES[name]
    got, want = spark_rows(job(spark, sf001)), duck_rows(duck(sf001), query)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, query = CASES[name]
    got, want = spark_rows(job(spark, odd)), duck_rows(duck(odd), query)
    assert got == want, diff(got, want)
