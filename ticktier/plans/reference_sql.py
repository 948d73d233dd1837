"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the landed feed tables registered as views
under their own names (``readings``, ``sensor_master``, ...).  The tests run them
in DuckDB next to the Spark jobs and compare the results.  Averages use the
integer formula (sum of ten-thousandths, rounded half away from zero) rather than
DuckDB's floating-point ``avg``; doubles are rounded to numeric(10,4) through
their shortest decimal text, which rounds halves away from zero like Spark's cast.
Times are returned as UTC timestamps without zone.
"""

from __future__ import annotations

_DEC = "TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(10,4))"


def _dec(x: str) -> str:
    return _DEC.format(x=x)


def _mean(s: str = "s", n: str = "n") -> str:
    return (f"CASE WHEN {n} > 0 THEN ((sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})))::DECIMAL(18,0)"
            f" * 0.0001)::DECIMAL(10,4) END")


# Raw readings tagged with their rule breaches (partition range 2024-06-01 to 2024-06-23).
_TAGGED = rf"""
tagged AS (
    SELECT sensor_id, sensor_name,
           timezone('UTC', sensed_time) AS sensed_time,
           timezone('UTC', ingest_time) AS ingest_time,
           xs,
           list_transform(xs, lambda x: {_dec('x')}) AS ds,
           list_filter([
               CASE WHEN sensor_id IS NULL THEN 'sensor_id_null' END,
               CASE WHEN sensor_name IS NULL THEN 'sensor_name_null' END,
               CASE WHEN sensed_time IS NULL THEN 'sensed_time_null' END,
               CASE WHEN ingest_time IS NULL THEN 'ingest_time_null' END,
               CASE WHEN length(sensor_name) > 16 THEN 'name_too_long' END,
               CASE WHEN list_bool_or(list_transform(xs, lambda x: x IS NOT NULL AND {_dec('x')} IS NULL))
                    THEN 'sample_out_of_range' END
           ], lambda r: r IS NOT NULL) AS rule_reasons,
           sensed_time IS NOT NULL AND NOT (timezone('UTC', sensed_time) >= TIMESTAMP '2024-06-01'
                AND timezone('UTC', sensed_time) < TIMESTAMP '2024-06-23') AS outside
    FROM (SELECT *, list_value(*COLUMNS('sec_\d\d')) AS xs FROM readings)
)"""

_STORED = f"""{_TAGGED},
stored AS (
    SELECT sensor_id, sensor_name, sensed_time, ingest_time, ds
    FROM tagged WHERE len(rule_reasons) = 0 AND NOT outside
)"""

_MINUTE = f"""{_STORED},
minute_samples AS (
    SELECT sensor_id, sensor_name, date_trunc('minute', sensed_time) AS sensed_time, unnest(ds) AS v
    FROM stored
),
minute_tier AS (
    SELECT sensor_id, sensor_name, sensed_time, {_mean()} AS avg, mn AS min, mx AS max
    FROM (SELECT sensor_id, sensor_name, sensed_time, sum((v * 10000)::BIGINT) AS s, count(v) AS n,
                 min(v) AS mn, max(v) AS mx
          FROM minute_samples GROUP BY ALL)
)"""


def _upper(name: str, lower: str, label: str) -> str:
    return f"""{name} AS (
    SELECT sensor_id, sensor_name, sensed_time, {_mean()} AS avg, mn AS min, mx AS max
    FROM (SELECT sensor_id, sensor_name, {label} AS sensed_time, sum((avg * 10000)::BIGINT) AS s,
                 count(avg) AS n, min(min) AS mn, max(max) AS mx
          FROM {lower} GROUP BY ALL)
)"""


_SUNDAY = "CAST(CAST(sensed_time AS DATE) - CAST(dayofweek(sensed_time) AS INTEGER) AS TIMESTAMP)"
_MONDAY = "date_trunc('week', sensed_time)"

_TIERS = f"""{_MINUTE},
{_upper('hour_tier', 'minute_tier', "date_trunc('hour', sensed_time)")},
{_upper('day_tier', 'hour_tier', "date_trunc('day', sensed_time)")},
{_upper('week_tier', 'day_tier', _SUNDAY)}"""

_TIER_COLS = "sensor_id, sensor_name, sensed_time, avg, min, max"

MINUTE_TIER = f"WITH {_MINUTE}\nSELECT {_TIER_COLS} FROM minute_tier"
HOUR_TIER = f"WITH {_TIERS}\nSELECT {_TIER_COLS} FROM hour_tier"
DAY_TIER = f"WITH {_TIERS}\nSELECT {_TIER_COLS} FROM day_tier"
WEEK_TIER = f"WITH {_TIERS}\nSELECT {_TIER_COLS} FROM week_tier"
WEEK_TIER_MONDAY = (f"WITH {_TIERS},\n{_upper('monday_week', 'day_tier', _MONDAY)}\n"
                    f"SELECT {_TIER_COLS} FROM monday_week")

ALL_TIERS = f"""WITH {_TIERS}
SELECT 'minute' AS tier, {_TIER_COLS} FROM minute_tier
UNION ALL SELECT 'hour', {_TIER_COLS} FROM hour_tier
UNION ALL SELECT 'day', {_TIER_COLS} FROM day_tier
UNION ALL SELECT 'week', {_TIER_COLS} FROM week_tier"""

# Tiers over stored rows that arrived before 2024-06-19 00:00 (the last hourly run).
_ARRIVED = _TIERS.replace(
    "FROM tagged WHERE len(rule_reasons) = 0 AND NOT outside",
    "FROM tagged WHERE len(rule_reasons) = 0 AND NOT outside AND ingest_time < TIMESTAMP '2024-06-19'",
)
TIERS_ARRIVED_BY_JUNE_19 = f"""WITH {_ARRIVED}
SELECT 'minute' AS tier, {_TIER_COLS} FROM minute_tier
UNION ALL SELECT 'hour', {_TIER_COLS} FROM hour_tier
UNION ALL SELECT 'day', {_TIER_COLS} FROM day_tier
UNION ALL SELECT 'week', {_TIER_COLS} FROM week_tier"""

_MINUTE_COMPAT = f"""{_STORED},
exact_samples AS (SELECT sensor_id, sensor_name, sensed_time, unnest(ds) AS v FROM stored),
minute_compat AS (
    SELECT sensor_id, sensor_name, date_trunc('minute', sensed_time) AS sensed_time,
           {_mean()} AS avg, mn AS min, mx AS max
    FROM (SELECT sensor_id, sensor_name, sensed_time, sum((v * 10000)::BIGINT) AS s, count(v) AS n,
                 min(v) AS mn, max(v) AS mx
          FROM exact_samples GROUP BY ALL)
)"""

MINUTE_TIER_COMPAT = f"WITH {_MINUTE_COMPAT}\nSELECT {_TIER_COLS} FROM minute_compat"


def _relabel(lower: str, label: str) -> str:
    """As-written upper rollup: group by the lower row's own time, then relabel."""
    return f"""SELECT sensor_id, sensor_name, {label} AS sensed_time, {_mean()} AS avg, mn AS min, mx AS max
    FROM (SELECT sensor_id, sensor_name, sensed_time, sum((avg * 10000)::BIGINT) AS s, count(avg) AS n,
                 min(min) AS mn, max(max) AS mx FROM {lower} GROUP BY ALL)"""


_COMPAT_WEEK_LABEL = "CAST(DATE '2024-06-17' - CAST(dayofweek(sensed_time) AS INTEGER) AS TIMESTAMP)"

HOUR_TIER_COMPAT = f"WITH {_TIERS}\n{_relabel('minute_tier', 'date_trunc(\'hour\', sensed_time)')}"
DAY_TIER_COMPAT = f"WITH {_TIERS}\n{_relabel('hour_tier', 'date_trunc(\'day\', sensed_time)')}"
WEEK_TIER_COMPAT = f"WITH {_TIERS}\n{_relabel('day_tier', _COMPAT_WEEK_LABEL)}"

ALL_TIERS_COMPAT = f"""WITH {_MINUTE_COMPAT},
hour_compat AS ({_relabel('minute_compat', "date_trunc('hour', sensed_time)")}),
day_compat AS ({_relabel('hour_compat', "date_trunc('day', sensed_time)")}),
week_compat AS ({_relabel('day_compat', _COMPAT_WEEK_LABEL)})
SELECT 'minute' AS tier, {_TIER_COLS} FROM minute_compat
UNION ALL SELECT 'hour', {_TIER_COLS} FROM hour_compat
UNION ALL SELECT 'day', {_TIER_COLS} FROM day_compat
UNION ALL SELECT 'week', {_TIER_COLS} FROM week_compat"""

PREVIEW_TIERS = f"""WITH {_TIERS},
stacked AS (
    SELECT 'minute' AS tier, {_TIER_COLS} FROM minute_tier
    UNION ALL SELECT 'hour', {_TIER_COLS} FROM hour_tier
    UNION ALL SELECT 'day', {_TIER_COLS} FROM day_tier
    UNION ALL SELECT 'week', {_TIER_COLS} FROM week_tier
)
SELECT tier, {_TIER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY tier ORDER BY sensor_id, sensed_time, sensor_name) AS rn
    FROM stacked) WHERE rn <= 10"""

SENSOR_HISTORY_GT_4521 = f"""WITH {_TIERS}
SELECT {_TIER_COLS} FROM hour_tier
WHERE sensor_name = 'GT-4521' AND sensed_time >= TIMESTAMP '2024-06-03' AND sensed_time < TIMESTAMP '2024-06-05'"""

MINUTE_TIER_HOURS_JUNE_5 = f"""WITH {_MINUTE}
SELECT {_TIER_COLS}, date_trunc('hour', sensed_time) AS hour FROM minute_tier
WHERE sensed_time >= TIMESTAMP '2024-06-05 06:00' AND sensed_time < TIMESTAMP '2024-06-05 18:00'"""

UNPIVOT_SECONDS = r"""
SELECT sensor_id, sensor_name, sensed_time, ingest_time, CAST(g.i - 1 AS INTEGER) AS second,
       timezone('UTC', date_trunc('minute', timezone('UTC', sensed_time)) + to_seconds(g.i - 1)) AS sample_time,
       xs[g.i] AS value
FROM (SELECT *, list_value(*COLUMNS('sec_\d\d')) AS xs FROM readings), range(1, 61) AS g(i)"""

TO_ARRAY_LAYOUT = r"""
SELECT sensor_id, sensor_name, sensed_time, ingest_time, list_value(*COLUMNS('sec_\d\d')) AS samples FROM readings"""

VALIDATE_READINGS = f"""WITH {_TAGGED}
SELECT sensor_id, sensor_name, sensed_time, ingest_time,
       list_sort(rule_reasons) AS reasons,
       [CAST(i - 1 AS INTEGER) FOR i IN range(1, 61) IF xs[i] IS NOT NULL AND ds[i] IS NULL] AS bad_seconds
FROM tagged WHERE len(rule_reasons) > 0"""

QUARANTINE_SUMMARY = f"""WITH {_TAGGED},
reasons AS (
    SELECT CAST(ingest_time AS DATE) AS ingest_day,
           unnest(list_concat(rule_reasons, CASE WHEN outside THEN ['outside_partitions'] ELSE [] END)) AS reason
    FROM tagged
)
SELECT ingest_day, reason, count(*)::BIGINT AS rows FROM reasons GROUP BY ALL"""

CHECK_ALIGNMENT = """
SELECT sensor_id, sensor_name, timezone('UTC', sensed_time) AS sensed_time,
       timezone('UTC', ingest_time) AS ingest_time,
       epoch_us(sensed_time) - epoch_us(date_trunc('minute', timezone('UTC', sensed_time))) AS offset_us
FROM readings
WHERE sensed_time IS NOT NULL
  AND epoch_us(sensed_time) <> epoch_us(date_trunc('minute', timezone('UTC', sensed_time)))"""

CHECK_IDENTITY = """
SELECT sensor_id, sensor_name, count(*)::BIGINT AS copies
FROM sensor_master WHERE sensor_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CHECK_PARTITION_COVERAGE = """
SELECT CAST(timezone('UTC', sensed_time) AS DATE) AS day, count(*)::BIGINT AS rows,
       min(timezone('UTC', sensed_time)) AS first_sensed, max(timezone('UTC', sensed_time)) AS last_sensed
FROM readings
WHERE sensed_time IS NOT NULL AND NOT (timezone('UTC', sensed_time) >= TIMESTAMP '2024-06-01'
      AND timezone('UTC', sensed_time) < TIMESTAMP '2024-06-23')
GROUP BY ALL"""

RESENT_MINUTES = f"""WITH {_STORED}
SELECT sensor_id, sensor_name, date_trunc('minute', sensed_time) AS minute, count(*)::BIGINT AS rows,
       count(DISTINCT ingest_time)::BIGINT AS arrivals, min(ingest_time) AS first_ingest,
       max(ingest_time) AS last_ingest
FROM stored GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVALS = f"""WITH {_STORED},
delays AS (
    SELECT sensor_id, sensor_name, CAST(sensed_time AS DATE) AS day,
           epoch_us(ingest_time) - epoch_us(date_trunc('minute', sensed_time)) AS delay_us
    FROM stored
)
SELECT sensor_id, sensor_name, day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delay_us >= 120000000)::BIGINT AS late_rows,
       (max(delay_us) FILTER (WHERE delay_us >= 120000000) // 1000000)::BIGINT AS max_delay_s
FROM delays GROUP BY ALL HAVING count(*) FILTER (WHERE delay_us >= 120000000) > 0"""

ATTACH_SENSOR_NAMES = """
SELECT r.sensor_id, r.sensor_name, m.sensor_name AS master_name,
       timezone('UTC', r.sensed_time) AS sensed_time, timezone('UTC', r.ingest_time) AS ingest_time
FROM readings r JOIN sensor_master m ON r.sensor_id = m.sensor_id"""

ORPHAN_READINGS = """
SELECT sensor_id, count(*)::BIGINT AS rows, min(timezone('UTC', sensed_time)) AS first_sensed,
       max(timezone('UTC', sensed_time)) AS last_sensed,
       coalesce(list_sort(list_distinct(list(sensor_name) FILTER (WHERE sensor_name IS NOT NULL))), []) AS names
FROM readings
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensor_master)
GROUP BY sensor_id"""

IDENTITY_MISMATCH = """
WITH pairs AS (
    SELECT sensor_id, sensor_name, count(*)::BIGINT AS rows FROM readings
    WHERE sensor_id IS NOT NULL AND sensor_name IS NOT NULL GROUP BY ALL
),
reg AS (
    SELECT sensor_id,
           coalesce(list_sort(list_distinct(list(sensor_name) FILTER (WHERE sensor_name IS NOT NULL))), [])
               AS registered
    FROM sensor_master GROUP BY sensor_id
)
SELECT p.sensor_id, p.sensor_name, p.rows, reg.registered
FROM pairs p JOIN reg ON p.sensor_id = reg.sensor_id
WHERE NOT EXISTS (SELECT 1 FROM sensor_master m WHERE m.sensor_id = p.sensor_id AND m.sensor_name = p.sensor_name)"""

SENSOR_TIME_GRID = """
SELECT m.sensor_id, m.sensor_name, TIMESTAMP '2024-06-01' + to_minutes(k) AS sensed_time,
       TIMESTAMP '2024-06-01' + to_minutes(k + 1) AS ingest_time
FROM sensor_master m, range(0, 1440) AS g(k)"""

ARRAY_MINUTE_TIER = f"""WITH arrays AS (
    SELECT sensor_id, sensor_name, timezone('UTC', sensed_time) AS sensed_time, samples,
           list_transform(samples, lambda x: {_dec('x')}) AS ds
    FROM array_readings
    WHERE sensor_id IS NOT NULL AND sensor_name IS NOT NULL AND sensed_time IS NOT NULL
      AND ingest_time IS NOT NULL AND length(sensor_name) <= 16 AND len(samples) = 60
      AND timezone('UTC', sensed_time) >= TIMESTAMP '2024-06-01'
      AND timezone('UTC', sensed_time) < TIMESTAMP '2024-06-23'
      AND NOT list_bool_or(list_transform(samples, lambda x: x IS NOT NULL AND {_dec('x')} IS NULL))
),
vals AS (SELECT sensor_id, sensor_name, date_trunc('minute', sensed_time) AS sensed_time, unnest(ds) AS v FROM arrays)
SELECT sensor_id, sensor_name, sensed_time, {_mean()} AS avg, mn AS min, mx AS max
FROM (SELECT sensor_id, sensor_name, sensed_time, sum((v * 10000)::BIGINT) AS s, count(v) AS n,
             min(v) AS mn, max(v) AS mx FROM vals GROUP BY ALL)"""

_PACKED = f"""packed AS (
    SELECT sensor_id, sensor_name, date_trunc('minute', timezone('UTC', sample_time)) AS sensed_time,
           second(timezone('UTC', sample_time)) AS sec, value
    FROM second_samples
),
groups AS (
    SELECT sensor_id, sensor_name, sensed_time,
           bool_or(value IS NOT NULL AND {_dec('value')} IS NULL) AS bad
    FROM packed GROUP BY ALL
),
kept AS (
    SELECT p.sensor_id, p.sensor_name, p.sensed_time, p.sec, max(p.value) AS value
    FROM packed p JOIN groups g
      ON p.sensor_id = g.sensor_id AND p.sensor_name = g.sensor_name AND p.sensed_time = g.sensed_time
    WHERE NOT g.bad AND length(p.sensor_name) <= 16
      AND p.sensed_time >= TIMESTAMP '2024-06-01' AND p.sensed_time < TIMESTAMP '2024-06-23'
    GROUP BY ALL
),
minute_tier AS (
    SELECT sensor_id, sensor_name, sensed_time, {_mean()} AS avg, mn AS min, mx AS max
    FROM (SELECT sensor_id, sensor_name, sensed_time, sum(({_dec('value')} * 10000)::BIGINT) AS s,
                 count(value) AS n, min({_dec('value')}) AS mn, max({_dec('value')}) AS mx
          FROM kept GROUP BY ALL)
),
{_upper('hour_tier', 'minute_tier', "date_trunc('hour', sensed_time)")},
{_upper('day_tier', 'hour_tier', "date_trunc('day', sensed_time)")},
{_upper('week_tier', 'day_tier', _SUNDAY)}"""

SECOND_SAMPLES_TIERS = f"""WITH {_PACKED}
SELECT 'minute' AS tier, {_TIER_COLS} FROM minute_tier
UNION ALL SELECT 'hour', {_TIER_COLS} FROM hour_tier
UNION ALL SELECT 'day', {_TIER_COLS} FROM day_tier
UNION ALL SELECT 'week', {_TIER_COLS} FROM week_tier"""


def _csv_time(col: str) -> str:
    return (f"strftime({col}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({col}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00'")


_CSV_NAME = ("CASE WHEN contains(sensor_name, ',') OR contains(sensor_name, '\"') OR starts_with(sensor_name, ' ') "
             "OR ends_with(sensor_name, ' ') THEN '\"' || replace(sensor_name, '\"', '\"\"') || '\"' "
             "ELSE sensor_name END")

EXPORT_CSV = f"""WITH {_STORED}
SELECT concat_ws(',', CAST(sensor_id AS VARCHAR), {_CSV_NAME}, {_csv_time('sensed_time')},
                 {_csv_time('ingest_time')},
                 array_to_string(list_transform(ds, lambda d: coalesce(CAST(d AS VARCHAR), '')), ',')) AS line
FROM stored"""

COMPACTED_RAW = f"""WITH {_STORED}
SELECT CAST(sensed_time AS DATE) AS day, count(*)::BIGINT AS rows,
       CAST(sensed_time AS DATE) <= DATE '2024-06-10' AS compacted
FROM stored GROUP BY ALL"""

COMPACTED_TIERS = f"""WITH {_TIERS}
SELECT 'minute' AS tier, CAST(sensed_time AS DATE) AS start, count(*)::BIGINT AS rows,
       CAST(sensed_time AS DATE) <= DATE '2024-06-10' AS compacted FROM minute_tier GROUP BY ALL
UNION ALL SELECT 'hour', CAST(sensed_time AS DATE), count(*)::BIGINT,
       CAST(sensed_time AS DATE) <= DATE '2024-06-10' FROM hour_tier GROUP BY ALL
UNION ALL SELECT 'day', CAST(sensed_time AS DATE), count(*)::BIGINT,
       CAST(sensed_time AS DATE) <= DATE '2024-06-10' FROM day_tier GROUP BY ALL
UNION ALL SELECT 'week', CAST(sensed_time AS DATE), count(*)::BIGINT,
       CAST(sensed_time AS DATE) <= DATE '2024-05-05' FROM week_tier GROUP BY ALL"""

MINUTE_CURSOR_RUNS_COMPAT = f"""WITH {_STORED},
taken AS (
    SELECT *, CASE
        WHEN ingest_time <= TIMESTAMP '2024-06-01 00:00:05' AND date_trunc('minute', ingest_time) > TIMESTAMP '1901-10-10'
            THEN TIMESTAMP '2024-06-01 00:00:00'
        WHEN date_trunc('minute', ingest_time) > TIMESTAMP '2024-06-01 00:00:00'
             AND date_trunc('minute', ingest_time) <= TIMESTAMP '2024-06-18 23:59:00'
             AND ingest_time <= date_trunc('minute', ingest_time) + INTERVAL 5 SECOND
            THEN date_trunc('minute', ingest_time) END AS run
    FROM stored
),
vals AS (SELECT run, sensor_id, sensor_name, sensed_time, unnest(ds) AS v FROM taken WHERE run IS NOT NULL)
SELECT sensor_id, sensor_name, date_trunc('minute', sensed_time) AS sensed_time, {_mean()} AS avg, mn AS min, mx AS max
FROM (SELECT run, sensor_id, sensor_name, sensed_time, sum((v * 10000)::BIGINT) AS s, count(v) AS n,
             min(v) AS mn, max(v) AS mx FROM vals GROUP BY ALL)"""

_SPIKE_SAMPLES = f"""{_STORED},
samples AS (
    SELECT sensor_id, sensor_name, date_trunc('hour', sensed_time) AS hour,
           date_trunc('minute', sensed_time) + to_seconds(i) AS sample_time, v, (v * 10000)::BIGINT AS u
    FROM (SELECT sensor_id, sensor_name, sensed_time, unnest(ds) AS v, unnest(range(0, 60)) AS i FROM stored)
    WHERE v IS NOT NULL
)"""

# Medians of whole numbers are halves at most, which doubles hold exactly.
SPIKES = f"""WITH {_SPIKE_SAMPLES},
medians AS (SELECT *, median(u::DOUBLE) OVER (PARTITION BY sensor_id, sensor_name, hour) AS m FROM samples),
spreads AS (
    SELECT sensor_id, sensor_name, hour, median(abs(u - m)) AS spread, sum(abs(u - m)) AS total, count(*) AS n
    FROM medians GROUP BY ALL
)
SELECT DISTINCT sensor_id, sensor_name, sample_time, v AS value, (((m * 10)::BIGINT)::DECIMAL(18,0) * 0.00001)::DECIMAL(11,5) AS median
FROM medians JOIN spreads USING (sensor_id, sensor_name, hour)
WHERE CASE WHEN spread > 0 THEN abs(u - m) > 10 * spread ELSE abs(u - m) * n > 10 * total END"""

_CLEAN = (r"upper(regexp_replace(regexp_replace({x}, '^[\s\p{{Z}}\x{{85}}\x{{0B}}]+|[\s\p{{Z}}\x{{85}}\x{{0B}}]+$', '', 'g'), "
          r"'\p{{Pd}}', '-', 'g'))")

NAME_REPAIRS = f"""
WITH known AS (SELECT DISTINCT sensor_id, {_CLEAN.format(x='sensor_name')} AS known FROM sensor_master WHERE sensor_name IS NOT NULL),
sent AS (
    SELECT sensor_id, sensor_name, {_CLEAN.format(x='sensor_name')} AS clean, count(*)::BIGINT AS rows
    FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL
),
repaired AS (
    SELECT sensor_id, sensor_name, rows, CASE
        WHEN sensor_name IS NULL THEN (SELECT max(known) FROM known k WHERE k.sensor_id = s.sensor_id HAVING count(*) = 1)
        ELSE coalesce((SELECT max(known) FROM known k WHERE k.sensor_id = s.sensor_id AND known = clean),
                      (SELECT max_by(known, length(known)) FROM known k
                       WHERE k.sensor_id = s.sensor_id AND starts_with(clean, known || '-'))) END AS repaired_name
    FROM sent s
)
SELECT sensor_id, sensor_name, repaired_name, rows FROM repaired
WHERE repaired_name IS NOT NULL AND repaired_name IS DISTINCT FROM sensor_name"""
