"""Column layouts shared by every feed, table and tier."""

from __future__ import annotations

from pyspark.sql import types as T

SECONDS = 60
SAMPLE_COLUMNS = [f"sec_{i:02d}" for i in range(SECONDS)]
KEY_COLUMNS = ["sensor_id", "sensor_name", "sensed_time", "ingest_time"]
SERIES = ["sensor_id", "sensor_name"]
MEASURES = ["avg", "min", "max"]
TIER_COLUMNS = ["sensor_id", "sensor_name", "sensed_time", "avg", "min", "max"]
TIERS = ["minute", "hour", "day", "week"]

# Stored samples and tier measures are numeric(10,4): at most 999999.9999 in magnitude.
SAMPLE_TYPE = T.DecimalType(10, 4)
MAX_NAME_LENGTH = 16

_KEY_FIELDS = [
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sensed_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
]

READINGS = T.StructType(_KEY_FIELDS + [T.StructField(c, T.DoubleType()) for c in SAMPLE_COLUMNS])
#: Rows that the raw table doesn't accept, and why.
QUARANTINE = T.StructType(list(READINGS.fields) + [T.StructField("reasons", T.ArrayType(T.StringType()))])
ARRAY_READINGS = T.StructType(_KEY_FIELDS + [T.StructField("samples", T.ArrayType(T.DoubleType()))])
SECOND_SAMPLES = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sample_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)
CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
SENSOR_MASTER = T.StructType(
    [T.StructField("sensor_id", T.LongType()), T.StructField("sensor_name", T.StringType())]
)

# The raw table as stored: validated keys and samples coerced to numeric(10,4).
STORED_READINGS = T.StructType(_KEY_FIELDS + [T.StructField(c, SAMPLE_TYPE) for c in SAMPLE_COLUMNS])

TIER = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sensed_time", T.TimestampType()),
        T.StructField("avg", SAMPLE_TYPE),
        T.StructField("min", SAMPLE_TYPE),
        T.StructField("max", SAMPLE_TYPE),
    ]
)

INPUT_SCHEMAS = {
    "readings": READINGS,
    "array_readings": ARRAY_READINGS,
    "second_samples": SECOND_SAMPLES,
    "csv_lines": CSV_LINES,
    "sensor_master": SENSOR_MASTER,
}
