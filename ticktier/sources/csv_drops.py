"""Loading CSV drop files (one sensor-hour per file, 64-column wide layout, no header).

Drop files arrive as lines in a table keyed by (file_name, line_number).  A file
may start with a header, end with an empty line, use CRLF endings or quote the
name; a file sent again loads like any other.  Headers and empty lines are passed
over.  A line that is cut short, or holds a field that can't be read, is
``malformed``; the rest go through the raw table's usual rules.  Samples are
rounded as they are written, without passing through binary fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktier.schema import KEY_COLUMNS, SAMPLE_COLUMNS, SECONDS
from ticktier.sources.ingest import DEFAULT_WINDOW, Loaded, PartitionWindow, key_rules_sql

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]X"
COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN"


def _fields(line: Column) -> Column:
    """The fields of a line: enclosing quotes go, doubled ones become one, and empty fields are null."""
    # Few lines have quotes; the others are spared the costlier pattern.
    parts = F.when(line.contains('"'), F.split(line, COMMA_OUTSIDE_QUOTES, -1)).otherwise(F.split(line, ",", -1))

    def value(field: Column) -> Column:
        quoted = field.rlike('(?s)^".*"$') & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(parts, value)


def load_lines(lines: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row for each data line, with its keys and ``samples``, or with ``reasons`` and the ``line`` as it came."""
    body = F.regexp_replace("line", r"\r\z", "")
    data = lines.select("file_name", "line_number", "line", _fields(body).alias("f"), (body != "").alias("_filled"))
    data = data.where(F.col("_filled") & ~F.coalesce(F.get("f", F.lit(0)) == "sensor_id", F.lit(False)))

    def field(i: int) -> Column:
        return F.get("f", F.lit(i))

    read = data.select(
        "file_name", "line_number", "line", "f",
        F.when(field(0).rlike(r"^[+-]?[0-9]+\z"), field(0).try_cast("long")).alias("sensor_id"),
        field(1).alias("sensor_name"),
        *[F.try_to_timestamp(field(i), F.lit(_TIME_FORMAT)).alias(KEY_COLUMNS[i]) for i in (2, 3)],
        F.slice("f", 5, SECONDS).alias("texts"),
    ).withColumn("values", F.transform("texts", lambda x: x.try_cast("decimal(10,4)")))
    unread = [field(i).isNotNull() & F.col(KEY_COLUMNS[i]).isNull() for i in (0, 2, 3)]
    no_number = F.exists("texts", lambda x: F.coalesce(~x.rlike(rf"^({NUMBER})\z"), F.lit(False)))
    malformed = (F.size("f") != len(KEY_COLUMNS) + SECONDS) | unread[0] | unread[1] | unread[2] | no_number
    beyond = F.exists(F.arrays_zip("texts", "values"), lambda p: p["texts"].isNotNull() & p["values"].isNull())
    rules = [(reason, F.expr(breach)) for reason, breach in key_rules_sql()] + [
        ("sample_out_of_range", beyond), ("outside_partitions", ~window.contains(F.col("sensed_time"))),
    ]
    broken = F.array_sort(F.array_compact(F.array(*[F.when(breach, reason) for reason, breach in rules])))
    judged = read.withColumn("reasons", F.when(malformed, F.array(F.lit("malformed"))).otherwise(broken))
    stored = F.size("reasons") == 0
    return judged.select(
        "file_name", "line_number", *[F.col(c) for c in KEY_COLUMNS], F.col("values").alias("samples"), "reasons", "line",
        stored.alias("stored"),
    )


def line_results(loaded: DataFrame) -> DataFrame:
    """What became of each data line: its row if it is stored, else the line and the reasons against it."""
    return loaded.select(
        "file_name", "line_number",
        *[F.when(F.col("stored"), F.col(c)).alias(c) for c in [*KEY_COLUMNS, "samples"]],
        "reasons", F.when(~F.col("stored"), F.col("line")).alias("line"),
    )


def ingest_csv_drops(lines: DataFrame, window: PartitionWindow = DEFAULT_WINDOW) -> Loaded:
    """Stored rows in the raw layout, and quarantined lines with their reasons and arrival time."""
    loaded = load_lines(lines, window)
    samples = [F.get("samples", F.lit(i)).alias(c) for i, c in enumerate(SAMPLE_COLUMNS)]
    malformed = F.array_contains("reasons", "malformed")
    return Loaded(
        loaded.where("stored").select(*KEY_COLUMNS, *samples),
        loaded.where("not stored").select(
            "file_name", "line_number", F.when(~malformed, F.col("ingest_time")).alias("ingest_time"), "reasons", "line"
        ),
    )
