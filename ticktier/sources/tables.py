"""Readers for the landed feed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktier.schema import INPUT_SCHEMAS


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed feed (``readings``, ``array_readings``, ...) from ``tables_dir``.

    The schema is fixed rather than inferred, so a file with drifting types fails
    loudly instead of silently changing the rollups.
    """
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
