"""Tables that the corpus jobs read and the intermediate tables that they keep."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    This cuts the lineage: work behind ``df`` is done once, however often the
    result is read, and survives lost executors.  The files stay until whoever
    owns the shared folder clears it, since results are read from them lazily.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_own_columns(df: DataFrame, used: tuple[str, ...], job: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``job`` applied to ``df``, whose columns keep their names and values whatever helper columns the job makes.

    The job sees the columns ``used`` under their names and all others under names of
    their own.  ``added`` are what it adds, in place of columns of those names.
    """
    names = {c: c if c in used else f"_kept_{i}" for i, c in enumerate(df.columns) if c in used or c not in added}
    out = job(df.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return out.select(*[F.col(name).alias(c) for c, name in names.items() if c not in added], *added)
