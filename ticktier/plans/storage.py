"""Time-partitioned Parquet: single folders, and data sets that grow and change by whole folders.

A :class:`Dataset` is a folder of Parquet folders, one for each write job::

    generation=00000012-add-<tag>/day=2024-06-05/part-....parquet

Spark marks a folder that a job completed with ``_SUCCESS``; readers pass over the
others, and a retry writes the same folder again.  A generation adds rows, or sets the
partitions that it holds: a partition consists of the newest generation that set it and
of what was added since.  Older folders stay for readers that still use them, until the
owner of the storage clears them.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktier.functions.timefn import utc

PARTITION_UNITS = ("hour", "day", "week")
_TEXT = {"hour": "yyyy-MM-dd'T'HH", "day": "yyyy-MM-dd", "week": "yyyy-MM-dd"}


def partition_value(unit: str, col: Column) -> Column:
    """Partition key of a timestamp: its UTC hour (timestamp), day (date) or Sunday week (date)."""
    if unit == "hour":
        return F.date_trunc("hour", col)
    if unit == "day":
        return F.to_date(col)
    if unit == "week":
        return F.date_sub(F.to_date(col), F.dayofweek(col) - 1)
    raise ValueError(f"unit must be one of {PARTITION_UNITS}")


def partition_text(unit: str, col: Column) -> Column:
    """The partition key as text, ``2024-06-05`` or ``2024-06-05T13``, which no process clock can shift."""
    return F.date_format(partition_value(unit, col), _TEXT[unit])


def enclosing(unit: str, part: str) -> str:
    """The partition of ``unit`` that holds the partition ``part`` of the same or a finer unit."""
    if unit == "hour":
        return part
    day = dt.date.fromisoformat(part[:10])
    return str(day - dt.timedelta(days=day.isoweekday() % 7) if unit == "week" else day)


def partition_type(unit: str) -> T.DataType:
    return T.TimestampType() if unit == "hour" else T.DateType()


def write_partitioned(df: DataFrame, path: str, unit: str = "day", column: str = "sensed_time",
                      compression: str = "snappy", sort_by: list[str] | None = None,
                      bloom_columns: list[str] | None = None, rebalance: bool = True) -> None:
    """Write ``df`` to the new folder ``path``, partitioned by the ``unit`` of ``column``.

    A rebalance on the partition column lets adaptive execution size the write
    tasks: small partitions are packed into one file, and a skewed partition (a
    busy day, a chatty sensor) is split over several tasks instead of one.
    ``bloom_columns`` get Parquet Bloom filters, so equality lookups skip row
    groups that cannot hold the value.
    """
    out = df.withColumn(unit, partition_value(unit, F.col(column)))
    if rebalance:
        out = out.hint("rebalance", unit)
    if sort_by:
        out = out.sortWithinPartitions(unit, *sort_by)
    writer = out.write.option("compression", compression)
    for c in bloom_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.partitionBy(unit).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, unit: str = "day",
                     start: dt.datetime | None = None, end: dt.datetime | None = None,
                     column: str = "sensed_time", keep_partition: bool = False) -> DataFrame:
    """Read a partitioned folder back, pruning partitions to ``[start, end)`` of ``column``."""
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField(unit, partition_type(unit))])).parquet(path)
    if start is not None:
        df = df.where((F.col(unit) >= partition_value(unit, utc(start))) & (F.col(column) >= utc(start)))
    if end is not None:
        last = partition_value(unit, utc(end))
        bound = F.col(unit) < last if _on_boundary(unit, end) else F.col(unit) <= last
        df = df.where(bound & (F.col(column) < utc(end)))
    return df if keep_partition else df.drop(unit)


def _on_boundary(unit: str, t: dt.datetime) -> bool:
    """True when ``t`` is the first instant of a partition, so that partition lies past ``[.., t)``."""
    midnight = t.hour == 0 and t.minute == 0 and t.second == 0 and t.microsecond == 0
    if unit == "hour":
        return t.minute == 0 and t.second == 0 and t.microsecond == 0
    if unit == "day":
        return midnight
    return midnight and t.isoweekday() == 7


@cache
def _hadoop(jvm) -> tuple:
    """The classes that list files; looking them up by name takes longer than a listing."""
    return jvm.org.apache.spark.deploy.SparkHadoopUtil, jvm.org.apache.hadoop.fs.Path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a pattern, in order."""
    util, path = _hadoop(spark.sparkContext._jvm)
    found = util.get().globPath(path(pattern))
    # As one text: a call for each path would take longer than the listing.
    return sorted(found.mkString("\n").split("\n")) if found.size() else []


#: Signs of a partition pattern, as a regular expression has them.
_PATTERN = str.maketrans({"*": "[^/]*", "{": "(", "}": ")", ",": "|"})


@dataclass(frozen=True)
class Dataset:
    """Rows of ``schema`` below ``path``, partitioned by the text columns ``by``, for one writer and any readers."""

    spark: SparkSession
    path: str
    schema: T.StructType
    by: tuple[str, ...]
    #: Partition folders of the complete generations seen so far; these never change.
    known: dict[str, list[str]] = field(default_factory=dict, repr=False, compare=False)

    def _folders(self) -> dict[str, list[str]]:
        """Partition folders of each complete generation, oldest first.  Only new generations are looked into."""
        names = [p.rsplit("/", 1)[1] for p in glob(self.spark, f"{self.path}/generation=*")]
        new = ",".join(name for name in names if name not in self.known)
        if new:
            complete = {p.split("/")[-2]: [] for p in glob(self.spark, f"{self.path}/{{{new}}}/_SUCCESS")}
            for folder in glob(self.spark, f"{self.path}/{{{new}}}/{'/'.join(f'{c}=*' for c in self.by)}"):
                name = folder.split("/")[-1 - len(self.by)]
                if name in complete:
                    complete[name].append(folder)
            self.known.update(complete)
        return {name: self.known[name] for name in names if name in self.known}

    def generations(self) -> list[str]:
        """Names of the complete generations, oldest first."""
        return list(self._folders())

    def write(self, df: DataFrame, tag: str, adds: bool = False, sort_by: tuple[str, ...] = (), compression: str = "snappy",
              rebalance: bool = True) -> None:
        """Write ``df``, which has the columns ``by`` too, as the next generation, unless there is one of that ``tag``.

        The rebalance lets adaptive execution size the files and split busy partitions.
        """
        done = self.generations()
        if any(name.split("-", 2)[2] == tag for name in done):
            return
        number = int(done[-1].split("=")[1].split("-")[0]) + 1 if done else 1
        columns = [f.name for f in self.schema.fields if f.name in df.columns]
        df = df.select(*columns, *self.by)
        df = df.hint("rebalance", *self.by) if rebalance else df
        df = df.sortWithinPartitions(*self.by, *sort_by) if sort_by else df
        name = f"generation={number:08d}-{'add' if adds else 'set'}-{tag}"
        df.write.mode("overwrite").option("compression", compression).partitionBy(*self.by).parquet(f"{self.path}/{name}")

    def partitions(self, pattern: str | None = None) -> dict[str, list[str]]:
        """The folders that each partition consists of; ``pattern`` picks partitions, such as ``day=2024-06-*`` or ``day={a,b}``."""
        wanted = re.compile((pattern or "*" + "/*" * (len(self.by) - 1)).translate(_PATTERN))
        found = {}
        for generation, folders in self._folders().items():
            for folder in folders:
                key = folder.split(f"/{generation}/", 1)[1]
                if wanted.fullmatch(key):
                    found[key] = [*found.get(key, []), folder] if "-add-" in generation else [folder]
        return found

    def read(self, pattern: str | None = None, folders: list[str] | None = None) -> DataFrame:
        """The rows of all partitions, or of those picked, with the columns ``by``."""
        if folders is None:
            folders = [f for held in self.partitions(pattern).values() for f in held]
        schema = T.StructType([*self.schema.fields, *(T.StructField(c, T.StringType()) for c in self.by)])
        if not folders:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("generation", T.StringType())]))
        return df.option("basePath", self.path).parquet(*folders).drop("generation")

    def written(self, tag: str) -> DataFrame:
        """The rows that the write of that ``tag`` brought."""
        return self.read(folders=glob(self.spark, f"{self.path}/generation=*-{tag}/{'/'.join(f'{c}=*' for c in self.by)}"))
