"""Percentile tiers: median, 95th and 99th percentile per sensor and minute, hour, day and week.

Percentiles can't be averaged, so each tier stores a quantile sketch for every bucket
beside its number of samples.  Sketches merge: an upper tier is built from the tier
below, without the raw rows, and a busy sensor is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktier.functions.numeric import units
from ticktier.functions.timefn import bucket_start
from ticktier.operators.rollup import sample_rows, tier_label
from ticktier.schema import SERIES

#: Size of a sketch.  Buckets of fewer samples are exact; in larger ones, ranks are off by 0.001 at most in nearly all cases.
SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def minute_sketches(readings: DataFrame) -> DataFrame:
    """Number of samples and sketch of each series and minute that holds a row; the sketch is null without samples."""
    rows = sample_rows(readings, bucket_start(F.col("sensed_time"), "minute"))
    sketch = F.kll_sketch_agg_bigint(units("_v"), SKETCH_SIZE)
    return _without_empty(rows.groupBy(*SERIES, "sensed_time").agg(F.count("_v").alias("samples"), sketch.alias("sketch")))


def merged_sketches(lower: DataFrame, tier: str) -> DataFrame:
    """The sketches of ``tier`` from those of the tier below; weeks start on Sunday."""
    labelled = lower.withColumn("sensed_time", tier_label(tier, F.col("sensed_time")))
    sketch = F.kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    return _without_empty(labelled.groupBy(*SERIES, "sensed_time").agg(F.sum("samples").alias("samples"), sketch.alias("sketch")))


def _without_empty(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("sketch", F.when(F.col("samples") > 0, F.col("sketch")))


def percentiles(sketches: DataFrame) -> DataFrame:
    """Stored sketches as percentile columns, null where there are no samples."""
    values = [
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(18,0)") * F.expr("0.0001BD")).cast("decimal(10,4)").alias(name)
        for name, q in QUANTILES.items()
    ]
    return sketches.select(*SERIES, "sensed_time", "samples", *values)
