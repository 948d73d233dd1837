"""Largest-Triangle-Three-Buckets downsampling of many series at once.

Every series (a group of ``keys``) is reduced to ``threshold`` of its own points
while keeping its visual shape (Steinarsson, *Downsampling Time Series for Visual
Representation*, 2013).  Points sort by ``(x, y)``; with 1-based positions, ``n``
points, ``T = threshold`` and ``w = (n - 2) / (T - 2)`` in double precision, the
published algorithm outputs point 1, then for each bucket ``i = 0 .. T-3`` the
candidate of positions ``floor(i*w)+2 .. floor((i+1)*w)+1`` that maximises the
triangle area with the previous output ``A`` and the mean ``C`` of the next
bucket (positions ``floor((i+1)*w)+2 .. min(floor((i+2)*w)+1, n)``), ties to the
earliest, and finally point ``n``.  ``compat=True`` uses the as-written
bounds, shifted one position down, which can repeat point 1 and never picks
point ``n - 1``; it refuses series of ``T`` points or fewer.

Plan: one shuffle by series and one sort, of whole runs of points where the input has
them.  Each task then passes over its series in order and holds no more of one than the
two buckets that a choice needs, and the runs that overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))  # NaN is above infinity


class _Series:
    """Chooses the points of one series of ``n`` points, which come in order and in any portions."""

    def __init__(self, n: int, threshold: int, offset: int):
        self.n, self.seen, self.turn = n, 0, 0
        self.chosen_x: list[float] = []
        self.chosen_y: list[float] = []
        self.waiting = self.open = (np.zeros(0), np.zeros(0))
        self.bounds = None
        if n > threshold:
            # How many points lie before each bucket, and before the end of the last.
            bounds = np.floor(np.arange(threshold) * ((n - 2) / (threshold - 2))).astype(np.int64) + offset
            self.bounds = np.minimum(bounds, n - 1 + offset).tolist()

    def add(self, x: np.ndarray, y: np.ndarray, below: float) -> bool:
        """Take more points; what comes later has no ``x`` less than ``below``.  True when the series is complete."""
        self.seen += len(x)
        if len(self.waiting[0]):
            x, y = np.concatenate([self.waiting[0], x]), np.concatenate([self.waiting[1], y])
        if not (x[1:] > x[:-1]).all():
            order = np.lexsort((y, x))
            x, y = x[order], y[order]
        if self.seen < self.n:
            ready = int(np.searchsorted(x, below))
            self.waiting = x[ready:], y[ready:]
            x, y = x[:ready], y[:ready]
        if len(x):
            self.choose(x, y)
        return self.seen == self.n

    def choose(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose as far as the points in order go."""
        if self.bounds is None:
            self.chosen_x += x.tolist()
            self.chosen_y += y.tolist()
            return
        if len(self.open[0]):
            x, y = np.concatenate([self.open[0], x]), np.concatenate([self.open[1], y])
        if not self.chosen_x:
            self.chosen_x.append(float(x[0]))
            self.chosen_y.append(float(y[0]))
            self.before = 0
        bounds, before, ax, ay = self.bounds, self.before, self.chosen_x[-1], self.chosen_y[-1]
        while self.turn < len(bounds) - 2 and bounds[self.turn + 2] <= before + len(x):
            start, middle, end = (b - before for b in bounds[self.turn : self.turn + 3])
            # Running sums add in the order of the points; a plain sum wouldn't.
            cx, cy = float(x[middle:end].cumsum()[-1]) / (end - middle), float(y[middle:end].cumsum()[-1]) / (end - middle)
            px, py = x[start:middle], y[start:middle]
            best = start + int(np.abs((ax - cx) * (py - ay) - (ax - px) * (cy - ay)).argmax())
            ax, ay = float(x[best]), float(y[best])
            self.chosen_x.append(ax)
            self.chosen_y.append(ay)
            self.turn += 1
        if before + len(x) == self.n:
            self.chosen_x.append(float(x[-1]))
            self.chosen_y.append(float(y[-1]))
        done = max(min(bounds[self.turn] - before, len(x)), 0)
        self.open, self.before = (x[done:], y[done:]), before + done


def _charts(batches: Iterator[pa.RecordBatch], keys: int, threshold: int, compat: bool) -> Iterator[pa.RecordBatch]:
    """The chosen points of each series; rows are ``keys``, first x, run of y, points of the series, and whether it begins."""
    series = None
    for batch in batches:
        first, runs, sizes, begins = (batch.column(keys + i) for i in range(4))
        first, lengths = first.to_numpy(), runs.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)
        x = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths))
        y = runs.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        there = np.isfinite(y)
        x, y, row = x[there], y[there], row[there]
        starts = np.flatnonzero(begins.to_numpy(zero_copy_only=False))
        cuts = np.unique(np.concatenate([[0], starts, [len(lengths)]]))
        places, done = np.searchsorted(row, cuts), []
        for i, at in enumerate(cuts[:-1]):
            if begins[at].as_py():
                series = _Series(sizes[at].as_py(), threshold, 0 if compat else 1)
            a, b = places[i], places[i + 1]
            if a < b and series.add(x[a:b], y[a:b], first[cuts[i + 1] - 1]) and (series.bounds or not compat):
                done.append((at, series.chosen_x, series.chosen_y))
        if done:
            counts = [len(xs) for _, xs, _ in done]
            of = pa.array(np.repeat([at for at, _, _ in done], counts))
            position = np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in counts])
            chosen = [pa.array(np.concatenate([d[i] for d in done])) for i in (1, 2)]
            columns = [*(batch.column(i).take(of) for i in range(keys)), pa.array(position), *chosen]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:keys], "position", "x", "y"])


def refused_series(points: DataFrame, keys: list[str], threshold: int = 100) -> DataFrame:
    """The series that ``compat=True`` refuses, with their number of ``points``."""
    sizes = points.where(_finite(F.col("x")) & _finite(F.col("y"))).groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))
    return sizes.where(F.col("points") <= threshold)


def lttb(points: DataFrame, keys: list[str], threshold: int = 100, compat: bool = False) -> DataFrame:
    """Downsample every series of ``points`` (``keys`` + ``x``, ``y``) to ``threshold`` points.

    ``y`` may also be an array: a run of points at ``x``, ``x + 1`` and so on.
    Returns ``keys``, ``position`` (1-based output order), ``x`` and ``y``.  Points
    with a NULL, NaN or infinite coordinate are dropped first.  By default a
    series of at most ``threshold`` points is returned whole; ``compat=True``
    gives no rows for it (see :func:`refused_series`).
    """
    if threshold <= 2:
        raise ValueError("threshold must be greater than 2")
    x, y = F.col("x").cast("double"), F.col("y")
    if isinstance(points.schema["y"].dataType, T.ArrayType):
        runs = points.where(y.isNotNull())
    else:
        runs, y = points.where(_finite(y)), F.array(y)
    runs = runs.where(_finite(x)).select(*keys, x.alias("x"), y.cast("array<double>").alias("y"))
    in_order = Window.partitionBy(*keys).orderBy("x")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = runs.withColumn("_held", F.size(F.filter("y", _finite))).select(
        *keys, "x", "y", F.sum("_held").over(whole).alias("_n"), (F.row_number().over(in_order) == 1).alias("_begins")
    )
    of_keys = [T.StructField(k, points.schema[k].dataType) for k in keys]
    chart = T.StructType([*of_keys, T.StructField("position", T.IntegerType()), *(T.StructField(c, T.DoubleType()) for c in "xy")])

    def charts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _charts(batches, len(keys), threshold, compat)

    return runs.sortWithinPartitions(*keys, "x").mapInArrow(charts, chart)
