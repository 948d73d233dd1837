"""Nearest neighbours by inner product, as a join of vector blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one
group: a tile of products between vectors rounded to eight bits.  What rounding
takes from each vector is known, which bounds the error of every product.  Only
pairs whose upper bound reaches the k-th best lower bound are computed again, in
double precision on the original vectors, so no true neighbour is lost.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktier.llm.tables import read_table

#: Vectors in a block of queries or candidates.
BLOCK = 4096
#: Queries of a block that are compared with a block of candidates at once.
QUERIES_AT_ONCE = 512
#: Pairs that are computed again at once.
PAIRS = 1 << 16
NEIGHBOURS = 20
QUERY_EVERY = 20


def is_usable(vector: Column) -> Column:
    """True for vectors without null, infinite or NaN components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit components, their scale, the length of the rounded vectors and of what rounding took."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    back = whole * scale[:, None]
    return whole, scale, np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def best_in_tile(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query of a block, some queries at a time to save memory."""
    parts = [queries.iloc[i : i + QUERIES_AT_ONCE] for i in range(0, len(queries), QUERIES_AT_ONCE)]
    return pd.concat([_best_of_rows(part, rows, k) for part in parts], ignore_index=True)


def _best_of_rows(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    q, c = (np.array(df["vector"].tolist(), dtype=np.float64) for df in (queries, rows))
    q_ids, c_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    (q8, q_scale, q_length, q_lost), (c8, c_scale, _, c_lost) = rounded(q), rounded(c)
    # Sums of eight-bit products are whole numbers that these floats hold exactly.
    exact = np.float32 if q.shape[1] * 127**2 < 1 << 24 else np.float64
    tile = (q8.astype(exact) @ c8.T.astype(exact)) * q_scale[:, None] * c_scale
    error = np.outer(q_length, c_lost) + np.outer(q_lost, np.linalg.norm(c, axis=1))
    error += 1e-6 * (np.abs(tile) + error)
    tile[q_ids[:, None] == c_ids] = -np.inf
    low = tile - error
    reach = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(q), -np.inf)
    pairs = np.argwhere((tile + error >= reach[:, None]) & (tile > -np.inf))
    scores = np.concatenate([
        (q[part[:, 0]] * c[part[:, 1]]).sum(axis=1) for part in np.split(pairs, range(PAIRS, len(pairs), PAIRS))
    ])
    found = []
    ends = np.searchsorted(pairs[:, 0], np.arange(len(q) + 1))
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        ranked = heapq.nsmallest(k, zip(-scores[a:b], c_ids[pairs[a:b, 1]], strict=True))
        found += [(q_ids[i], vec_id, -score) for score, vec_id in ranked]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, rows: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Equal scores go by the smaller id.  A query isn't its own neighbour.
    Vectors that are null or zero, or have null or non-finite components, take no
    part, and vectors are only compared with those of the same length.  A query
    id that repeats is asked once; repeated rows are each a neighbour.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & is_usable(F.col("vector"))).withColumn("size", F.size("vector"))

    queries, rows = usable(queries).dropDuplicates(["id"]), usable(rows)
    q_blocks, c_blocks = (-(-df.count() // BLOCK) or 1 for df in (queries, rows))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each vector in its own block, once for every block of the other side."""
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    tile = ["size", "q", "c"]
    left = dealt(queries, "q", q_blocks, "c", c_blocks).groupBy(*tile)
    right = dealt(rows, "c", c_blocks, "q", q_blocks).groupBy(*tile)

    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_tile(q, c, k)

    found = left.cogroup(right).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, searched among all."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(rows.where(F.col("vec_id") % QUERY_EVERY == 0), rows, NEIGHBOURS)
