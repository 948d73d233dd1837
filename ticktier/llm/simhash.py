"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is set if it is set in over half the hashes of a document's
word shingles.  Two documents are linked if their fingerprints differ in at most
``radius`` bits.  Links are found with a family of ``2**(radius + 1) - 1`` bit
masks: every bit position carries a vector of ``radius + 1`` bits, and mask ``v``
keeps the positions whose vector has an odd product with ``v``.  For any
``radius`` positions some ``v`` is orthogonal to all their vectors, so that mask
drops them all: each pair within the radius agrees under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.components import connected_components
from ticktier.llm.tables import beside_own_columns, read_table, stored

BITS = 64
#: Fingerprints that meet in one comparison; larger buckets are compared block by block.
BLOCK = 4096


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one drops any given ``radius`` positions."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def fingerprint(text: bytes | None, words_in_shingle: int) -> int:
    """SimHash of a text in UTF-8, lower-cased in A-Z, as an unsigned 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < words_in_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_in_shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, doc_id: str, text: str, words_in_shingle: int) -> DataFrame:
    """``doc_id``, the SimHash ``fp`` as a signed long, and a hash ``body`` of the text, of each row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_in_shingle) for t in texts], dtype="uint64").astype("int64")

    return df.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text).cast("binary")).alias("fp"), F.xxhash64(text).alias("body"))


def _link_within(fps: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Enough links between distinct unsigned fingerprints to join all that are connected within ``radius``."""
    links = []
    rest = fps
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            node, reached = reached[0], reached[1:]
            near = np.bitwise_count(rest ^ node) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), node), found))
                reached = np.concatenate([reached, found])
    return links


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``fp`` of ``nodes`` as all pairs within ``radius`` do.

    A bucket that holds more than ``BLOCK`` fingerprints is cut into blocks, and
    each pair of blocks is compared in a group of its own; no group grows with
    the data, and a group emits fewer links than it has members.
    """
    masks = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    ])
    keyed = nodes.select("fp", F.explode(masks).alias("bucket")).select("fp", "bucket.*")
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keyed = keyed.join(sizes, ["table", "key"]).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("long"))
    keyed = keyed.withColumn("block", F.pmod(F.xxhash64("fp"), F.col("blocks")))
    others = F.expr("if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1), b -> b != block))")
    cells = keyed.withColumn("other", F.explode(others)).select(
        "table", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "fp"
    )
    cell = ["table", "key", "i", "j"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last cell of a batch may go on in the next one
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            ids = frame[cell].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]).any(axis=1)]))
            held = frame.iloc[starts[-1] :]
            yield from linked(frame["fp"].to_numpy(), starts)
        if held is not None:
            yield from linked(np.append(held["fp"].to_numpy(), 0), np.array([0, len(held)]))

    def linked(fps: np.ndarray, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        fps = fps.astype("uint64")
        links = [x for a, b in zip(starts[:-1], starts[1:], strict=True) for x in _link_within(fps[a:b], radius)]
        if links:
            ends = {name: np.concatenate(side) for name, side in zip("ab", zip(*links, strict=True), strict=True)}
            yield pd.DataFrame(ends).astype("int64")

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(compare, "a long, b long")


def _grouped(df: DataFrame, doc_id: str, text: str, words_in_shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fp`` and ``body`` of each row, with its ``component`` and the smallest id in that."""
    prints = stored(fingerprints(df, doc_id, text, words_in_shingle), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    members = connected_components(near_links(nodes, radius))
    members = nodes.join(members, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    members = stored(members, "fingerprint-components")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(smallest, "component").select("fp", "component", "component_id"), "fp")


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", words_in_shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row for each row of ``df``: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    A null or empty text has fingerprint zero and is linked like any other;
    repeated rows appear as often as they came.  Equal fingerprints are one node,
    so exact copies cost nothing beyond a count.
    """
    return _grouped(df, doc_id, text, words_in_shingle, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, words_in_shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, in the columns they came with.

    Repeated rows are kept once.  Different texts under one id, or without an id,
    are documents of their own.
    """
    groups = _grouped(docs, "doc_id", "text", words_in_shingle, radius)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = firsts.groupBy("component").agg(F.min("body").alias("_first_body"), F.first("doc_id").alias("_first_id"))
    same = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_body") == F.col("_first_body"))
    return beside_own_columns(docs, ("doc_id", "text"), lambda rows: rows.withColumn("_body", F.xxhash64("text")).join(
        kept, same, "left_semi").dropDuplicates(["doc_id", "_body"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
