"""Ranked lexical search: the best documents for each query text, found without scoring them all.

The terms of a query have posting lists: the documents that hold a term, in order
of their ids, and what the term adds to each one's score, its impact.  A sparse table per
list answers at once where the largest impact between two documents lies.  The
answers of all the query's lists add up to a bound for any document in between.
The search takes the intervals of documents with the highest bounds first, scores
the document with the largest single impact in each, and goes on with what lies left
and right of it, until no bound reaches the k-th best score.

Documents are searched in slices of bounded size, side by side; the best of every
slice are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktier.llm.tables import read_table, stored

#: Bytes of query texts that are searched for in one pass over the documents; more take more passes.
QUERY_BYTES = 16 << 20
#: Postings in a slice of documents.
SLICE = 1 << 21
#: Intervals that are split at once.
AT_ONCE = 64
BEST = 10
#: Share of a document's length, against the average one, in the weight of a term's repeats (percent).
LENGTH_PERCENT = 75

#: Bytes that end a term become spaces: all of ASCII but digits and letters.  A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _postings(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document that has terms: its id, their number, and which of the vocabulary it holds how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in batches:
            ids, lengths, found, counts = [], [], [], []
            for doc, body in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = terms(body.as_py())
                if words:
                    held = Counter(words)
                    shared = known & held.keys()
                    ids.append(doc)
                    lengths.append(len(words))
                    found.append([vocabulary[w] for w in shared])
                    counts.append([held[w] for w in shared])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(index, "doc_id long, length long, terms array<int>, counts array<long>")


class Slice:
    """Posting lists of some documents, one after the other, with a sparse table for the largest impact in any range."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int):
        order = np.lexsort((doc, term))
        self.n_docs = n_docs
        self.place = term[order].astype(np.int64) * n_docs + doc[order]
        self.impact = np.append(impact[order], 0)
        longest = int(np.bincount(term).max()) if len(term) else 0
        #: table[j][i]: where the largest impact from place i up to place i + 2**j lies.
        self.table = [np.arange(len(term) + 1, dtype=np.int32)]
        while 2 ** len(self.table) <= longest:
            one, width = self.table[-1], 2 ** (len(self.table) - 1)
            other = np.concatenate([one[width:], np.full(min(width, len(one)), len(term), dtype=np.int32)])
            self.table.append(np.where(self.impact[other] > self.impact[one], other, one))
        self.table = np.array(self.table)

    def _largest(self, begin: np.ndarray, end: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the largest impact of each range lies, and what it adds to a score; 0 for empty ranges."""
        level = np.frexp(np.maximum(end - begin, 1))[1] - 1
        one, other = self.table[level, begin], self.table[level, np.maximum(end - (1 << level), 0)]
        where = np.where(self.impact[other] > self.impact[one], other, one)
        return where, np.where(end > begin, self.impact[where] * times, 0)

    def best(self, query: np.ndarray, times: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best documents (score, document) for terms that the query holds ``times``; ties to the first."""
        starts = query.astype(np.int64) * self.n_docs
        begin, end = (np.searchsorted(self.place, s)[None, :] for s in (starts, starts + self.n_docs))
        where, adds = self._largest(begin, end, times)
        bound, found, least = adds.sum(axis=1), [], 1
        while True:
            open_ = bound >= least
            begin, end, where, adds, bound = (x[open_] for x in (begin, end, where, adds, bound))
            if not len(bound):
                return [(score, -doc) for score, doc in found]
            chosen = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            split = self.place[where[chosen, adds[chosen].argmax(axis=1)]] % self.n_docs
            targets = starts + split[:, None]
            at = np.searchsorted(self.place, targets)
            held = self.place[np.minimum(at, len(self.place) - 1)] == targets
            scores = np.where(held, self.impact[at] * times, 0).sum(axis=1)
            found = sorted([*found, *zip(scores.tolist(), (-split).tolist(), strict=True)], reverse=True)[:k]
            least = max(1, found[-1][0]) if len(found) == k else 1
            new_begin, new_end = np.concatenate([begin[chosen], at + held]), np.concatenate([at, end[chosen]])
            new_where, new_adds = self._largest(new_begin, new_end, times)
            rest = np.ones(len(bound), dtype=bool)
            rest[chosen] = False
            begin, end, where, adds, bound = (
                np.concatenate([old[rest], new]) for old, new in
                ((begin, new_begin), (end, new_end), (where, new_where), (adds, new_adds), (bound, new_adds.sum(axis=1)))
            )


def _slices(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[pa.Array, Slice]]:
    """The documents of a task in slices, each with their ids, in order."""

    def built(held: list[pa.RecordBatch]) -> tuple[pa.Array, Slice]:
        table = pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
        lists = table["terms"].combine_chunks()
        doc = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        term, count = lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy()
        longer = 100 - LENGTH_PERCENT + LENGTH_PERCENT * table["length"].to_numpy() * n_docs // n_terms
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * longer[doc]))
        return table["doc_id"].combine_chunks(), Slice(term, doc, impact, len(table))

    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch["terms"].flatten())
        if postings >= SLICE:
            yield built(held)
            held, postings = [], 0
    if postings:
        yield built(held)


def _search_block(block: list, docs: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """The best documents of every slice for each query (id, text) of a block."""
    counted = [(query_id, Counter(terms(bytes(body)))) for query_id, body in block]
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, held in counted for term in held}))}
    queries = [
        (i, np.array([vocabulary[t] for t in held], dtype=np.int32), np.array(list(held.values()), dtype=np.int64))
        for i, (_, held) in enumerate(counted) if held
    ]
    postings = stored(_postings(docs, doc_id, text, vocabulary), "postings")
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row for each term of the queries.
    frequencies = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, frequency in frequencies:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, documents in _slices(batches, weights, n_docs, n_terms):
            found = [(query, doc, score) for query, held, times in queries for score, doc in documents.best(held, times, k)]
            query, doc, score = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), ids.take(pa.array(doc, pa.int64())), pa.array(score, pa.int64())],
                ["query", "doc_id", "score"],
            )

    found = postings.mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(counted)], "query int, query_id long")
    return best.join(names, "query").select("query_id", "rank", "doc_id", "score")


def search(queries: DataFrame, docs: DataFrame, k: int = BEST, query_id: str = "item_id", doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, lower-cased in A-Z.
    Rare terms weigh more, repeats in a document less and less, the more so in
    long ones.  Equal scores go by the smaller ``doc_id``, null last.  Texts that are
    null or have no terms find nothing and aren't found.  A query row that repeats
    is answered once, different texts under one id each; document rows that repeat
    are documents of their own.
    """
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(text).cast("binary").alias("body"))
    asked = asked.where(F.col("body").isNotNull()).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    blocks = 1 + size // QUERY_BYTES
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", "body"), F.lit(blocks)))
    out = None
    for block in range(blocks):
        rows = asked.where(F.col("block") == block).orderBy("id", "body").drop("block").collect()
        best = _search_block(rows, docs, k, doc_id, text)
        out = best if out is None else out.unionByName(best)
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = search(read_table(spark, tables_dir, "benchmark").select("item_id", "text"), docs)
    return found.withColumnRenamed("query_id", "item_id")


#: The same ranking by scoring every document, for DuckDB; tests compare the search with it.
RANKED_BY_FULL_SCORING = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, term, count(*) AS times FROM (
        SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM benchmark) GROUP BY ALL
), lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms WHERE term IN (SELECT term FROM item_terms) GROUP BY ALL),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, CAST(sum(times * w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms)))) AS BIGINT) AS score
    FROM item_terms JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
