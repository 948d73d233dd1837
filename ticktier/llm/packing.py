"""Best-fit packing of tokenized documents into training sequences.

Planning works on a histogram of piece lengths, which has at most as many rows
as a sequence has tokens, however many documents there are.  Best fit,
longest first, is carried out on those counts and yields runs of equal slots.
Each piece then takes the slot with its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticktier.llm.tables import beside_own_columns, read_table, stored
from ticktier.llm.vocabularies import vocabulary_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000
#: Rows of one length that are ranked together in a task.
RANK_ROWS = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


#: How byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Below this character all versions of Unicode agree on what is a letter.
SETTLED = "\u0530"


def merge_ranks(spec: str) -> dict[bytes, int] | None:
    """The vocabulary as ranks of byte strings; None if its merges aren't in the order of their ids."""
    model = json.loads(spec)["model"]
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        return None
    return {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if i < 256 + len(merged)}


class ByteLevelEncoder:
    """Token ids of whole texts, with each word encoded once.

    Byte-level vocabularies never join characters across a space that follows a
    letter or sign, so a text splits there and equal words share their ids.
    Texts in which a space follows other white space, or that hold the text of a
    special token, are encoded whole.  Single words in common alphabets go
    through the same merges in a library that is quicker with short strings.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        ranks = merge_ranks(spec)
        self.short = ranks and tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def splits(self, text: str) -> bool:
        return not (re.search(r"\s ", text) or any(s in text for s in self.special))

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``."""
        if not self.splits(text):
            return self.ids([text])[0]
        words = text.split(" ")
        words[1:] = [" " + w for w in words[1:]]
        missing = list(set(words).difference(self.known))
        if missing:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                missing = list(set(words))
            quick = [w for w in missing if self.short and max(w, default="") < SETTLED]
            self.known.update((w, array("I", self.short.encode_ordinary(w)).tobytes()) for w in quick)
            others = [w for w in missing if w not in self.known]
            if others:
                self.known.update(zip(others, self.ids(others), strict=True))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(spec: str) -> ByteLevelEncoder:
    """One encoder for each worker process, with the words it has met."""
    return ByteLevelEncoder(spec)


def cut(ids: bytes, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Number, start and ids of the pieces of a document; all but the first are ``size`` tokens long."""
    total = len(ids) // 4
    first = (total - 1) % size + 1
    start, end, piece = 0, first, 0
    while start < total:
        yield piece, start, ids[4 * start : 4 * end]
        start, end, piece = end, end + size, piece + 1


def tokenized_pieces(df: DataFrame, spec: str, doc_id: str = "doc_id", text: str = "text",
                     size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's token ids and ``end_id``, in pieces of at most ``size`` tokens.

    ``spec`` is the content of a byte-level tokenizer file.  A null text counts
    as empty and gives one piece that holds ``end_id`` alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(spec), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for piece, start, ids in cut(encoder.encode(body.as_py() or "") + end, size):
                    rows.append((doc, piece, start, len(ids) // 4, ids))
                    held += len(ids)
                    if held > 1 << 24:
                        yield as_batch(rows)
                        rows, held = [], 0
            if rows:
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return df.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pieces, PIECES)


def plan_slots(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts: runs of (length, first rank, count, first sequence, offset).

    The pieces of a run take sequences in turn, each at the same offset.  Open
    sequences are kept by free room, as runs, so the work depends on the number
    of different lengths and not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                room = size
                needed = -(-left // (size // length))
                free[size] = [(opened, needed)]
                opened += needed
            first, count = free[room].pop()
            fit = room // length
            filled, each = (min(count, left // fit), fit) if left >= fit else (1, left)
            for k in range(each):
                runs.append((length, rank, filled, first, size - room + k * length))
                rank += filled
            left -= filled * each
            if count > filled:
                free[room].append((first + filled, count - filled))
            if room > each * length:
                free.setdefault(room - each * length, []).append((first, filled))
            if not free[room]:
                del free[room]
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each takes, in as few sequences as best fit needs.

    Needs a column ``length`` (1 to ``size``).  All columns pass through, but for
    the two, which are replaced; token ids and the like are shuffled once, when
    the places are known.  Repeated rows take a slot each.  Offsets within a
    sequence have no gaps.
    """
    return beside_own_columns(pieces, ("length",), lambda rows: _packed(rows, size), ("sequence_id", "offset"))


def _packed(pieces: DataFrame, size: int) -> DataFrame:
    spark = pieces.sparkSession
    others = pieces.columns
    pieces = stored(pieces.select(*others, F.monotonically_increasing_id().alias("_row")), "pieces")
    # Rows of one length are ranked in chunks, each from where the chunks before it end.
    chunks = max(1, pieces.count() // RANK_ROWS)
    chunked = pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(chunks)).alias("chunk"))
    counts = stored(chunked.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("length", "chunk").orderBy("_row")
    ranked = chunked.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "chunk"])
    ranked = ranked.select("_row", "length", (F.col("rank") + F.col("start")).alias("rank"))

    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # size rows at most
    runs = [
        (length, rank + i, min(RANK_ROWS, count - i), first + i, offset)
        for length, rank, count, first, offset in plan_slots(histogram, size)
        for i in range(0, count, RANK_ROWS)
    ]
    plan = spark.createDataFrame(runs, "length long, start long, n long, first long, offset long")
    slots = plan.withColumn("i", F.explode(F.expr("sequence(0L, n - 1)"))).select(
        "length", (F.col("start") + F.col("i")).alias("rank"), (F.col("first") + F.col("i")).alias("sequence_id"), "offset"
    )
    taken = ranked.join(slots, ["length", "rank"]).select("_row", "sequence_id", "offset")
    return pieces.join(taken, "_row").select(*others, "sequence_id", "offset")


def tokenizer_spec(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level vocabulary of the folder in TOKENIZER_DIR."""
    with open(path or vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def training_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All of ``docs`` as packed pieces with their token ids (little-endian unsigned 32-bit numbers)."""
    return pack(tokenized_pieces(docs, tokenizer_spec(tokenizer)))


def document_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document go, with a checksum in place of their ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = tokenized_pieces(docs, tokenizer_spec())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
