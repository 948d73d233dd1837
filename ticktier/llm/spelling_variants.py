"""Groups of spelling variants: words that one inserted, deleted or replaced letter turns into a commoner word.

Two words one edit apart share all their letter pairs but the few that the edit
touches.  Each word is therefore looked up by two *pivots*: disjoint pairs of
letters, chosen by dynamic programming for the smallest summed frequency among
the word's rarest three.  An edit spares at least one pivot.  Of any two words, the
one whose rarest pairs are rarer has its pivots among the other's rarest pairs, so
that each word is indexed by those few alone.

Positions narrow the search: a spared pivot moves by no more than the edit, and the
letters on the far side of it are untouched.  What lies on the edited side is cut
into ``PARTS`` parts, of which the edit changes one; an index key holds the rest.
Candidates are verified by edit distance.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.tables import read_table, stored

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
#: How much commoner a word's form must be.
FORM_FACTOR = 10
#: Parts of a word's edited side; more parts give more index keys and fewer false candidates.
PARTS = 3
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Of 31 checksums of a document's id and a word, one marks the word for a lost letter.
LOST_LETTER_EVERY = 31

_RUN = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")


def words_of(doc_id: object, text: str) -> Iterator[tuple[str, int]]:
    """The long words of a text with their occurrences; every 31st word and document loses a letter.

    The lost letters stand for the misspellings of a careless source, and depend
    on nothing but the document's id (empty if null) and the word.
    """
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
    for word, n in Counter(_RUN.findall(lowered)).items():
        mark = zlib.crc32(f"{doc_id}:{word}".encode())
        if mark % LOST_LETTER_EVERY == 0:
            lost = mark % len(word)
            word = word[:lost] + word[lost + 1 :]
        if len(word) >= MIN_LETTERS:
            yield word, n


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; words that occur once are left out."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for doc, body in zip(frame["doc"], frame["body"], strict=True):
                for word, n in words_of(doc, body):
                    counts[word] += n
            if len(counts) > COUNTED:
                yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})
                counts = Counter()
        if counts:  # a frame without rows has no type for words
            yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})

    rows = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("doc"), F.col(text).alias("body")
    )
    counted = rows.mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def pair_ranks(words: DataFrame) -> dict[str, int]:
    """How many words hold each pair of letters, as ranks from the rarest pair on.

    There are at most 90 letters, and so 8,100 pairs, however many words.
    """
    pairs = F.expr("explode(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2)))")
    counts = words.select(pairs.alias("pair")).groupBy("pair").count().orderBy("count", "pair").collect()
    return {row["pair"]: rank for rank, row in enumerate(counts)}


def cheapest_disjoint(places: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two letter pairs (``position``, ``cost``), in order of position, that don't overlap and cost least."""
    # one[i]: the cheapest single pair among the first i; two: the cheapest disjoint couple so far.
    one: list[tuple[float, int]] = [(math.inf, -1)]
    two = (math.inf, -1, -1)
    for i, (position, cost) in enumerate(places):
        free = i
        while free and places[free - 1][0] > position - 2:
            free -= 1
        before, at = one[free]
        two = min(two, (before + cost, at, position))
        one.append(min(one[i], (cost, position)))
    return two[1], two[2]


def rare_places(word: str, ranks: dict[str, int]) -> tuple[tuple[int, int], list[int]]:
    """The word's two pivots, and the positions of its rarest letter pairs: three, and all as rare as the third."""
    by_rank = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))
    third = by_rank[2][0]
    pivots = cheapest_disjoint(sorted((i, rank) for rank, i in by_rank[:3]))
    return pivots, [i for rank, i in by_rank if rank <= third]


def _keys(side: str, spared: int, length: int, word: str, shift: int) -> Iterator[int]:
    """Index keys for words of ``length`` that begin with the ``spared`` letters of ``word`` and have one edit behind them.

    Each key leaves out one part of what follows.  ``shift`` is ``length`` less the
    length of ``word``, by which the letters behind the edit are moved.
    """
    rest = length - spared
    cuts = [spared + rest * part // PARTS for part in range(PARTS)] + [length]
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        if begin <= len(word):
            key = f"{side}{begin}|{end - length}|{word[:begin]}|{word[max(end - shift, begin) :] if end < length else ''}"
            yield xxhash.xxh64_intdigest(key) - (1 << 63)


def pivot_keys(word: str, ranks: dict[str, int]) -> set[int]:
    """What to look up to find every word that has one edit right of the first pivot or left of the second."""
    (first, second), _ = rare_places(word, ranks)
    sides = (("<", first + 2, word), (">", len(word) - second, word[::-1]))
    return {
        key for side, spared, letters in sides for shift in (-1, 0, 1) if len(word) + shift >= spared
        for key in _keys(side, spared, len(word) + shift, letters, shift)
    }


def index_keys(word: str, ranks: dict[str, int]) -> set[int]:
    """Where other words' pivots find this word."""
    _, places = rare_places(word, ranks)
    return {
        key for i in places for side, spared, letters in (("<", i + 2, word), (">", len(word) - i, word[::-1]))
        for key in _keys(side, spared, len(word), letters, 0)
    }


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) at an edit distance of exactly one, each in both directions: ``word``, ``n``, ``near``, ``near_n``."""
    ranks = pair_ranks(words)

    def keyed(keys_of) -> DataFrame:
        def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                frame["key"] = [list(keys_of(word, ranks)) for word in frame["word"]]
                yield frame.explode("key").astype({"key": "int64"})

        return words.select("word", "n").mapInPandas(index, "word string, n long, key long")

    one, other = keyed(pivot_keys), keyed(index_keys).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = one.join(other, "key").where(F.levenshtein("word", "near", 1) == 1)
    pair = F.when(F.col("word") < F.col("near"), F.struct("word", "n", "near", "near_n")).otherwise(
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    pairs = found.select(pair.alias("p")).select("p.*").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")
    ))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def _roots(forms: DataFrame, largest: int) -> DataFrame:
    """``word`` and the ``root`` that it reaches over forms.  Each turn doubles the steps taken.

    A form is ten times as common as its word, so paths are as short as the
    largest count has digits.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(1, math.ceil(math.log2(max(2, len(str(largest))))))):
        following = reached.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        reached = stored(reached.join(following, "root", "left").select("word", F.coalesce("_further", "root").alias("root")), "roots")
    return reached


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each word of seven or more letters that occurs at least twice.

    ``n`` counts its occurrences, ``n_near`` the words one edit away.  ``form`` is the
    commonest of these, the first in code-point order on a tie, if it is ten times as
    common, and ``form_n`` its occurrences; otherwise both are null.  ``root`` is the
    last word reached from form to form, the word itself without one.  Null texts
    have no words, an empty table gives no rows, and repeated rows count again.
    """
    words = stored(count_words(docs, doc_id, text), "words")
    largest = words.agg(F.max("n")).first()[0] or 0
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= FORM_FACTOR * F.col("n")
    variants = stored(joined.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ), "variants")
    roots = _roots(variants.where(F.col("form").isNotNull()), largest)
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
