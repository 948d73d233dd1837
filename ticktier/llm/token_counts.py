"""Token counts of whole texts, without tokenizing words that are a token themselves.

In the vocabulary's own terms a text is a row of words, each with the spaces
before it, and merges never cross from a word into the spaces after it.  When a
vocabulary is loaded, each of its word strings is encoded alone; those that give
one token are proven and count as one wherever they stand.  Only other words are
merged, and each of them once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ticktier.llm.tables import read_table
from ticktier.llm.vocabularies import vocabulary_path

TOKEN_LIMIT = 4096
#: Merged words that a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000
#: How the vocabulary writes a space.
SPACE = "▁"


class TokenCounter:
    """Counts what a SentencePiece model gives for a text.

    Raises ``ValueError`` for a vocabulary with a piece that runs from a word
    into a space, or one whose normalizer changes texts: words can't be counted
    on their own there.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        if crossing or self.model.normalize("a  ｶ ") != f"{SPACE}a{SPACE}{SPACE}ｶ{SPACE}":
            raise ValueError("this vocabulary's tokens can't be counted word by word")
        words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:] and len(p) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1), strict=True) if len(ids) == 1}
        self.merged: dict[str, int] = dict(self.whole)

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # runs of spaces belong to the word after them
            words = [w[1:] for w in re.findall(r" +[^ ]+| +", " " + " ".join(words))]
        missing = list(set(words).difference(self.merged))
        if missing:
            if len(self.merged) > KNOWN_WORDS:
                self.merged = dict(self.whole)
                missing = list(set(words).difference(self.merged))
            counts = map(len, self.model.encode(missing, num_threads=1))
            self.merged.update(zip(missing, counts, strict=True))
            self.merged[""] = 1  # one space at the end of a text
        return sum(map(self.merged.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    """One counter for each worker process, with the words it has met."""
    return TokenCounter(model)


def count_tokens(df: DataFrame, model: bytes, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``df`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of each text, replacing columns of those names.

    A null text counts as empty and has no tokens.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(model)
        return pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    added = ("n_bytes", "n_tokens", "over_limit")
    out = df.select(
        *[c for c in df.columns if c not in added],
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens"),
    )
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model).drop("text")
