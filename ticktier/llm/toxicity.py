"""Toxic documents, found by a recurrent network that reads every window of a text.

The network (:mod:`recurrent`) learns from a bounded sample of labelled documents.
A label speaks of a whole document, though most of its windows may be harmless.  So
the network is trained twice: first on all windows of the sample, then, of toxic
documents, only on those that it finds about as bad as their worst.  A document's
score is that of its worst window, turned into a probability by documents of the
sample that the network wasn't trained on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.recurrent import Network, train
from ticktier.llm.tables import read_table

#: Words in a window, and from one window's begin to the next one's.
WINDOW, STRIDE = 32, 24
#: Toxic documents to learn from; of others there are twice as many.
SAMPLE = 1000
#: Windows, evenly spread, that each of them adds to the training.
WINDOWS_OF_EACH = 16
#: A word has a vector of its own if it stands in so many training windows, up to so many words.
MIN_WINDOWS, MAX_WORDS = 20, 20_000
#: Steps of each of the two trainings.
STEPS = 300
#: How far below a toxic document's worst window (log-odds) others still count as toxic.
MARGIN = 1.0
#: Probability from which a document is called toxic.
THRESHOLD = 0.7
#: Words, and windows, that are scored at once.
WORDS_AT_ONCE, WINDOWS_AT_ONCE = 1 << 17, 1 << 10

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def window_starts(n_words: int) -> np.ndarray:
    """Where the windows of a text begin; the last one reaches its end."""
    return np.arange(0, max(n_words - WINDOW + STRIDE, 1), STRIDE)


def worst_windows(network: Network, texts: list[list[str]]) -> np.ndarray:
    """The highest log-odds among all windows of each text, which must have words."""
    numbers: dict[str, int] = {}
    held = np.array([numbers.setdefault(word, len(numbers)) for text in texts for word in text])
    gates = network.gates(network.inputs(list(numbers))[0])
    ends = np.cumsum([len(text) for text in texts])
    starts = [window_starts(len(text)) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    begins = np.concatenate(starts) + (ends - [len(text) for text in texts])[owner]
    worst = np.full(len(texts), -np.inf)
    # Full windows first, so that few steps have to mind the short ones.
    order = np.argsort(begins + WINDOW > ends[owner], kind="stable")
    for part in np.split(order, range(WINDOWS_AT_ONCE, len(order), WINDOWS_AT_ONCE)):
        places = begins[part, None] + np.arange(WINDOW)
        windows = np.where(places < ends[owner[part], None], held[np.minimum(places, len(held) - 1)], -1)
        np.maximum.at(worst, owner[part], network.score(gates, windows))
    return worst


@dataclass
class Judge:
    """A trained network, and the line that turns its log-odds into a document's."""

    network: Network
    slope: float
    offset: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """How likely each text is to be toxic; 0 for texts without words."""
        out, held, places, size = np.zeros(len(texts)), [], [], 0
        for i, text in enumerate([*texts, None]):
            found = words(text)
            if held and (i == len(texts) or size + len(found) > WORDS_AT_ONCE):
                odds = self.slope * worst_windows(self.network, held) + self.offset
                out[places] = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
                held, places, size = [], [], 0
            if found:
                held.append(found)
                places.append(i)
                size += len(found)
        return out


def calibrate(scores: np.ndarray, labels: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled scores, as if ``toxic_share`` of them were toxic.

    Targets are a little short of 0 and 1, so that the curve stays finite where the labels part cleanly.
    """
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = np.where(labels == 1, toxic_share / max(n_toxic, 1), (1 - toxic_share) / max(n_clean, 1)) * len(labels)
    columns, line = np.stack([scores, np.ones_like(scores)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ columns, -30, 30)))
        gradient = columns @ (weights * (p - targets)) + 1e-3 * line
        curvature = (columns * weights * p * (1 - p)) @ columns.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        line -= step * min(1.0, 2 / np.abs(step).max())
    return max(float(line[0]), 1e-3), float(line[1])


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
          sample: int = SAMPLE) -> Judge | None:
    """Train on at most ``sample`` toxic documents and twice as many others; None unless there are some of both.

    The sample is drawn by a hash of the ids, so it is the same in every run.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(
        F.max(F.col(toxic).cast("int")).alias("toxic")
    )
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}  # two rows
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(n) for label, n in ((1, sample), (0, 2 * sample))]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most three times `sample` ids

    def picked(found: list[str]) -> list[str]:
        starts = window_starts(len(found)) if found else np.array([], dtype=int)
        spread = np.unique(np.linspace(0, max(len(starts) - 1, 0), WINDOWS_OF_EACH).astype(int))[: len(starts)]
        return [" ".join(found[s : s + WINDOW]) for s in starts[spread]]

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["words"] = [picked(words(body)) for body in frame["body"]]
            yield frame.drop(columns="body").explode("words").dropna(subset="words")

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).join(chosen, "id").select(
        "id", "toxic", (F.pmod(F.xxhash64("id", F.lit("held back")), F.lit(4)) == 0).alias("held_back"), "body"
    )
    kind = known.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(windows, f"id {kind}, toxic int, held_back boolean, words string").toPandas()
    found = found.sort_values(["id", "words"], kind="stable").reset_index(drop=True)
    if found.groupby("held_back")["toxic"].nunique().reindex([False, True], fill_value=0).min() < 2:
        found["held_back"] = False  # too few to keep any back
    trained = found[~found["held_back"]]
    if trained["toxic"].nunique() < 2:
        return None
    texts = [w.split(" ") for w in trained["words"]]
    common = Counter(word for text in texts for word in set(text)).most_common(MAX_WORDS)
    network = Network.new(sorted(word for word, n in common if n >= MIN_WINDOWS))
    label = trained["toxic"].to_numpy(np.float32)
    train(network, texts, label, STEPS)
    scores = pd.Series(worst_windows(network, texts), index=trained.index)
    bad_enough = scores >= scores.groupby(trained["id"]).transform("max") - MARGIN
    kept = np.flatnonzero((label == 0) | bad_enough.to_numpy())
    train(network, [texts[i] for i in kept], label[kept], STEPS)
    judged = found[found["held_back"]] if found["held_back"].any() else found
    worst = pd.DataFrame({"toxic": judged["toxic"], "score": worst_windows(network, [w.split(" ") for w in judged["words"]])})
    worst = worst.groupby(judged["id"]).max()
    slope, offset = calibrate(worst["score"].to_numpy(), worst["toxic"].to_numpy(), shares[1] / (shares[0] + shares[1]))
    return Judge(network, slope, offset)


def toxicity(text: Column, judge: Judge | None) -> Column:
    """Probability that a text is toxic, from 0 to 1; 0 for null and empty texts, and for all without a judge."""
    if judge is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(judge.probabilities(texts.tolist()))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """True for a third of all ids, whose labels are kept for tests."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``held_out``, ``score``, and ``predicted``, 1 from ``THRESHOLD`` on.

    Only labels of rows that aren't held out are learned from.  Repeated rows
    score alike, and an empty table gives no rows.
    """
    judge = learn(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), judge).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return score_documents(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))
