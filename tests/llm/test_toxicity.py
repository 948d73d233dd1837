"""Toxicity: the network's gradients, and accuracy on documents that it wasn't trained on."""

import os
import random

import numpy as np
import pytest

from ticktier.llm import recurrent, toxicity
from ticktier.llm.tables import read_table


def test_gradients_equal_differences():
    network = recurrent.Network.new(["ab", "cd"], seed=1)
    network.weights = {name: w.astype(np.float64) for name, w in network.weights.items()}
    words, labels = ["ab", "cd", "efgh", "x"], np.array([1, 0, 1.0])
    windows = np.array([[0, 1, 2, 3], [2, 2, -1, -1], [3, -1, -1, -1]])
    _, grads = network.gradients(words, windows, labels)
    for name, w in network.weights.items():
        place = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        kept, losses = w[place], []
        for step in (1e-3, -1e-3):
            w[place] = kept + step
            losses.append(network.gradients(words, windows, labels)[0])
        w[place] = kept
        assert np.isclose(grads[name][place], (losses[0] - losses[1]) / 2e-3, rtol=1e-2)


def test_every_word_lies_in_a_window():
    for n in range(1, 200):
        starts = toxicity.window_starts(n)
        assert starts[0] == 0 and starts[-1] < n <= starts[-1] + toxicity.WINDOW
        assert (np.diff(starts) < toxicity.WINDOW).all()


def test_scores_do_not_depend_on_neighbours():
    network = recurrent.Network.new(["ab"], seed=2)
    texts = [["ab", "cd"] * n for n in (1, 30, 400)] + [["é" * 3000]]
    together = toxicity.worst_windows(network, texts)
    assert np.allclose(together, [toxicity.worst_windows(network, [t])[0] for t in texts], atol=1e-5)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; in toxic ones, some words begin with a made-up stem."""
    rng = random.Random(4)

    def text(toxic):
        out = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 200))]
        for i in range(0, len(out), 15) if toxic else ():
            out[i] = "bruk" + out[i]
        return " ".join(out)

    return [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]


def test_unseen_documents_are_told_apart(spark, rows):
    odd = [(1000, None, None), (1001, "", 0), (1002, " .,", 1), (1003, "日本語 " * 20000, None), (None, "words", 1), rows[0], rows[0]]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, score int").repartition(3)
    labels = docs.select("doc_id", docs.score.alias("toxic"))
    got = toxicity.score_documents(docs, labels)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    got = got.collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = {i: toxic for i, _, toxic in rows}
    unseen = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(unseen) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.97
    assert toxicity.score_documents(docs.where("false"), labels).count() == 0


def test_without_labels_nothing_is_toxic(spark, rows):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string, toxic int")
    got = toxicity.score_documents(docs, docs.where("toxic = 0")).collect()
    assert {(r.score, r.predicted) for r in got} == {(0.0, 0)}


def test_held_out_documents_of_the_corpus(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    caught = np.mean([r.predicted for r in found if r.toxic])
    wrong = np.mean([r.predicted for r in found if not r.toxic])
    print(f"caught {caught:.3f}, clean ones flagged {wrong:.4f}")
    assert caught > 0.8 and wrong < 0.02
