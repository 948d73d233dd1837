"""Callers' columns, odd pages, large tiles, and words that are looked up in other company."""

import random
import re
import time
import tracemalloc

import numpy as np
import pandas as pd

from ticktier.llm import line_dedup, nearest, packing, page_blocks, quality, segmentations, simhash, url_filters
from ticktier.llm.vocabularies import vocabulary_path

#: Names that the jobs use for columns of their own, now or in an earlier design.
CLASHING = ["quality", "n_lines_removed", "_left", "_lines", "_cuts", "_host", "_row", "_body", "_q_host", "body", "doc", "fp"]


def test_other_columns_keep_their_values(spark):
    rng = random.Random(2)
    passage = ". ".join(" ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(12)) for _ in range(8)) + ". "
    texts = [passage + " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]
    rows = [(i, text, "host", *[f"{name} {i}" for name in CLASHING]) for i, text in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHING])
    for job in (quality.keep_good_documents, line_dedup.cut_repeated_passages, simhash.keep_one_of_each_group):
        kept = job(docs)
        assert kept.columns == docs.columns
        kept = kept.collect()
        assert len(kept) >= 6 and all(r[name] == f"{name} {r.doc_id}" for r in kept for name in CLASHING)
        assert job(docs.where("false")).count() == 0
    pages = docs.selectExpr("doc_id", "'http://www.example.com/en/x' AS url", *CLASHING)
    assert all(r[name] == f"{name} {r.doc_id}" for r in url_filters.judge_urls(pages).collect() for name in CLASHING)
    pieces = docs.selectExpr("doc_id", "10 AS length", *CLASHING)
    assert all(r[name] == f"{name} {r.doc_id}" for r in packing.pack(pieces, 64).collect() for name in CLASHING)


def test_surplus_end_tags_take_no_search():
    begun = time.process_time()
    found = page_blocks.blocks("<div>" * 50_000 + "Text." + "</section>" * 100_000 + "</body></p>" * 1000)
    assert [text for text, _ in found] == ["Text."]
    assert time.process_time() - begun < 5


def test_a_full_tile_is_compared_in_little_memory():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4096, 16))
    rows = pd.DataFrame({"id": np.arange(4096), "vector": list(vectors)})
    tracemalloc.start()
    found = nearest.best_in_tile(rows, rows, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    best = found.groupby("query_id")["vec_id"].first()
    assert (best.to_numpy() == products.argmax(axis=1)).all()


def test_words_get_the_same_steps_in_any_company(monkeypatch):
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        vocabulary = segmentations.Vocabulary(file.read())
    rng = random.Random(8)
    words = [segmentations.SPACE + "".join(rng.choices("abcdeéñ日", k=rng.randint(1, 14))) for _ in range(800)]

    def steps(lattice, word):
        n = lattice.look_up([word])[0]
        at = np.arange(lattice.starts[n], lattice.starts[n] + lattice.lengths[n])
        places = [np.arange(b, b + c) for b, c in zip(lattice.begin[at], lattice.count[at], strict=True)]
        return [(lattice.ids[p].tolist(), lattice.up_to[p].tolist(), lattice.chance[p].tolist()) for p in places]

    together = segmentations.Lattice(vocabulary)
    together.look_up(words)
    alone = {w: steps(segmentations.Lattice(vocabulary), w) for w in words[:60]}
    assert all(steps(together, w) == alone[w] for w in alone)
    monkeypatch.setattr(segmentations, "KNOWN_POSITIONS", 500)
    for i in range(3):
        together.look_up([w + str(i) for w in words[60:260]])
        together.look_up(words[:60])
        assert len(together.chars) < 500 + 260 * 17
    assert all(steps(together, w) == alone[w] for w in alone)


def test_steps_of_a_known_word_are_found_once(monkeypatch):
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        lattice = segmentations.Lattice(segmentations.Vocabulary(file.read()))
    common, added = [segmentations.SPACE + w for w in ("the", "of", "and")], []
    monkeypatch.setattr(segmentations, "KNOWN_POSITIONS", 500)
    monkeypatch.setattr(lattice, "add", lambda words, add=lattice.add: (added.extend(words), add(words)))
    for i in range(8):
        lattice.look_up(common * 2 + [f"{segmentations.SPACE}rare{i}{j}" for j in range(60)])
    assert len(lattice.words) < 8 * 60 and [added.count(w) for w in common] == [1, 1, 1]


def test_far_turns_can_be_left_out_of_the_search(monkeypatch):
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        lattice = segmentations.Lattice(segmentations.Vocabulary(file.read()))
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(n)) for n in (0, 1, 2, 40, 400, 900)] * 20

    def draws():
        return [batch.to_pylist() for batch in segmentations.sampled_batch(lattice, list(range(len(texts))), texts, 5)]

    some = draws()
    monkeypatch.setattr(segmentations, "FAR", -np.inf)
    assert draws() == some


def test_words_are_coded_once_with_the_spaces_before_them():
    rng = random.Random(5)
    texts = ["", " ", "a", " a", "a ", "  a   b ", f"a{segmentations.SPACE} b", "a\n b a"]
    texts += ["".join(rng.choices(f"  ab{segmentations.SPACE}é\n", k=rng.randint(0, 12))) for _ in range(300)]
    words, which, counts = segmentations.words_of(texts)
    wanted = [re.findall(" +[^ ]+| +", " " + t.replace(segmentations.SPACE, " ")) if t else [] for t in texts]
    assert [words[i].replace(segmentations.SPACE, " ") for i in which] == [w for found in wanted for w in found]
    assert counts.tolist() == [len(found) for found in wanted] and len(set(words)) == len(words)
