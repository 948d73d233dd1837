"""Ranked search and spelling variants against plain versions that try everything."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from compare import diff, duck, duck_rows, spark_rows

from ticktier.llm import ranked_search, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string, terms string"


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up words with many spelling variants, besides odd rows."""
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeéñ", k=rng.randint(6, 10))) for _ in range(60)]

    def variant(word):
        i = rng.randrange(len(word))
        return rng.choice([word, word, word, word, word[:i] + word[i + 1 :], word[:i] + "a" + word[i:], word[:i] + "b" + word[i + 1 :]])

    texts = [" ".join(variant(rng.choice(stems[: rng.choice([3, 60])])) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", " .,;", "ABCDEFGH abcdefgh Abcdefgh ÀBCDEFGH", "x" * 5000 + " " + "x" * 5000, "日本語のテキスト œuvrement", "aaaaaaaa aaaaaaaa aaaaaaa aaaaaaa"]
    rows = [(i, text, "w", "n", "t") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, texts[7], "w", "n", "t")], SCHEMA).repartition(5)


def plain_variants(rows):
    counts = collections.Counter()
    for r in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = ascii_lower(run)
            mark = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{word}".encode())
            counts[word[: mark % len(word)] + word[mark % len(word) + 1 :] if mark % 31 == 0 else word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def edits(w):
        shorter = {w[:i] + w[i + 1 :] for i in range(len(w))}
        return shorter, {(w[:i], w[i + 1 :]) for i in range(len(w))}

    holes = {w: edits(w) for w in words}
    out = {}
    for w, n in words.items():
        near = [v for v in words if v != w and (v in holes[w][0] or w in holes[v][0] or (len(v) == len(w) and holes[v][1] & holes[w][1]))]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        out[w] = (best if best and words[best] >= 10 * n else None, n, len(near))
    result = []
    for w, (form, n, n_near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        result.append((w, form, root, n, n_near, words.get(form)))
    return sorted(result)


def test_variants_equal_a_comparison_of_all_words(docs):
    got = spelling_variants.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = plain_variants(docs.collect())
    assert sorted(map(tuple, got.collect())) == expected
    assert any(row[1] for row in expected)
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0


def test_roots_follow_forms_to_the_last(spark):
    words = [("aaaaaaaa", 1000), ("aaaaaaab", 100), ("aaaaaabb", 10), ("aaaaabbb", 2)][::-1]
    rows = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(words)]
    rows = [(next(k for k in range(i, 10**6, 10) if zlib.crc32(f"{k}:{t.split()[0]}".encode()) % 31), t) for i, t in rows]
    got = {r.word: r for r in spelling_variants.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got["aaaaaabb"].form == "aaaaaaab" and got["aaaaaabb"].root == "aaaaaaaa"
    assert got["aaaaabbb"].form is None  # ten is less than ten times two


def test_tasks_may_end_without_words_left_to_pass_on(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED", 1)
    docs = spark.createDataFrame([(1, "lantern lantern harbour harbour harbour"), (2, "too few")], "doc_id long, text string")
    assert sorted(map(tuple, spelling_variants.count_words(docs.where("doc_id = 1")).collect())) == [("harbour", 3), ("lantern", 2)]
    assert spelling_variants.count_words(docs.where("doc_id = 2")).count() == 0


def test_disjoint_pairs_cost_least():
    rng = random.Random(1)
    for _ in range(300):
        places = [(p, rng.randint(0, 9)) for p in sorted(rng.sample(range(12), 5))]
        a, b = spelling_variants.cheapest_disjoint(places)
        cost = dict(places)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(x + y for p, x in places for q, y in places if q - p >= 2)


def plain_search(queries, docs, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(r.doc_id, collections.Counter(term.findall(ascii_lower(r.text)))) for r in docs]
    held = [(doc, counts, sum(counts.values())) for doc, counts in held if counts]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = collections.Counter(t for _, counts, _ in held for t in counts)
    out = []
    for r in {(r.item_id, r.text) for r in queries}:
        scores = []
        for doc, counts, n in held:
            longer = 25 + 75 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * longer))
                for t in term.findall(ascii_lower(r[1])) if t in counts
            )
            scores += [(-score, doc is None, doc)] if score > 0 else []
        out += [(r[0], i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("postings", [300, 1 << 21])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SLICE", postings)
    texts = [r.text for r in docs.where("doc_id % 29 = 0").collect()]
    items = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (900, None), (901, "nowhere-found"), (902, "")], "item_id long, text string")
    got = ranked_search.search(items, docs, 10)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_search(items.collect(), docs.collect(), 10)


def test_queries_are_taken_in_blocks(spark, docs, monkeypatch):
    items = docs.where("doc_id < 12").select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    whole = sorted(map(tuple, ranked_search.search(items, docs, 5).collect()))
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2000)
    assert sorted(map(tuple, ranked_search.search(items, docs, 5).collect())) == whole


def test_search_of_nothing_finds_nothing(spark, docs):
    items = spark.createDataFrame([(1, "abc")], "item_id long, text string")
    assert ranked_search.search(items, docs.where("false")).count() == 0
    assert ranked_search.search(items.where("false"), docs).count() == 0


def test_largest_impacts_of_ranges():
    rng = np.random.default_rng(5)
    term, doc = rng.integers(0, 4, 300), rng.permutation(300)
    part = ranked_search.Slice(term, doc, rng.integers(1, 1000, 300), 300)
    for _ in range(200):
        begin, end = sorted(rng.integers(0, int((term == 0).sum()) + 1, 2))
        _, adds = part._largest(np.array([begin]), np.array([end]), np.array([1]))
        assert adds[0] == (part.impact[begin:end].max() if end > begin else 0)


def test_benchmark_matches_equal_full_scoring(spark, sf001):
    con = duck(sf001)
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    got, expected = spark_rows(ranked_search.benchmark_matches(spark, sf001)), duck_rows(con, ranked_search.RANKED_BY_FULL_SCORING)
    assert got == expected, diff(got, expected)
