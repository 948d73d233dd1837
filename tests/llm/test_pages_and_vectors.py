"""Page, address, vector and sampling jobs on small made-up inputs with odd rows."""

import collections
import math
import random

import numpy as np
import pytest

from ticktier.llm import crf, main_text, nearest, segmentations, url_filters
from ticktier.llm.labelled_pages import labelled_page
from ticktier.llm.page_blocks import blocks
from ticktier.llm.url_filters import Rule
from ticktier.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="module")
def model():
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_host_rules_cover_subdomains_and_the_longest_wins(spark):
    expected = {
        "https://www.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/b://c": ("a.net", "/es/b://c", "net/es/", "block"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://x.casino-win.org/a": ("x.casino-win.org", "/a", None, "block"),
        "http://casinos.org/a": ("casinos.org", "/a", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, "h", "v") for url in expected] * 2
    got = url_filters.judge_urls(spark.createDataFrame(rows, "url string, host string, verdict string")).collect()
    assert len(got) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == expected
    assert url_filters.judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_index_finds_what_trying_all_rules_finds():
    rng = random.Random(2)
    words = ["ads", "shop", "news", "a1", "en", "com"]
    rules = [Rule("^" + "^".join(rng.sample(words, rng.randint(1, 2))) + rng.choice(["^", "", "*"]), "block") for _ in range(60)]
    rules += [Rule("||" + ".".join(rng.sample(words, 2)) + "/" + rng.choice(["", "en/", "n"]), "allow") for _ in range(40)]
    index = url_filters.RuleIndex(rules, {w: rng.randint(0, 9) for w in words})
    everything = url_filters.RuleIndex([], {})
    everything.by_word[""] = [x for found in index.by_word.values() for x in found]
    for _ in range(2000):
        address = rng.choice(".-").join(rng.choices(words, k=3)) + "/" + "/".join(rng.choices(words, k=2))
        assert index.best(address) == everything.best(address)


def test_neighbours_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 16)).astype("float32").astype(float)
    vectors[100:160] = vectors[100]  # many equal vectors
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + 20 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(dict)
    for r in nearest.nearest(table.where("vec_id % 20 = 0"), table, 7).collect():
        got[r.query_id][r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 300, 20))
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        assert [found[r + 1] for r in range(7)] == [(i, scores[i]) for i in best]
    assert nearest.nearest(table.limit(0), table, 3).count() == 0


def test_main_text_of_pages_not_trained_on():
    fitted, right, total = main_text.trained_model(), 0, 0
    for seed in range(50_000, 50_200):
        html, labels = labelled_page(seed)
        found = fitted.decode([features for _, features in blocks(html)])
        assert len(found) == len(labels)
        right += sum(a == b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert right / total > 0.98


def test_main_text_is_decoded_and_joined_by_lines(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><article>"
        "<h1>Ti&amp;tle</h1><p>One\n  <b>two</b>&nbsp;three.<p>Four &lt;five&gt;.<aside>Read also</aside></article>"
        "<div class=comments><p>Nice!</p></div><footer>&copy; Me</footer></body></html>"
    )
    table = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<<a </ &#x;<!--", "x")], "id long, html string, text string")
    got = {r.id: (r.text, r.n_chars) for r in main_text.extract_main_text(table).collect()}
    text = "Ti&tle\nOne two three.\nFour <five>."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and len(got) == 4


@pytest.mark.parametrize("page", [
    "<head><title>T</title><body><p>Text.", "<head><title>T</title><p>Text.", "<html><head><meta charset=utf-8><title>T</title>Text.",
    "<head><noscript><style>p {}</style><body>Text.",
])
def test_heads_may_lack_their_end_tag(page):
    assert [text for text, _ in blocks(page)] == ["Text."]


def test_long_class_lists_are_read_to_their_end():
    [(_, features)] = blocks(f"<div class='{'mt-4 flex ' * 50}sidebar'>Text.</div>")
    assert "named:sidebar" in features


def test_formulas_are_part_of_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='TeX'>x=2</annotation></semantics></math>"
    assert [text for text, _ in blocks(f"<p>So {formula} holds.")] == ["So x=2 holds."]
    inside = "<math><mi>y</mi><annotation-xml><div><p>why</div></annotation-xml></math>"
    assert "".join(text for text, _ in blocks(f"<p>If {inside} holds.")).replace(" ", "") == "Ifyholds."


def test_viterbi_finds_the_best_labels():
    rng = random.Random(4)
    weights = {f: (rng.gauss(0, 1), rng.gauss(0, 1)) for f in "abcdef"}
    steps = np.array([[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)])
    chain = [rng.sample("abcdefg", 2) for _ in range(8)]

    def score(labels):
        own = sum(weights[f][y] for features, y in zip(chain, labels, strict=True) for f in features if f in weights)
        return own + sum(steps[a, b] for a, b in zip(labels, labels[1:]))

    best = max(([n >> i & 1 for i in range(8)] for n in range(256)), key=score)
    assert crf.ChainModel(weights, steps).decode(chain) == best


def test_samples_differ_and_decode_to_their_text(spark, model):
    texts = ["hello world", "", None, "a", " two  spaces \n", "Ünï ﷽ 日本 𝄞 again", "the theory " * 300, "x" * 3000]
    table = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    sampled = segmentations.sample_segmentations(table, model, k=3)
    got = collections.defaultdict(list)
    for r in segmentations.decode_tokens(sampled, model).collect():
        assert r.text == (texts[r.row_key] or "") and 0 < r.inclusion <= 1
        got[r.row_key].append((r["sample"], tuple(r.ids)))
    assert [len(set(got[i])) for i in range(8)] == [3, 1, 1, 2, 3, 3, 3, 3] and len(got[0]) == 6
    assert all(len({ids for _, ids in found}) == len(set(found)) for found in got.values())
    assert segmentations.sample_segmentations(table.limit(0), model).count() == 0


def test_samples_follow_the_exact_chances(model):
    lattice = segmentations.Lattice(segmentations.Vocabulary(model))
    n, counts = 30_000, [collections.Counter(), collections.Counter()]
    total = 0.0
    for batch in segmentations.sampled_batch(lattice, list(range(n)), ["hello"] * n, 2):
        for r in batch.to_pylist():
            counts[r["sample"]][tuple(r["ids"])] += 1
            total += math.exp(r["log_prob"]) / r["inclusion"]
            chance = math.exp(r["log_prob"])
            counts[0][tuple(r["ids"]), "chance"] = chance
    chances = {key[0]: c for key, c in counts[0].items() if len(key) == 2 and key[1] == "chance"}
    assert abs(total / n - 1) < 0.02
    for ids, chance in chances.items():
        second = sum(c * chance / (1 - c) for other, c in chances.items() if other != ids)
        assert abs(counts[0][ids] / n - chance) < 0.015 and abs(counts[1][ids] / n - second) < 0.015
