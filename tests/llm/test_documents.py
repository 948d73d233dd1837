"""Document jobs against plain versions of the same rules, on small tables with odd rows."""

import collections
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from ticktier.llm import licenses, line_dedup, packing, quality, simhash, token_counts
from ticktier.llm.vocabularies import vocabulary_path

SCHEMA = "doc_id long, text string, source string, quality string, n_lines_removed string, offset string"


def prose(rng, words):
    text = " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 8))) for _ in range(words))
    return re.sub(r"(\w+ \w+ \w+ \w+ \w+ \w+) ", r"\1. ", text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base = [prose(rng, n) for n in (0, 1, 2, 9, 40, 300, 3000)]
    texts = [None, "", " \n\t ", "x " * 5000, "a\u00a0b  c\r\n\n d", "Ünï ﷽ 日本 <|endoftext|> ▁x", *base, base[5], base[5] + " z"]
    texts += [base[4] + "\n" + base[5] + "\n" + prose(rng, 30), "same line here\n" * 6]
    rows = [(i, t, f"host{i % 3}" if i % 5 else None, "q", "r", "o") for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_a_plain_count(docs, rows, none):
    got = {r.doc_id: r.quality for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        found = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[doc_id])[:5] == expected
        assert got[doc_id].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality.judge(none).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_only_hosts_that_fail_often_are_rejected(spark):
    good, bad = " ".join(f"word{i}" for i in range(50)), "too short"
    rows = [(i, good if i % 10 else bad, f"host{i % 7}") for i in range(700)]
    rows += [(1000 + i, bad if i % 10 else good, "farm") for i in range(200)] + [(2000, good, "tiny"), (2001, bad, "tiny")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    kept = {r.doc_id for r in judged if r.quality.kept}
    assert kept == {i for i, text, host in rows if text == good and host != "farm"}


def test_repeated_passages_stay_once(spark, docs, none):
    rng = random.Random(1)
    passage = " ".join(f"{prose(rng, 9)}." for _ in range(8))
    own = [prose(rng, 60) for _ in range(5)]
    rows = [(i, f"{x}.\n{passage} {x[::-1]}") for i, x in enumerate(own)] + [(5, passage), (6, None), (7, ""), (8, own[0][:30])]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[0].n_lines_removed == 0
    for i in range(1, 5):
        assert passage not in got[i].text and got[i].text.startswith(own[i] + ".\n") and got[i].text.endswith(own[i][::-1])
    assert got[5].text == "" and got[6].text is None and got[7].text == "" and got[8].text == own[0][:30]
    result = line_dedup.drop_repeated_lines(docs)
    assert result.count() == docs.count() and line_dedup.drop_repeated_lines(none).count() == 0
    cut = {r.doc_id: r.text for r in result.collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    assert cut[13] == "" and cut[14] == whole[14].split(". ")[-1] and cut[3] == whole[3]


def test_long_blocks_of_short_lines_stay_once(spark):
    menu = "".join(f"{x}\n" for x in "Home News Sport Arts Food Travel Jobs Shop Help About Terms Login".split())
    stock = "Yes.\nNo.\nWhy?\n"
    rows = [(i, f"{x} is here\n{menu}{x} was there\n{stock}{x} left\n") for i, x in enumerate(["Ann", "Bob", "Cem"])]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text.replace(menu, "") if i else text for i, text in rows}


def test_passages_inside_long_sentences_stay_once(spark):
    rng = random.Random(8)

    def words(n):
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(n))

    passages, phrase = [words(60) for _ in range(20)], words(10)
    rows = [(i, f"{words(30)} {x} {words(30)} {phrase} {words(30)}") for i, x in enumerate(passages * 2)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:20]:
        assert got[i] == text
    for i, text in rows[20:]:
        before, after = text.split(passages[i - 20])
        assert got[i].startswith(before) and got[i].endswith(after) and phrase in got[i]
        assert len(got[i].split()) < 130 + 30


def test_masks_cover_all_pairs_within_the_radius():
    rng = random.Random(0)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            changed = sum(1 << i for i in rng.sample(range(64), radius))
            assert any(not mask & changed for mask in masks)


def groups_by_plain_search(prints, radius):
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        waiting = [start] if group[start] is None else []
        while waiting:
            here = waiting.pop()
            group[here] = start
            waiting += [x for x in prints if group[x] is None and (prints[x] ^ prints[here]).bit_count() <= radius]
    return group


def test_near_duplicate_groups_equal_a_plain_search(spark, docs, rows, none, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)  # so that large buckets are cut into blocks
    rng = random.Random(3)
    texts = [prose(rng, 150) for _ in range(6)]
    more = [(100 + i, re.sub(r"\w+", lambda m: m[0] if rng.random() > 0.01 else "new", rng.choice(texts))) for i in range(150)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = simhash.near_duplicates(table).collect()
    assert len(got) == len(rows) + len(more)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert prints[0] == prints[1] == prints[2] == 0
    assert {r.doc_id: r.component_id for r in got} == groups_by_plain_search(prints, 3)
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == len({r.component_id for r in got if r.doc_id < 100})


def test_documents_that_share_an_id_or_lack_one_are_kept_apart(spark):
    rng = random.Random(5)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a), (1, b), (1, a), (2, a), (None, c), (None, d), (3, d), (None, c)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, a), (1, b), (None, c), (3, d)], key=repr)


def test_packed_pieces_hold_the_tokenizer_ids(docs, rows, none):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    packed = packing.pack(packing.tokenized_pieces(docs, packing.tokenizer_spec())).collect()
    texts, sequences, found = {r[0]: r[1] or "" for r in rows}, collections.defaultdict(list), collections.defaultdict(dict)
    for r in packed:
        ids = memoryview(bytes(r.ids)).cast("I").tolist()
        assert len(ids) == r.length and (r.piece == 0 or r.length == 1024)
        found[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = [x for _, part in sorted(found[doc_id].items()) for x in part]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(packing.tokenized_pieces(none, packing.tokenizer_spec())).count() == 0


def test_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(5)
    for _ in range(50):
        lengths = sorted((rng.choice([rng.randint(1, 60), 7, 30]) for _ in range(rng.randint(1, 300))), reverse=True)
        free = []
        for n in lengths:
            i = min((i for i, room in enumerate(free) if room >= n), key=free.__getitem__, default=None)
            if i is None:
                free.append(60 - n)
            else:
                free[i] -= n
        runs = packing.plan_slots(collections.Counter(lengths), 60)
        assert len({first + i for _, _, count, first, _ in runs for i in range(count)}) == len(free)
        assert sum(count for _, _, count, _, _ in runs) == len(lengths)


def test_token_counts_equal_the_library(docs, rows, none):
    model = open(vocabulary_path("piece_bpe_32k.model"), "rb").read()
    library = token_counts.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, model, limit=100).collect()}
    for doc_id, text, *_ in rows:
        expected = len(library.encode(text or ""))
        assert (got[doc_id].n_tokens, got[doc_id].over_limit) == (expected, expected > 100)
        assert got[doc_id].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(none, model).count() == 0


@pytest.mark.parametrize(("expression", "expected"), [
    ("MIT", (0.2, {"mit"})),
    ("MIT OR GPL-2.0-only", (0.2, {"mit"})),
    ("MIT AND GPL-2.0-only OR CC0-1.0", (0.0, {"cc0-1.0"})),
    ("(MIT or CC0-1.0) and GPL-2.0-only with Classpath-exception-2.0", (0.4, {"cc0-1.0", "gpl-2.0-only"})),
])
def test_license_expressions(expression, expected):
    score, labels = licenses.evaluate(expression)
    assert (round(score, 6), labels) == expected


@pytest.mark.parametrize("expression", ["", "MIT OR", "(MIT", "MIT)", "MIT GPL-2.0-only", "AND"])
def test_broken_license_expressions_are_refused(expression):
    with pytest.raises(ValueError):
        licenses.evaluate(expression)


@pytest.mark.parametrize(("text", "expected"), [
    ("SPDX-License-Identifier: MIT Copyright 2020 A", [{"mit"}]),
    ("/* SPDX-License-Identifier: MIT */ int x;", [{"mit"}]),
    ("SPDX-License-Identifier: (MIT AND GPL-2.0+) (c) A. SPDX-License-Identifier: MPL-2.0. More", [{"mit", "gpl-2.0+"}, {"mpl-2.0"}]),
    ("SPDX-License-Identifier: MIT OR\nGPL-2.0-only", [{"mit"}]),
    ("SPDX-License-Identifier: (MIT\nSPDX-License-Identifier:", []),
])
def test_license_tags_end_where_their_expression_ends(text, expected):
    assert [labels for _, labels in licenses.tagged_licenses(text)] == expected


def test_license_places_and_labels(spark, docs, none):
    texts = [
        "Shared as CC-BY, then CC BY by all; All rights reserved?",
        "# SPDX-License-Identifier: (Apache-2.0 OR MIT) AND MPL-2.0 */\nGNU General\nPublic License",
        "accby cc bye", None,
    ]
    got = [tuple(r.licenses) for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).orderBy("doc_id").collect()]
    assert got[0] == (12, 3, 2, 9, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert got[1][1:6] == (1, 13, 13, "gpl", "apache-2.0,gpl,mpl-2.0")
    assert got[2] == (3, 0, None, None, "", "", 0.0) and got[3] == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(none).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = docs
    for name, stage in pipeline.STAGES[:-1]:
        seen = stage(spark, seen, folder)
        assert seen.columns == docs.columns, name
    assert 0.5 * docs.count() < seen.count() < docs.count()
    assert {r.doc_id for r in pipeline.run(spark, folder).select("doc_id").collect()} == {r.doc_id for r in seen.collect()}
