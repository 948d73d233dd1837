"""Licence notices and licence tags in texts.

One pass with an Aho-Corasick automaton finds all notice phrases and the words
of licence identifier tags.  The expression behind a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``, is turned
into postfix order and evaluated: of alternatives the freest is taken, of
licences that hold together the strictest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.tables import read_table

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices.
MORE_PHRASES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"(?i)spdx-license-identifier:")
#: Brackets, names without a full stop behind them, line breaks and any other sign.
TOKEN = re.compile(r"[()]|(?P<name>[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?)|[\r\n]|[^\s()]")

#: How far a licence restricts reuse, from 0 (not at all) to 1; by the start of its label.
RESTRICTIONS = {
    "reserved": 1.0,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "agpl": 0.7,
    "gpl": 0.6,
    "cc-by-sa": 0.5,
    "lgpl": 0.4,
    "mpl": 0.4,
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
}
OTHER_RESTRICTION = 0.2
#: What an exception takes off a licence's restriction.
EXCEPTION = 0.2

#: Bytes outside words become spaces, A-Z become a-z, and UTF-8 bytes of other letters stay.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

License = tuple[float, frozenset[str]]


def restriction(label: str) -> float:
    return next((x for start, x in RESTRICTIONS.items() if label.startswith(start)), OTHER_RESTRICTION)


def postfix(expression: str) -> list[str]:
    """The expression's tokens with operators behind their operands; ``ValueError`` if brackets don't match."""
    out: list[str] = []
    waiting: list[str] = []
    for token in re.findall(r"[()]|[^\s()]+", expression):
        operator = token.upper()
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                raise ValueError("unmatched bracket")
            waiting.pop()
        elif operator in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[operator]:
                out.append(waiting.pop())
            waiting.append(operator)
        else:
            out.append(token)
    if "(" in waiting:
        raise ValueError("unmatched bracket")
    return out + waiting[::-1]


def evaluate(expression: str) -> License:
    """Restriction and labels that an expression comes to; ``ValueError`` if it isn't one."""
    values: list[License] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            label = token.lower()
            values.append((restriction(label), frozenset([label])))
            continue
        if len(values) < 2:
            raise ValueError("operator without operands")
        right, left = values.pop(), values.pop()
        if token == "OR":
            values.append(min(left, right, key=lambda x: x[0]))
        elif token == "AND":
            values.append((max(left[0], right[0]), left[1] | right[1]))
        else:
            values.append((max(0.0, left[0] - EXCEPTION), left[1]))
    if len(values) != 1:
        raise ValueError("operands without operator")
    return values[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **MORE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def expression_at(text: str, start: int) -> str:
    """The longest valid expression from ``start`` on, within its line; empty if there is none."""
    longest, depth = start, 0
    operand = True  # whether an operand comes next, or an operator
    for token in TOKEN.finditer(text, start):
        word = token[0]
        if word == "(" and operand:
            depth += 1
        elif word == ")" and not operand and depth:
            depth -= 1
        elif word.upper() in PRECEDENCE and not operand:
            operand = True
        elif token["name"] and word.upper() not in PRECEDENCE and operand:
            operand = False
        else:
            break
        if not operand and not depth:
            longest = token.end()
    return text[start:longest]


def tagged_licenses(text: str) -> Iterator[License]:
    """What the tags of a text come to.  Whatever follows an expression doesn't belong to it; a tag without one is passed over."""
    for found in TAGGED.finditer(text):
        if expression := expression_at(text, found.end()):
            yield evaluate(expression)


def scan(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of a text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode()} "
    places, base, labels, score = [], set(), set(), 0.0
    seen = before = 0  # words that have begun before the end of the last match
    for end, phrase in _automaton().iter(line):
        before, seen = before + line.count(" ", seen, end), end
        if phrase == TAG:
            for strictness, names in tagged_licenses(text) if TAG not in labels else ():
                labels |= names
                score = max(score, strictness)
            labels.add(TAG)
        elif phrase in BASE_PHRASES:
            places.append(before - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
        else:
            labels.add(MORE_PHRASES[phrase])
    labels = (labels | base) - {TAG}
    score = max([score, *(restriction(x) for x in labels)]) if labels else 0.0
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


COLUMNS = {
    "n_words": "Int64", "n_base": "Int64", "first_word": "Int64", "last_word": "Int64",
    "base_labels": "object", "labels": "object", "score": "float64",
}


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with a struct column ``licenses``, replacing one of that name: places, labels and restriction.

    Words are runs of letters, digits and characters beyond ASCII.  ``n_base``
    counts all places of the base phrases, and ``first_word`` and ``last_word``
    are the first and last of them, in words from 0, or null.  Labels are joined
    by commas and may be empty.  ``score`` is the strictest restriction found, 0
    without a licence.  A null text counts as empty.
    """

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t or "") for t in texts], columns=list(COLUMNS)).astype(COLUMNS)

    return df.withColumn("licenses", found(text))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses.*")
