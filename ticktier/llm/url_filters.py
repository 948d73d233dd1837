"""Allow and block rules for web addresses.

Two kinds of rule, both written as text:

``||host/path``
    The host and all its subdomains, where the address's path starts with
    ``/path``.  The longest of these that fits decides.
``^word^``
    Anywhere in host and path; ``^`` stands for any character but a letter or
    digit, or for either end, and ``*`` for anything.  These decide only where
    no host rule fits.

A rule's literal words must stand in any address that it fits, so each rule is
filed under the one of its words that is rarest in the addresses at hand.  An
address looks up the rules filed under its own words and runs the regular
expressions of those alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.tables import beside_own_columns, read_table

WORD = "[A-Za-z0-9]+"
#: Rules sent to the workers at once; longer lists are applied in turns.
RULES_AT_ONCE = 100_000


@dataclass(frozen=True)
class Rule:
    pattern: str
    verdict: str

    @property
    def is_host_rule(self) -> bool:
        return self.pattern.startswith("||")

    @property
    def name(self) -> str:
        return self.pattern.removeprefix("||")

    @property
    def regex(self) -> str:
        if self.is_host_rule:
            return rf"(?s:(?:[^/]*\.)?{re.escape(self.name)})"
        special = {"^": r"(?:[^A-Za-z0-9]|^|$)", "*": ".*"}
        return "(?s:.*?" + "".join(special.get(c, re.escape(c)) for c in self.pattern) + ")"

    @property
    def words(self) -> list[str]:
        """Words that stand whole in every address that the rule fits."""
        if self.is_host_rule:  # the path may go on where the rule ends
            return re.findall(f"{WORD}(?=[^A-Za-z0-9])", self.name)
        return re.findall(f"(?<=[^A-Za-z0-9*]){WORD}(?=[^A-Za-z0-9*])", self.pattern)


#: The house rules for sources, then words of sites that are never worth training on.
RULES = (
    Rule("||com/", "allow"),
    Rule("||example.com/en/", "block"),
    Rule("||www.example.com/en/", "allow"),
    Rule("||net/es/", "block"),
    Rule("||net/fr/", "block"),
    Rule("^adult^", "block"),
    Rule("^porn^", "block"),
    Rule("^casino^", "block"),
    Rule("^bets^", "block"),
    Rule("^betting^", "block"),
    Rule("^pills^", "block"),
    Rule("^spam^", "block"),
    Rule("^ads^", "block"),
)
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased in A-Z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules filed under their rarest word; those without a whole word are tried on every address."""

    def __init__(self, rules: Iterable[Rule], frequency: dict[str, int]):
        self.by_word: dict[str, list[tuple[re.Pattern, Rule]]] = defaultdict(list)
        for rule in rules:
            word = min(rule.words, key=lambda w: (frequency.get(w, 0), w), default="")
            self.by_word[word].append((re.compile(rule.regex), rule))

    def best(self, address: str) -> Rule | None:
        """The rule that decides: host rules before others, then the longest, then the first by name."""
        candidates = (c for word in {"", *re.findall(WORD, address)} for c in self.by_word.get(word, ()))
        fitting = [rule for regex, rule in candidates if regex.match(address)]
        return min(fitting, key=lambda r: (not r.is_host_rule, -len(r.name), r.name), default=None)


def word_frequencies(addresses: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many ``address`` rows hold each word of the rules; there are no more words than the rules have."""
    spark = addresses.sparkSession
    wanted = sorted({w for rule in rules for w in rule.words})
    if not wanted:
        return {}
    found = addresses.select(F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit(f"({WORD})")))).alias("word"))
    # Counted before the join, so that a word in every address is no hot key.
    words = spark.createDataFrame([(w,) for w in wanted], "word string")
    return {r.word: r["count"] for r in found.groupBy("word").count().join(words, "word").collect()}


def judge_urls(df: DataFrame, rules: Iterable[Rule] = RULES, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address, replacing columns of those names.

    ``rule`` is the host rule that fits, or null; where there is none, other
    rules set the verdict and are named in ``matched``.  A null address, or one
    without ``://``, has an empty host and path and gets the default verdict.
    Rows stay as they are, repeated ones included, and nothing but the words'
    counts is shuffled.
    """
    rules = list(dict.fromkeys(rules))

    def judged(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"_host": host_of(F.col(url)), "_path": path_of(F.col(url))}).withColumn("_address", F.concat("_host", "_path"))
        frequency = word_frequencies(rows.select(F.col("_address").alias("address")), rules)
        best = [
            _look_up(RuleIndex(rules[i : i + RULES_AT_ONCE], frequency))("_address")
            for i in range(0, max(1, len(rules)), RULES_AT_ONCE)
        ]
        rows = rows.withColumn("_best", F.array_min(F.filter(F.array(*best), lambda r: r["name"].isNotNull())))
        return rows.withColumns({
            "host": F.col("_host"), "path": F.col("_path"),
            "rule": F.when(~F.col("_best.general"), F.col("_best.name")),
            "verdict": F.coalesce("_best.verdict", F.lit(default)), "matched": F.col("_best.name"),
        })

    return beside_own_columns(df, (url,), judged, ("host", "path", "rule", "verdict", "matched"))


def _look_up(index: RuleIndex):
    """A function from addresses to the best of the indexed rules, in the order in which rules decide."""

    @F.pandas_udf("general boolean, shorter int, name string, verdict string")
    def look_up(addresses: pd.Series) -> pd.DataFrame:
        best = (index.best(a) for a in addresses)
        rows = [(not r.is_host_rule, -len(r.name), r.name, r.verdict) if r else (None,) * 4 for r in best]
        return pd.DataFrame(rows, columns=["general", "shorter", "name", "verdict"])

    return look_up


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
