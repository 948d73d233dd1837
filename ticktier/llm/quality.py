"""Quality rules for documents and for the hosts that they come from.

Every document is measured on its own: too few words, repeated wording, lines
that recur and symbols in place of text.  Failures are then added up per host.
A host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so a host with three documents isn't condemned
by two of them.  Documents of a host whose shrunken rate is above
``MAX_HOST_FAILURE_RATE`` are rejected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.tables import beside_own_columns, read_table, stored

MIN_WORDS = 10
#: Percent of a document's words that may lie in five-word windows found twice or more.
MAX_REPEATED_PERCENT = 20
#: Symbols for a hundred characters of words, and percent of lines that equal an earlier one.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINES_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5

SYMBOLS = "#*$%&|<>"
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def measure(df: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add a struct column ``quality`` with the measures of each text; replaces one of that name.

    A null text counts as empty, and fails for want of words.  Column names that
    start with ``_q_`` are reserved.  All of it happens inside the row, so there
    is no shuffle: hashes of five-word windows are sorted for equal ones to
    meet, and only texts that have any go that far.
    """
    others = [c for c in df.columns if c != "quality" and (keep_text or c != text)]
    body = F.coalesce(F.col(text), F.lit(""))
    out = df.select(*others, body.alias("_q_text"), F.array_remove(F.split(body, SPACES), "").alias("_q_words"))
    shifted = ", ".join(f"slice(_q_words, {i}, greatest(size(_q_words) - 4, 0))" for i in range(1, 6))
    out = out.withColumns({
        "_q_windows": F.expr(f"transform(arrays_zip({shifted}), w -> xxhash64(w.`0`, w.`1`, w.`2`, w.`3`, w.`4`))"),
        "_q_lines": F.filter(F.split("_q_text", "\n"), lambda line: line.rlike(NOT_SPACE)),
    })
    out = out.withColumn("_q_sorted", F.expr(
        "if(size(array_distinct(_q_windows)) < size(_q_windows),"
        " sort_array(transform(_q_windows, (h, i) -> struct(h, i))), null)"
    ))
    out = out.withColumn("_q_starts", F.expr(
        "sort_array(array_distinct(flatten(transform(filter("
        " arrays_zip(slice(_q_sorted, 1, size(_q_sorted) - 1), slice(_q_sorted, 2, size(_q_sorted) - 1)),"
        " p -> p.`0`.h = p.`1`.h), p -> array(p.`0`.i, p.`1`.i)))))"
    ))
    covered = F.expr(
        "aggregate(zip_with(slice(_q_starts, 1, size(_q_starts) - 1), slice(_q_starts, 2, size(_q_starts) - 1),"
        " (a, b) -> least(b - a, 5)), 5, (total, gap) -> total + gap)"
    )
    out = out.select(
        *others,
        F.size("_q_words").cast("long").alias("_q_n"),
        F.length(F.array_join("_q_words", "")).cast("long").alias("_q_chars"),
        (F.length("_q_text") - F.length(F.translate("_q_text", SYMBOLS, ""))).cast("long").alias("_q_symbols"),
        F.size("_q_lines").cast("long").alias("_q_all_lines"),
        (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long").alias("_q_dup_lines"),
        F.when(F.col("_q_starts").isNull(), 0).otherwise(covered).cast("long").alias("_q_repeats"),
    )
    base_failed = (F.col("_q_n") < MIN_WORDS) | (100 * F.col("_q_repeats") > MAX_REPEATED_PERCENT * F.col("_q_n"))
    failed = (
        base_failed
        | (100 * F.col("_q_symbols") > MAX_SYMBOL_PERCENT * F.col("_q_chars"))
        | (100 * F.col("_q_dup_lines") > MAX_DUP_LINES_PERCENT * F.col("_q_all_lines"))
    )
    return out.select(*others, F.struct(
        F.col("_q_n").alias("n_words"),
        F.col("_q_chars").alias("word_chars"),
        F.col("_q_symbols").alias("n_symbols"),
        F.col("_q_dup_lines").alias("n_dup_lines"),
        F.col("_q_repeats").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        failed.alias("failed"),
    ).alias("quality"))


def host_failure_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and shrunken failure rate of each host (``_q_host``, ``failure_rate``).

    The prior is a beta distribution with the mean failure rate of all documents
    and the spread that hosts show beyond what chance alone would give them.
    Rows without a host take no part.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_q_host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("quality.failed").cast("long")).alias("failures")
    )
    hosts = stored(hosts, "host-failures")
    total = hosts.agg(  # one row
        F.count(F.lit(1)).alias("hosts"),
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.sum("failures").alias("failures"),
        F.sum(F.col("failures") * F.col("failures") / F.col("documents")).alias("squares"),
    ).first()
    if not total.documents:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total.failures / total.documents
    by_chance = mean * (1 - mean)
    between = total.squares / total.documents - mean**2 - by_chance * (total.hosts - 1) / total.documents
    strength = max(1.0, by_chance / max(between, 1e-9) - 1)
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge(df: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True) -> DataFrame:
    """Every row of ``df`` with its measures and verdict in the struct column ``quality``.

    ``quality.kept`` is false if the document breaks a base rule or its host
    fails too often.  Repeated rows are judged alike; rows without a host are
    judged by the base rules alone.
    """
    measured = stored(measure(df, text, keep_text), "quality")
    rates = host_failure_rates(measured, host)
    bad = rates.where(F.col("failure_rate") > MAX_HOST_FAILURE_RATE).select("_q_host", F.lit(True).alias("_q_bad"))
    joined = measured.join(bad, F.col(host) == F.col("_q_host"), "left")
    kept = ~F.col("quality.base_failed") & F.col("_q_bad").isNull()
    return joined.withColumn("quality", F.col("quality").withField("kept", kept)).drop("_q_host", "_q_bad")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the columns they came with."""
    return beside_own_columns(docs, ("text", "source"), lambda rows: judge(rows).where("quality.kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return judge(docs, keep_text=False).select("doc_id", "quality.*").drop("failed")
