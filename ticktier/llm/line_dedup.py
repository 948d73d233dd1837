"""Removal of passages that repeat across documents.

A text is taken as lines: up to a line break, up to the end of a sentence where a
paragraph is set as one long line, and inside sentences up to any word of certain
lengths.  Such places move with the wording, so two copies of a passage fall into
the same lines whatever stands around them.  Every three consecutive lines make a
window, windows overlap, and equal windows are found over the whole corpus.  The
first occurrence, by document id and position, stays; later ones are joined where
they touch, and cut out if the passage that they make is long enough.  Each wording
that is cut survives at an earlier place, since a cut always points to a strictly
earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktier.llm.tables import beside_own_columns, read_table

#: Three whole lines or sentences that are shorter together are stock phrases ("Yes. No. Why?") that documents share by chance.
MIN_CHARS = 40
#: The same for passages with fewer whole ones: turns of phrase inside sentences repeat by chance up to some fifteen words.
MIN_CHARS_INSIDE = 100
#: Lines keep their line break or the space after them, so joining them gives the text back.
WHOLE_LINE_ENDS = r"(?<=\n)|(?<=[.!?]\x20)"
#: Words of five and of eight letters: common enough in any language for several in a passage, and rarely close together.
LINE_ENDS = WHOLE_LINE_ENDS + r"|(?<=\s\S{5}\s)|(?<=\s\S{8}\s)"


def _windows(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row for each window: its hash, and the text and position where it starts."""
    trimmed = F.transform(F.split(text, LINE_ENDS), lambda x: F.btrim(x, F.lit(" \t\r\n")))
    lines = df.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), trimmed.alias("lines")
    )
    shifted = ", ".join(f"slice(lines, {i}, greatest(size(lines) - 2, 0))" for i in (1, 2, 3))
    return lines.select("doc", "body", F.expr(
        f"posexplode(transform(arrays_zip({shifted}), w -> xxhash64(w.`0`, w.`1`, w.`2`))) as (start, hash)"
    )).select("hash", "doc", "body", "start")


def _cuts(passages: Column, lines: Column) -> Column:
    """What to cut of repeated passages, given as lines from ``begin`` up to ``end``: nothing of stock phrases.

    A sentence that a passage only begins or ends stays whole, unless much of it repeats.
    """
    def chars(begin: Column, end: Column) -> Column:
        return F.length(F.regexp_replace(F.array_join(F.slice(lines, begin + 1, end - begin), ""), r"\s+", " "))

    def ends_whole(line: Column) -> Column:
        return line.rlike(r"(\n|[.!?]\x20)\z")

    def with_bounds(x: Column) -> Column:
        """Adds the places in the passage where whole lines or sentences meet."""
        inside = F.transform(F.slice(lines, x.begin + 1, x.end - x.begin), lambda line, i: F.when(ends_whole(line), x.begin + i + 1))
        first = F.when((x.begin == 0) | ends_whole(F.get(lines, x.begin - 1)), x.begin)
        bounds = F.array_compact(F.concat(F.array(first), inside, F.array(F.when(x.end == F.size(lines), x.end))))
        return F.struct(x.begin.alias("begin"), x.end.alias("end"), bounds.alias("bounds"))

    def cut(x: Column) -> Column:
        first, last = F.get(x.bounds, F.lit(0)), F.get(x.bounds, F.size(x.bounds) - 1)
        begin = F.when(chars(x.begin, first) >= MIN_CHARS_INSIDE, x.begin).otherwise(first)
        end = F.when(chars(last, x.end) >= MIN_CHARS_INSIDE, x.end).otherwise(last)
        return F.when(
            (F.size(x.bounds) > 3) & (chars(first, last) >= MIN_CHARS), F.struct(begin.alias("begin"), end.alias("end"))
        ).when(chars(x.begin, x.end) >= MIN_CHARS_INSIDE, F.struct(x.begin.alias("begin"), x.end.alias("end")))

    return F.array_compact(F.transform(F.transform(passages, with_bounds), cut))


def drop_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with later occurrences of repeated passages of three or more lines cut from ``text``.

    Adds ``n_lines_removed`` (replacing a column of that name).  Rows and all
    other columns stay, also where nothing is left of a text, which is then
    empty.  A null text stays null.  Rows with the same id don't cut each other:
    repeated rows keep the same lines.  Texts of one or two lines have no
    window and stay as they are.
    """
    # One shuffle of small rows finds all later places; those in repeated rows share their rank with the first.
    places = Window.partitionBy("hash").orderBy("doc", "start")
    later = _windows(df, doc_id, text).withColumn("nth", F.rank().over(places)).where("nth > 1")
    cuts = later.groupBy("doc", "body").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    # Windows that overlap or adjoin make one passage.
    cuts = cuts.select(F.col("doc").alias("_cut_doc"), F.col("body").alias("_cut_body"), F.expr(
        "zip_with(filter(starts, (s, i) -> i = 0 or s > get(starts, i - 1) + 3),"
        " filter(starts, (s, i) -> i = size(starts) - 1 or s + 3 < get(starts, i + 1)),"
        " (a, b) -> struct(a as begin, b + 3 as end)) as _cuts"
    ))
    others = [c for c in df.columns if c != "n_lines_removed"]
    joined = df.select(*others).join(
        cuts, F.col(doc_id).eqNullSafe(F.col("_cut_doc")) & (F.xxhash64(text) == F.col("_cut_body")), "left"
    )
    joined = joined.withColumn("_lines", F.when(F.col("_cuts").isNotNull(), F.split(text, LINE_ENDS)))
    joined = joined.withColumn("_cuts", _cuts(F.col("_cuts"), F.col("_lines")))
    # What stays lies between one passage's end and the next one's begin.
    joined = joined.withColumn("_left", F.expr(
        "flatten(zip_with(concat(array(0), _cuts.end), concat(_cuts.begin, array(size(_lines))),"
        " (a, b) -> slice(_lines, a + 1, b - a)))"
    ))
    changed = F.size("_cuts") > 0
    new_text = F.when(changed, F.array_join("_left", "")).otherwise(F.col(text))
    removed = F.when(changed, F.size("_lines") - F.size("_left")).otherwise(0).cast("long")
    return joined.select(
        *[new_text.alias(c) if c == text else F.col(c) for c in others], removed.alias("n_lines_removed")
    )


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut, in the columns they came with."""
    return beside_own_columns(docs, ("doc_id", "text"), drop_repeated_lines)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left and the number of lines cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
