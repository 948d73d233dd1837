"""The main text of web pages.

A page is a row of text blocks.  A linear-chain conditional random field says
for each whether it belongs to the article, from the elements that it stands in
and from its own text, and with regard to its neighbours.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktier.llm.crf import ChainModel, fit
from ticktier.llm.labelled_pages import labelled_page
from ticktier.llm.page_blocks import blocks
from ticktier.llm.tables import read_table

#: Labelled pages that the model is trained on.
TRAINING_PAGES = 400


@lru_cache(maxsize=1)
def trained_model(pages: int = TRAINING_PAGES) -> ChainModel:
    labelled = [labelled_page(seed) for seed in range(pages)]
    return fit([[features for _, features in blocks(html)] for html, _ in labelled], [labels for _, labels in labelled])


def main_text(html: str, model: ChainModel) -> str:
    """The article's blocks, joined by line breaks."""
    found = blocks(html)
    labels = model.decode([features for _, features in found])
    return "\n".join(text for (text, _), label in zip(found, labels, strict=True) if label)


def extract_main_text(df: DataFrame, html: str = "html", model: ChainModel | None = None) -> DataFrame:
    """``df`` with the main ``text`` of each page and its length ``n_chars``, replacing columns of those names.

    White space inside a block becomes one space.  A null page counts as empty,
    and a page without an article has an empty text.
    """
    model = model or trained_model()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "", model) for page in pages], dtype="object")

    others = [F.col(c) for c in df.columns if c not in ("text", "n_chars")]
    out = df.select(*others, extract(html).alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
