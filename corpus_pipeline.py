"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on everything that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktier.llm.line_dedup import cut_repeated_passages
from ticktier.llm.packing import training_sequences
from ticktier.llm.quality import keep_good_documents
from ticktier.llm.simhash import keep_one_of_each_group
from ticktier.llm.tables import read_table, stored

STAGES = [
    ("quality rules", lambda spark, docs, sf_dir: keep_good_documents(docs)),
    ("line dedup", lambda spark, docs, sf_dir: cut_repeated_passages(docs)),
    ("near duplicates", lambda spark, docs, sf_dir: keep_one_of_each_group(docs)),
    ("packing", lambda spark, docs, sf_dir: training_sequences(docs)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; each stage's result is kept as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
