"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.llm.corpus import read_corpus
from repolens.llm.exact_dedup import drop_exact_duplicates
from repolens.llm.mixing import mix_corpus
from repolens.llm.near_dedup import drop_near_duplicates
from repolens.llm.packing import pack_corpus
from repolens.llm.quality import drop_low_quality
from repolens.plans.workspace import RoundTables, temporary_tables


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus(spark, root, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents until every source has its target weight."""
    return mix_corpus(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the mixed documents into training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("quality", quality),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``.

    A stage's own tables and its input go once its result is written.
    """
    tables, path = RoundTables(spark, "corpus-pipeline"), None
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        with temporary_tables():
            docs, new_path = tables.keep(stage(spark, docs, root), name)
        tables.release(path)
        path = new_path
    return STAGES[-1][1](spark, docs, root)
