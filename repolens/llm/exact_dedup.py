"""Exact duplicate removal that copies of one text cannot slow down.

A text's digest ignores white space. Misra-Gries summaries, one per task and
merged to at most ``counters`` entries, name every digest that holds more than
1/counters of all rows. Their winners are counted exactly, broadcast, and
applied where the rows lie, so a text that makes up a third of the corpus is
never shuffled. All other digests meet by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import ROW, keep_rows, numbered, read_corpus
from repolens.plans.workspace import RoundTables

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def frequent_values(values: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` values of a one-column frame, among them all that exceed 1/counters of its rows."""
    (name,) = values.columns

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[name].value_counts(), fill_value=0)
            if len(summary) > counters:
                summary = summary - summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > 0]
        yield pd.DataFrame({name: summary.index, "n": summary.to_numpy("int64")})

    partial = values.mapInPandas(summarise, f"{name} {values.schema[0].dataType.simpleString()}, n long")
    return partial.groupBy(name).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), name).limit(counters).select(name)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None, counters: int = 1024
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``,
    and ``row_col`` if given. The longest original text stays, then the
    smallest id, null ids last. Of rows repeated with the same id and text one
    is kept. A null text counts as empty; empty texts equal each other. Other
    columns are ignored; an empty table gives an empty result.
    """
    tables = RoundTables(docs.sparkSession, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests, _ = tables.keep(
        docs.select(
            F.col(id_col).alias("id"),
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
            F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.length(text).alias("chars"),
        ),
        "digests",
    )
    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row"))
    winner = [F.count("*").alias("group_size"), best.alias("best")]

    frequent = F.broadcast(frequent_values(digests.select("digest"), counters))
    winners, _ = tables.keep(digests.join(frequent, "digest").groupBy("digest").agg(*winner), "winners")
    winners = F.broadcast(winners)  # at most `counters` rows

    rest = digests.join(winners, "digest", "left_anti")
    judged = digests.join(winners, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*winner), "digest"))
    return judged.select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *([F.col("row").alias(row_col)] if row_col else []),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns unchanged."""
    rows = numbered(docs, "exact-dedup")
    judged = exact_duplicates(rows.select(ROW, "document.doc_id", "document.text"), row_col=ROW)
    return keep_rows(rows, judged.where("kept"))


def corpus_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus: which copy of its text stays."""
    return exact_duplicates(read_corpus(spark, root, "documents"))
