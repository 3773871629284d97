"""Reading corpus tables and giving rows an identity of their own."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.plans.workspace import RoundTables, session_setting

ROW = "_row"
BATCH_BYTES = 8 << 20


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root`` (a parquet file or folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand texts to Python in batches of bounded bytes: 10,000 long texts at once would fill the memory beside the heap."""
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs``, each packed into the column ``document``, with a stable row number in ``_row``.

    Identifiers can be null or repeated, so stages that keep or drop rows
    decide by row number. The rows are written once: numbers given on the fly
    would change when a lost task runs again.
    """
    rows = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias(ROW))
    return RoundTables(docs.sparkSession, job).keep(rows, "rows")[0]


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of a numbered table whose number is in ``kept``, with their own columns only."""
    return rows.join(kept.select(ROW), ROW, "left_semi").select("document.*")
