"""Readers for the stored tables and the raw exports.

A table lives at ``<root>/<name>.parquet`` (a file or a directory of parquet
files, possibly partitioned by ``repo_id``). Reads always use the declared
schema, so column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from repolens.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class History:
    """The three stored tables of a history store."""

    repos: DataFrame
    commits: DataFrame
    changes: DataFrame


def read_history(spark: SparkSession, root: str) -> History:
    return History(
        repos=read_table(spark, root, "repo_path"),
        commits=read_table(spark, root, "git_commit_history"),
        changes=read_table(spark, root, "git_diff"),
    )


def read_commit_log_text(spark: SparkSession, path: str, repo_path: str) -> DataFrame:
    """Read a raw ``git log`` export (one commit per line) as commit_log_lines rows."""
    from pyspark.sql import functions as F

    return spark.read.text(path).select(F.lit(repo_path).alias("repo_path"), F.col("value").alias("line"))


def read_patch_log_text(spark: SparkSession, path: str, repo_path: str) -> DataFrame:
    """Read a raw ``git log -p`` export as one record per commit.

    Records are split on ``"\\ncommit "`` so a file split never cuts a commit in
    two; the separator is put back so every record starts with its commit line.
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("lineSep", "\ncommit ").text(path)
    record = F.when(F.col("value").startswith("commit "), F.col("value")).otherwise(
        F.concat(F.lit("commit "), F.col("value"))
    )
    return raw.where(F.length("value") > 0).select(F.lit(repo_path).alias("repo_path"), record.alias("record"))
