"""Following files through their renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.dates import commit_instant
from repolens.operators.scope import COMMIT_KEY, distinct_commits, real_file
from repolens.plans.workspace import RoundTables


def _last_paths(renames: DataFrame, tables: RoundTables) -> DataFrame:
    """``renames`` with ``file``, the path that following later renames leads to.

    Every rename points to the next one of the path it made; pointers are doubled
    until none is left, so a chain of thousands takes a dozen rounds.
    """
    later = renames.select("repo_id", F.col("src_file").alias("path"), F.col("at").alias("next"), "since")
    onward = (F.col("path") == F.col("dst_file")) & (F.col("next") > F.col("at")) & (F.col("since").isNull() | (F.col("since") <= F.col("at")))
    joined = renames.drop("since").alias("r").join(later.withColumnRenamed("repo_id", "_repo"), onward & (F.col("repo_id") == F.col("_repo")), "left")
    links = joined.select("repo_id", "src_file", "at", F.col("dst_file").alias("file"), F.col("path").alias("next_src"), "next")
    links, path = tables.keep(links, "renames")
    while not links.where("next is not null").isEmpty():
        up = links.select("repo_id", F.col("src_file").alias("next_src"), F.col("at").alias("next"), F.col("file").alias("_file"), F.col("next_src").alias("_src"), F.col("next").alias("_next"))
        doubled = links.join(up, ["repo_id", "next_src", "next"], "left")
        doubled = doubled.select("repo_id", "src_file", "at", F.coalesce("_file", "file").alias("file"), F.col("_src").alias("next_src"), F.col("_next").alias("next"))
        links, new_path = tables.keep(doubled, "renames")
        tables.release(path)
        path = new_path
    return renames.join(links.select("repo_id", "src_file", "at", "file"), ["repo_id", "src_file", "at"])


def _real(path: str) -> Column:
    return F.when(real_file(path), F.col(path))


def file_lineage(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per repository and file under its latest path, with its older paths, commits and authors.

    A change belongs to the path it left, or for a deletion to the one it removed,
    and follows the first later rename of that path, then the next, until none
    follows. Commits are in the order of their instant, then hash; those without
    a valid date are left out.
    """
    tables = RoundTables(commits.sparkSession, "file-lineage")
    at = F.struct(F.unix_micros(commit_instant("date")).alias("instant"), "commit")
    known = distinct_commits(commits, ["author", "date"]).withColumn("at", at).where("at.instant is not null").drop("date")
    paths = changes.select(*COMMIT_KEY, "src_file", "dst_file").distinct()
    paths = paths.join(known, COMMIT_KEY).withColumn("path", F.coalesce(_real("dst_file"), _real("src_file"))).where("path is not null")
    paths, _ = tables.keep(paths, "paths")

    moved = paths.where(real_file("src_file") & real_file("dst_file") & (F.col("src_file") != F.col("dst_file")))
    moved = moved.groupBy("repo_id", "src_file", "at").agg(F.min("dst_file").alias("dst_file"))
    before = F.lag("at").over(Window.partitionBy("repo_id", "src_file").orderBy("at"))
    renames, _ = tables.keep(moved.withColumn("since", before), "moves")
    ends = _last_paths(renames, tables).select(F.col("repo_id").alias("_repo"), F.col("src_file").alias("_src"), F.col("at").alias("_until"), "since", "file")

    # the renames of a path divide time between them, so a change meets one at most
    next_rename = (F.col("repo_id") == F.col("_repo")) & (F.col("path") == F.col("_src")) & (F.col("at") < F.col("_until")) & (F.col("since").isNull() | (F.col("since") <= F.col("at")))
    followed = paths.join(ends, next_rename, "left").withColumn("file", F.coalesce("file", "path"))
    every = F.array_compact(F.array(_real("src_file"), _real("dst_file")))
    older = followed.select("repo_id", "file", F.explode(every).alias("old")).distinct().groupBy("repo_id", "file")
    older = older.agg(F.array_sort(F.collect_list(F.when(F.col("old") != F.col("file"), F.col("old")))).alias("old_paths"))
    work = followed.groupBy("repo_id", "file").agg(F.count_distinct("commit").alias("commits"), F.count_distinct("author").alias("authors"))
    return older.join(work, ["repo_id", "file"])
