"""Who looks after which directory, and what work stands behind which ticket."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.dates import local_day
from repolens.operators.periods import commit_lines
from repolens.operators.scope import COMMIT_KEY, authored, distinct_commits, filter_date_range, real_file


def code_owners(
    commits: DataFrame, changes: DataFrame,
    start: _dt.date | str | None = None, end: _dt.date | str | None = None, authors: Iterable[str] | None = None,
) -> DataFrame:
    """The main contributor of every directory, counting commits in or below it; '' is the whole repository.

    Ties go to the first name. A period or a choice of authors limits the commits
    that count; without a period, commits without a date count too.
    """
    chosen = authored(distinct_commits(commits))
    if start is not None or end is not None:
        chosen = filter_date_range(chosen, start, end)
    if authors is not None:
        chosen = chosen.where(F.col("author").isin(list(authors)))
    parts = F.split("dst_file", "/")
    directories = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    touched = changes.where(real_file()).select(*COMMIT_KEY, F.explode(directories).alias("directory")).distinct()
    work = touched.join(chosen.select(*COMMIT_KEY, "author"), COMMIT_KEY)
    work = work.groupBy("repo_id", "directory", "author").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("less"), "author")).alias("most")
    owned = work.groupBy("repo_id", "directory").agg(most, F.sum("n").alias("commits"), F.count(F.lit(1)).alias("authors"))
    return owned.select("repo_id", "directory", F.col("most.author").alias("owner"), (-F.col("most.less")).alias("owner_commits"), "commits", "authors")


def issue_effort(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Commits, people, time span and changed lines behind every issue number (``#123``) that subjects name.

    A commit that names several issues counts in full for each. A hunk's lines count once.
    """
    numbers = F.array_distinct(F.regexp_extract_all("message", F.lit("#([0-9]+)"), F.lit(1)))
    named = distinct_commits(commits, ["author", "date", "message"]).select(*COMMIT_KEY, "author", local_day("date").alias("day"), F.explode(numbers).alias("issue"))
    own = changes.join(named.select(*COMMIT_KEY).distinct(), COMMIT_KEY, "left_semi")
    totals = named.join(commit_lines(own, "per_hunk"), COMMIT_KEY, "left").groupBy("repo_id", "issue").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("author").alias("authors"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce(F.sum("deleted"), F.lit(0)).cast("bigint").alias("lines_deleted"),
    )
    paths = changes.where(real_file()).select(*COMMIT_KEY, "dst_file").distinct()
    files = paths.join(named, COMMIT_KEY).groupBy("repo_id", "issue").agg(F.count_distinct("dst_file").alias("_files"))
    joined = totals.join(files, ["repo_id", "issue"], "left")
    return joined.withColumn("files", F.coalesce("_files", F.lit(0)).cast("bigint")).drop("_files")
