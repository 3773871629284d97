"""Whole reports over a chosen period, and how the use of languages changes over the years.

The caller's choice of period, repository and authors is applied to the
commits first; changes are then read for those commits alone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.dates import local_hour
from repolens.functions.taxonomy import extension, label
from repolens.operators.authors import author_totals
from repolens.operators.scope import COMMIT_KEY, authored, counted_lines, dated, distinct_commits, real_file, scope_commits, touched_files


def commit_lines(changes: DataFrame, line_counts: str) -> DataFrame:
    """Added and deleted lines per commit, each hunk counting once or each stored side row."""
    return counted_lines(changes, line_counts).groupBy(*COMMIT_KEY).agg(F.sum("count_add").alias("added"), F.sum("count_del").alias("deleted"))


def repository_report(
    commits: DataFrame,
    changes: DataFrame,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    repo_id: int | None = None,
    authors: Iterable[str] | None = None,
    line_counts: str = "per_hunk",
) -> DataFrame:
    """Each contributor's work in each repository: commits, active days, kinds of work, lines and files.

    A commit counts as code, documentation or other by the first file it
    changed, and as unchanged if it has no changes; the four sum to ``commits``.
    """
    chosen = authored(dated(distinct_commits(scope_commits(commits, repo_id, authors, start, end))))
    own = changes.join(chosen.select(*COMMIT_KEY), COMMIT_KEY, "left_semi")
    first = own.groupBy(*COMMIT_KEY).agg(F.min(F.struct("hunk_no", "dst_file")).alias("first"))
    first = first.select(*COMMIT_KEY, label(extension(F.col("first.dst_file")), "d").alias("kind"))
    work = chosen.join(first, COMMIT_KEY, "left").join(commit_lines(own, line_counts), COMMIT_KEY, "left")
    totals = work.groupBy("repo_id", "author").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("day").alias("active_days"),
        *[F.count_if(F.col("kind").eqNullSafe(kind)).alias(name) for kind, name in (("Code", "code"), ("Documentation", "documentation"), ("Other", "other"), (None, "unchanged"))],
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce(F.sum("deleted"), F.lit(0)).cast("bigint").alias("lines_deleted"),
    )
    files = touched_files(changes, chosen).groupBy("repo_id", "author").agg(F.count_distinct("dst_file").alias("_files"))
    joined = totals.join(files, ["repo_id", "author"], "left")
    return joined.withColumn("files", F.coalesce("_files", F.lit(0)).cast("bigint")).drop("_files")


def author_report(
    commits: DataFrame,
    changes: DataFrame,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    repo_id: int | None = None,
    authors: Iterable[str] | None = None,
) -> DataFrame:
    """Authors active in the period: lifetime totals over all repositories beside what they did in the period.

    The busiest hour is the smallest of those with most commits, the main
    language that of most changed files, ties by name.
    """
    chosen = authored(distinct_commits(scope_commits(commits, repo_id, authors, start, end)))
    active = chosen.groupBy("author").agg(
        F.count(F.lit(1)).alias("period_commits"), F.count_distinct("repo_id").alias("period_repos")
    )
    hours = chosen.groupBy("author", local_hour("date").alias("hour")).agg(F.count(F.lit(1)).alias("n")).where("hour is not null")
    hours = hours.groupBy("author").agg(F.min(F.struct(-F.col("n"), "hour"))["hour"].alias("busiest_hour"))
    files = touched_files(changes, chosen).select("author", "dst_file").distinct()
    files = files.groupBy("author", label(extension("dst_file"), "c").alias("language")).agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("language").isNotNull(), F.struct(-F.col("n"), "language"))
    files = files.groupBy("author").agg(F.sum("n").alias("files"), F.min(known)["language"].alias("main_language"))
    joined = active.join(author_totals(commits), "author").join(hours, "author", "left").join(files, "author", "left")
    return joined.select(
        "author", "total_commits", "repo_count", "period_commits", "period_repos", "busiest_hour",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "main_language",
    )


def language_trends(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Per language and year: commits, authors, changed lines and their share of the year's lines.

    A hunk counts once per language. Lines are summed per commit before its
    author and year are joined, so a popular language never gathers its changes.
    """
    labelled = changes.where(real_file()).withColumn("language", label(extension("dst_file"), "b")).where("language is not null")
    hunks = labelled.groupBy(*COMMIT_KEY, "language", "hunk_no").agg(F.max(F.col("count_add") + F.col("count_del")).alias("lines"))
    per_commit = hunks.groupBy(*COMMIT_KEY, "language").agg(F.sum("lines").alias("lines"))
    work = per_commit.join(dated(distinct_commits(commits)), COMMIT_KEY)
    trends = work.groupBy("language", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("commits"), F.count_distinct("author").alias("authors"), F.sum("lines").cast("bigint").alias("lines")
    )
    return trends.withColumn("share", F.try_divide("lines", F.sum("lines").over(Window.partitionBy("year"))))
