"""Per-repository reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.dates import local_day
from repolens.functions.taxonomy import extension, label
from repolens.operators.scope import (
    COMMIT_KEY,
    authored,
    counted_lines,
    dated,
    distinct_commits,
    matched_changes,
    real_file,
)


def top_authors(commits: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with most distinct commits in each repository; ties by name.

    The window runs on (repo_id, author) counts, and ``rank <= k`` lets Spark
    apply a partial per-partition limit before the shuffle.
    """
    counts = authored(distinct_commits(commits)).groupBy("repo_id", "author").agg(F.count(F.lit(1)).alias("commits"))
    w = Window.partitionBy("repo_id").orderBy(F.col("commits").desc(), F.col("author").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("repo_id", "rank", "author", "commits")
    )


def change_totals(commits: DataFrame, changes: DataFrame, line_counts: str = "per_side") -> DataFrame:
    """Added and deleted lines per repository and author, counted per stored side row or per hunk."""
    known = authored(distinct_commits(commits)).select(*COMMIT_KEY, "author")
    ch = counted_lines(changes, line_counts).join(known, COMMIT_KEY)
    return ch.groupBy("repo_id", "author").agg(
        F.sum("count_add").cast("bigint").alias("lines_added"), F.sum("count_del").cast("bigint").alias("lines_deleted")
    )


def contribution_by_category(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Commits per repository, author and category of the commit's first changed file.

    The first file is the dst_file of the smallest hunk_no, taken with
    ``min(struct(hunk_no, dst_file))`` per commit; commits without changes
    get a NULL category.
    """
    c = authored(distinct_commits(commits)).select(*COMMIT_KEY, "author")
    first = (
        changes.groupBy(*COMMIT_KEY)
        .agg(F.min(F.struct("hunk_no", "dst_file")).alias("f"))
        .select(*COMMIT_KEY, label(extension(F.col("f.dst_file")), "d").alias("category"))
    )
    return (
        c.join(first, COMMIT_KEY, "left")
        .groupBy("repo_id", "author", "category")
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def participation_history(commits: DataFrame) -> DataFrame:
    """Commits per repository, wall-clock day and author; no zero rows."""
    c = authored(dated(distinct_commits(commits)))
    return c.groupBy("repo_id", "day", "author").agg(F.count(F.lit(1)).alias("commits"))


def file_commit_counts(changes: DataFrame) -> DataFrame:
    """Distinct commits per repository and path, over all change rows (orphans included)."""
    return (
        changes.where(real_file())
        .groupBy("repo_id", "dst_file")
        .agg(F.count_distinct("commit").alias("commits"))
    )


def repo_summary(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """One overview row per repository with at least one commit."""
    c = distinct_commits(commits, ["author", "date", "repo"])
    base = c.withColumn("day", local_day("date")).groupBy("repo_id").agg(
        F.min("repo").alias("repo"),
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("author").alias("authors"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )
    ch = matched_changes(changes, c, ["count_add", "count_del", "dst_file"], [])
    lines = ch.groupBy("repo_id").agg(
        F.sum("count_add").alias("lines_added"),
        F.sum("count_del").alias("lines_deleted"),
        F.count_distinct(F.when(real_file(), F.col("dst_file"))).alias("files"),
    )
    return base.join(lines, "repo_id", "left").select(
        "repo_id",
        "repo",
        "commits",
        "authors",
        "min_date",
        "max_date",
        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce("lines_deleted", F.lit(0)).cast("bigint").alias("lines_deleted"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
    )


def file_hotspots(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Churn per repository, file and calendar quarter of the commit's wall-clock day.

    lines_changed sums count_add + count_del over the distinct change rows
    (every side row counting, like the other line totals); commits and
    authors are distinct counts. Only real paths and dated commits count.
    """
    dc = dated(distinct_commits(commits))
    ch = matched_changes(changes, dc, ["dst_file", "count_add", "count_del"], ["author", "day"]).where(real_file())
    return (
        ch.withColumn("quarter", F.trunc("day", "quarter"))
        .groupBy("repo_id", "dst_file", "quarter")
        .agg(
            F.sum(F.col("count_add") + F.col("count_del")).cast("bigint").alias("lines_changed"),
            F.count_distinct("commit").alias("commits"),
            F.count_distinct("author").alias("authors"),
        )
    )


def bus_factor(commits: DataFrame, changes: DataFrame, share: float = 0.5) -> DataFrame:
    """Per repository: the fewest authors whose changed lines reach ``share`` of its total.

    Authors are ranked by changed lines (ties by name); the window runs over
    one row per (repository, author). Repositories without changed lines by a
    known author have no row.
    """
    per_author = change_totals(commits, changes).select(
        "repo_id", "author", (F.col("lines_added") + F.col("lines_deleted")).alias("lines")
    )
    w = Window.partitionBy("repo_id").orderBy(F.col("lines").desc(), F.col("author").asc())
    running = per_author.withColumns(
        {
            "_rank": F.row_number().over(w),
            "_cum": F.sum("lines").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_total": F.sum("lines").over(Window.partitionBy("repo_id")),
        }
    )
    return (
        running.where(F.col("_total") > 0)
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("authors"),
            F.max("_total").cast("bigint").alias("lines_changed"),
            F.min(F.when(F.col("_cum") >= F.lit(share) * F.col("_total"), F.col("_rank"))).cast("int").alias("bus_factor"),
        )
    )


def author_tenure(commits: DataFrame) -> DataFrame:
    """Per repository and author: first and last active day, active days, commits, and idle days.

    ``days_idle`` counts the days from the author's last commit to the
    repository's last active day, so the report needs no clock and gives the
    same answer whenever it runs. Both aggregates are per key with map-side
    combining; the repository's last day is joined back on repo_id.
    """
    c = authored(dated(distinct_commits(commits)))
    per_author = c.groupBy("repo_id", "author").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
        F.count(F.lit(1)).alias("commits"),
    )
    repo_last = dated(distinct_commits(commits)).groupBy("repo_id").agg(F.max("day").alias("_repo_last"))
    return per_author.join(repo_last, "repo_id").select(
        "repo_id", "author", "first_day", "last_day", "active_days", "commits",
        F.datediff("_repo_last", "last_day").alias("days_idle"),
    )
