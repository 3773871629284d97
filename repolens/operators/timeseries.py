"""Daily commit series with zero-filled gaps and trailing means.

The day spine is generated with ``explode(sequence(first, last))`` per series,
so its size is bounded by the calendar span, not by the data. Trailing means
use windows partitioned by repository over that spine (at most one row per
day per repository); the all-repository series is a single spine of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.scope import authored, dated, distinct_commits


def daily_commits(commits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Commits per wall-clock day (per ``by`` group), every day from first to last present."""
    by = list(by or [])
    counts = dated(distinct_commits(commits)).groupBy(*by, "day").agg(F.count(F.lit(1)).alias("commit_count"))
    spine = (
        counts.groupBy(*by)
        .agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
        .select(*by, F.explode(F.sequence("_first", "_last")).alias("day"))
    )
    return spine.join(counts, on=[*by, "day"], how="left").select(
        *by, "day", F.coalesce("commit_count", F.lit(0)).cast("bigint").alias("commit_count")
    )


def moving_averages(daily: DataFrame, by: list[str] | None = None, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Trailing means over the day and the k-1 days before it; NULL until the window is full.

    ``daily`` must be gap-free per series (as ``daily_commits`` returns).
    """
    by = list(by or [])
    w = Window.partitionBy(*by).orderBy("day") if by else Window.orderBy("day")
    out = daily
    for k in windows:
        frame = w.rowsBetween(-(k - 1), 0)
        out = out.withColumn(
            f"ma_{k}",
            F.when(F.count(F.lit(1)).over(frame) == k, F.avg("commit_count").over(frame)),
        )
    return out


def contributor_retention(commits: DataFrame) -> DataFrame:
    """How many of the authors who started in a quarter still commit in each later quarter.

    An author starts with their earliest commit in any repository. Each cohort has
    a row for every quarter from its own to the latest, quarters without activity included.
    """
    quarter = (4 * F.year("day") + F.quarter("day")).alias("quarter")
    active = authored(dated(distinct_commits(commits))).select("author", quarter).distinct()
    started = active.groupBy("author").agg(F.min("quarter").alias("start"))
    cohorts = started.groupBy("start").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = active.agg(F.max("quarter")).scalar()
    every = cohorts.select("start", "cohort_size", F.explode(F.sequence(F.lit(0), latest - F.col("start"))).alias("quarters_later"))
    seen = active.join(started, "author").groupBy("start", (F.col("quarter") - F.col("start")).alias("quarters_later")).agg(F.count(F.lit(1)).alias("active"))
    filled = every.join(seen, ["start", "quarters_later"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("long"))
    first_day = F.make_date(F.floor((F.col("start") - 1) / 4).cast("int"), (3 * ((F.col("start") - 1) % 4) + 1).cast("int"), F.lit(1))
    return filled.select(first_day.alias("cohort"), "quarters_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"))
