"""Per-author activity reports.

All of them reduce the fact tables to author grain with partial
(map-side) aggregation first, so a hot author such as a bot costs no more
than any other key. "Most frequent" picks are aggregates over
``min(struct(-n, tie_breaker))`` rather than windows, so no author's rows are
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repolens.functions.dates import list_timestamp, local_hour, weekday_index, weekday_name
from repolens.functions.taxonomy import extension, label
from repolens.functions.text import subject_words
from repolens.operators.scope import authored, dated, distinct_commits, touched_files


def author_summary(commits: DataFrame) -> DataFrame:
    """Commits per author and first/last commit time as shown in the author list.

    First and last are the smallest and largest date text (wall clock, offset
    ignored) shown as ``dd.MM.yyyy HH:mm``.
    """
    c = authored(distinct_commits(commits))
    return c.groupBy("author").agg(
        F.count(F.lit(1)).alias("commits"),
        list_timestamp(F.min("date")).alias("first_commit"),
        list_timestamp(F.max("date")).alias("last_commit"),
    )


def activity_bounds(commits: DataFrame, by: str = "author") -> DataFrame:
    """First and last wall-clock day per author or per repository (``by='repo_id'``)."""
    c = dated(distinct_commits(commits))
    if by == "author":
        c = authored(c)
    return c.groupBy(by).agg(F.min("day").alias("min_date"), F.max("day").alias("max_date"))


def author_totals(commits: DataFrame) -> DataFrame:
    """Distinct commits and distinct repositories per author."""
    return _totals(distinct_commits(commits))


def _totals(distinct: DataFrame) -> DataFrame:
    c = authored(distinct)
    return c.groupBy("author").agg(
        F.count(F.lit(1)).alias("total_commits"), F.count_distinct("repo_id").alias("repo_count")
    )


def avg_commits_per_active_day(commits: DataFrame) -> DataFrame:
    """Mean commits over the days an author committed at all, rounded half-even to 0.1."""
    return _avg_per_day(distinct_commits(commits))


def _avg_per_day(distinct: DataFrame) -> DataFrame:
    daily = authored(dated(distinct)).groupBy("author", "day").agg(F.count(F.lit(1)).alias("n"))
    return daily.groupBy("author").agg(
        F.bround(F.sum("n") / F.count(F.lit(1)), 1).alias("avg_commits")
    )


def most_common_word(commits: DataFrame) -> DataFrame:
    """Each author's most frequent subject word; ties to the smallest word."""
    return _top_word(distinct_commits(commits, ["author", "message"]))


def _top_word(distinct: DataFrame) -> DataFrame:
    words = authored(distinct).select(
        "author", F.explode(subject_words("message")).alias("word")
    )
    counts = words.groupBy("author", "word").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("author").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("word"))).alias("b"))
    return best.select("author", F.col("b.word").alias("word"), (-F.col("b.neg_n")).alias("n"))


def most_active_weekday(commits: DataFrame) -> DataFrame:
    """Each author's weekday (0 = Monday) with most commits; ties to the smallest weekday."""
    return _top_weekday(distinct_commits(commits))


def _top_weekday(distinct: DataFrame) -> DataFrame:
    c = authored(dated(distinct)).withColumn("weekday", weekday_index("day"))
    counts = c.groupBy("author", "weekday").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("author").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("weekday"))).alias("b"))
    return best.select(
        "author",
        F.col("b.weekday").alias("weekday"),
        weekday_name(F.col("b.weekday")).alias("weekday_name"),
        (-F.col("b.neg_n")).alias("n"),
    )


def activity_heatmap(commits: DataFrame) -> DataFrame:
    """Commits by weekday and hour, zero-filled over 7 weekdays x the hours the author used.

    The grid is built by exploding each (author, hour) into its seven
    weekdays - a generator over reduced data, not a cross join.
    """
    c = authored(dated(distinct_commits(commits))).select(
        "author", weekday_index("day").alias("weekday"), local_hour("date").alias("hour")
    )
    counts = c.groupBy("author", "weekday", "hour").agg(F.count(F.lit(1)).alias("commits"))
    grid = (
        counts.select("author", "hour")
        .distinct()
        .select("author", "hour", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    )
    return grid.join(counts, on=["author", "weekday", "hour"], how="left").select(
        "author",
        "weekday",
        weekday_name("weekday").alias("weekday_name"),
        "hour",
        F.coalesce("commits", F.lit(0)).cast("bigint").alias("commits"),
    )


def active_hours(commits: DataFrame) -> DataFrame:
    """Commits per author and wall-clock hour, labelled like ``9:00``."""
    c = authored(dated(distinct_commits(commits))).withColumn("hour", local_hour("date"))
    return c.groupBy("author", "hour").agg(F.count(F.lit(1)).alias("commits")).select(
        "author", "hour", F.concat(F.col("hour").cast("string"), F.lit(":00")).alias("hour_label"), "commits"
    )


def commits_by_repo(commits: DataFrame) -> DataFrame:
    """Distinct commits per author and repository, with the stored repository name."""
    c = authored(distinct_commits(commits, ["author", "repo"]))
    return c.groupBy("author", "repo_id").agg(F.min("repo").alias("repo"), F.count(F.lit(1)).alias("commits"))


def language_share(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changed paths per author across the seven languages of taxonomy C.

    Paths are merged across repositories; percent is of the author's
    classified paths.
    """
    ch = touched_files(changes, authored(distinct_commits(commits, ["author"])))
    files = ch.select("author", "dst_file").distinct().withColumn("language", label(extension("dst_file"), "c"))
    counts = files.where(F.col("language").isNotNull()).groupBy("author", "language").agg(
        F.count(F.lit(1)).alias("count")
    )
    totals = counts.groupBy("author").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "author").select(
        "author", "language", "count", (F.lit(100.0) * F.col("count") / F.col("_total")).alias("percent")
    )


def files_per_repo(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changed paths per author and repository name (repositories sharing a name merge)."""
    ch = touched_files(changes, authored(distinct_commits(commits, ["author"])), ["repo"])
    return ch.groupBy("author", "repo").agg(F.count_distinct("dst_file").alias("files"))


def author_profile(commits: DataFrame) -> DataFrame:
    """One row per author: totals, repositories, daily average, favourite word and weekday.

    The commits are deduplicated once, and all four parts read that result.
    """
    dc = distinct_commits(commits, ["author", "date", "message"])
    return (
        _totals(dc)
        .join(_avg_per_day(dc), "author", "left")
        .join(_top_word(dc).select("author", F.col("word").alias("top_word")), "author", "left")
        .join(_top_weekday(dc).select("author", "weekday", "weekday_name"), "author", "left")
        .select("author", "total_commits", "repo_count", "avg_commits", "top_word", "weekday", "weekday_name")
    )


@F.pandas_udf(StringType())
def _canonical_name(names):
    import unicodedata

    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))


def canonical_author(author):
    """NFC-normalised, lower-cased, whitespace-collapsed author name.

    Spark has no Unicode normalisation built in, so this one step is an
    Arrow-batched pandas UDF; callers apply it to distinct names only.
    """
    return _canonical_name(author)


def author_name_variants(commits: DataFrame) -> DataFrame:
    """Author names that differ only in case, spacing or Unicode form.

    The Python step runs over the distinct names, a set far smaller than the
    commit table.
    """
    per_name = authored(distinct_commits(commits)).groupBy("author").agg(F.count(F.lit(1)).alias("commits"))
    named = per_name.withColumn("canonical", canonical_author(F.col("author")))
    groups = named.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return named.join(groups, "canonical").select("author", "canonical", "variants", "commits")
