"""Team features, priority scoring, full-stack picks and team recommendations.

``scaling="rowwise"`` reproduces scores computed one author at a time, where
every min-max scaled term sees a single value and equals 0.5:
experience = 0.4 ln(commits + 1) + 0.3, activity = 4 + 2 regularity,
recency = 0.5. ``scaling="global"`` evaluates the formulas across all authors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.ranking import number_rows
from repolens.functions.scaling import scale_across
from repolens.functions.taxonomy import BACKEND_LANGUAGES, FRONTEND_LANGUAGES
from repolens.operators.languages import author_languages, language_scores, language_usage
from repolens.operators.productivity import developer_productivity

# Weights (experience, activity, recency) per priority; 'stability' uses
# 5 x regularity in place of recency.
PRIORITY_WEIGHTS = {
    "experience": (0.8, 0.1, 0.1),
    "stability": (0.3, 0.2, None),
    "speed": (0.3, 0.6, 0.1),
    "balanced": (0.4, 0.4, 0.2),
}
PRIORITIES = list(PRIORITY_WEIGHTS)

FEATURE_COLUMNS = [
    "author",
    "total_commits",
    "activity_duration",
    "avg_daily_commits",
    "lines_added",
    "lines_deleted",
    "primary_language",
    "languages",
    "regularity",
    "experience_score",
    "activity_score",
    "recency_score",
]


def team_features(
    commits: DataFrame,
    changes: DataFrame,
    scaling: str = "rowwise",
    line_counts: str = "per_side",
) -> DataFrame:
    """Productivity, languages and regularity joined per author, with the three scores."""
    prod = developer_productivity(commits, changes, line_counts)
    langs = author_languages(language_scores(language_usage(commits, changes, line_counts=line_counts), "fullstack"))
    # Regularity (active days over the active period) is productivity's activity frequency.
    joined = prod.withColumn("regularity", F.col("activity_frequency")).join(
        langs.select("author", "primary_language", "languages"), "author", "left"
    )
    if scaling == "rowwise":
        scored = joined.withColumns(
            {
                "experience_score": F.lit(0.4) * F.log(F.col("total_commits") + 1) + F.lit(0.3),
                "activity_score": F.lit(4.0) + F.lit(2.0) * F.col("regularity"),
                "recency_score": F.lit(0.5),
            }
        )
    elif scaling == "global":
        z = joined.withColumns(
            {
                "_lines": F.coalesce(F.col("lines_added"), F.lit(0)) + F.coalesce(F.col("lines_deleted"), F.lit(0)),
                "_cpd": F.coalesce(F.col("contribution_per_day"), F.lit(0.0)),
            }
        )
        s = scale_across(
            z,
            {
                "_s_duration": "activity_duration",
                "_s_lines": "_lines",
                "_s_daily": "avg_daily_commits",
                "_s_cpd": "_cpd",
                "recency_score": F.unix_date("last_commit"),
            },
        )
        scored = s.withColumns(
            {
                "experience_score": F.lit(0.4) * F.log(F.col("total_commits") + 1)
                + F.lit(0.3) * F.col("_s_duration")
                + F.lit(0.3) * F.col("_s_lines"),
                "activity_score": F.lit(10.0)
                * (F.lit(0.6) * F.col("_s_daily") + F.lit(0.2) * F.col("_s_cpd") + F.lit(0.2) * F.col("regularity")),
            }
        )
    else:
        raise ValueError(f"scaling must be 'rowwise' or 'global', not {scaling!r}")
    return scored.select(*FEATURE_COLUMNS, "avg_commit_size")


def effective_priority(priority: str | None) -> str:
    """Known priorities are matched exactly; anything else means 'balanced'."""
    return priority if priority in PRIORITY_WEIGHTS else "balanced"


def total_score(priority: str | None) -> Column:
    e, a, r = PRIORITY_WEIGHTS[effective_priority(priority)]
    E, A = F.col("experience_score"), F.col("activity_score")
    if r is None:
        return F.lit(e) * E + F.lit(a) * A + F.lit(5.0) * F.col("regularity")
    return F.lit(e) * E + F.lit(a) * A + F.lit(r) * F.col("recency_score")


def _by_score() -> list[Column]:
    return [F.col("total_score").desc(), F.col("author").asc()]


def score_team(features: DataFrame, priority: str | None = "balanced") -> DataFrame:
    """Every author's total score under a priority, ranked from 1 (ties by name).

    Authors are ranked by ranges of their score, not in one task.
    """
    return number_rows(features.withColumn("total_score", total_score(priority)), _by_score(), "rank")


def fullstack_team(scored: DataFrame, others: int = 3) -> DataFrame:
    """Best back-end author, best front-end author and the best ``others`` of the rest.

    Each pick is a distributed top-k over the scored authors; the result has
    at most ``others + 2`` rows, re-ranked by score.
    """
    backend = scored.where(F.col("primary_language").isin(BACKEND_LANGUAGES)).orderBy(*_by_score()).limit(1)
    frontend = scored.where(F.col("primary_language").isin(FRONTEND_LANGUAGES)).orderBy(*_by_score()).limit(1)
    specialists = backend.withColumn("role", F.lit("backend")).unionByName(frontend.withColumn("role", F.lit("frontend")))
    rest = (
        scored.join(specialists.select("author"), "author", "left_anti")
        .orderBy(*_by_score())
        .limit(others)
        .withColumn("role", F.lit("other"))
    )
    team = specialists.unionByName(rest)
    return team.select(
        F.row_number().over(Window.orderBy(*_by_score())).cast("int").alias("rank"),
        "author",
        "role",
        "primary_language",
        "total_score",
    )


def team_size(kloc: Column, candidates: Column) -> Column:
    """min(max(3, ceil(kloc / 50)), max(2, floor(sqrt(kloc))), candidates)."""
    return F.least(
        F.greatest(F.lit(3), F.ceil(kloc / F.lit(50)).cast("int")),
        F.greatest(F.lit(2), F.floor(F.sqrt(kloc)).cast("int")),
        candidates.cast("int"),
    )


# Largest team any valid request (at most 1000 KLOC) can get: min(max(3, 20), max(2, 31)) = 20.
MAX_TEAM = min(max(3, math.ceil(1000 / 50)), max(2, math.floor(math.sqrt(1000))))


def ranked_candidates(features: DataFrame) -> DataFrame:
    """Candidate lists for every priority and both selection modes, in one plan.

    Rows ``(priority, fullstack, rank, author, total_score, candidates)``:
    ``fullstack=False`` ranks all authors, ``True`` ranks the full-stack
    picks. Each author row is fanned out to the four priorities with
    ``explode`` (a generator, not a join) and ranked by windows partitioned
    by priority over author-grain rows. Only ranks up to the largest possible
    team are kept, so the result has a fixed bound of 4 x (20 + 5) rows.
    """
    per_priority = features.withColumn("_p", F.explode(F.array(*[F.lit(p) for p in PRIORITIES])))
    score = None
    for p in PRIORITIES:
        expr = total_score(p)
        score = F.when(F.col("_p") == p, expr) if score is None else score.when(F.col("_p") == p, expr)
    scored = per_priority.withColumn("total_score", score).withColumnRenamed("_p", "priority")
    order = [F.col("total_score").desc(), F.col("author").asc()]
    by_priority = Window.partitionBy("priority")
    # the limits apply in every task before the shuffle, so no task sees all authors
    best = scored.withColumn("rank", F.row_number().over(by_priority.orderBy(*order)).cast("int")).where(F.col("rank") <= MAX_TEAM)
    everyone = best.select("priority", F.lit(False).alias("fullstack"), "rank", "author", "total_score").withColumn(
        "candidates", features.select(F.count(F.lit(1))).scalar()
    )
    # Full-stack picks: the best back-end and front-end author per priority, then the best others.
    role = (
        F.when(F.col("primary_language").isin(BACKEND_LANGUAGES), F.lit("backend"))
        .when(F.col("primary_language").isin(FRONTEND_LANGUAGES), F.lit("frontend"))
    )
    by_role = Window.partitionBy("priority", "_role").orderBy(*order)
    specialists = (
        scored.withColumn("_role", role)
        .where(F.col("_role").isNotNull())
        .withColumn("_role_rank", F.row_number().over(by_role))
        .where(F.col("_role_rank") == 1)
        .select("priority", "author", "total_score")
    )
    others = best.join(specialists, ["priority", "author"], "left_anti").withColumn(
        "_other_rank", F.row_number().over(by_priority.orderBy("rank"))
    )
    picks = specialists.unionByName(others.where(F.col("_other_rank") <= 3).select("priority", "author", "total_score"))
    stack = picks.withColumn("rank", F.row_number().over(by_priority.orderBy(*order)).cast("int")).withColumn(
        "candidates", F.count(F.lit(1)).over(by_priority)
    )
    return everyone.unionByName(
        stack.select("priority", F.lit(True).alias("fullstack"), "rank", "author", "total_score", "candidates")
    )


def developer_ratings(features: DataFrame) -> DataFrame:
    """Team rating report under the 'balanced' priority; scores to 2 decimals, size to 0."""
    scored = features.withColumn("total_score", total_score("balanced"))
    return scored.select(
        "author",
        F.round("experience_score", 2).alias("experience_score"),
        F.round("activity_score", 2).alias("activity_score"),
        F.round("regularity", 2).alias("regularity"),
        "primary_language",
        "total_commits",
        F.round("avg_commit_size", 0).alias("avg_commit_size"),
        F.round("total_score", 2).alias("total_score"),
    )
