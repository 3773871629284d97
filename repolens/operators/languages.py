"""Language usage, scores and experts.

Scores are min-max scaled within each language. The per-language bounds are
one aggregate over (author, language) rows whose size is bounded by the
fixed taxonomy, joined back on the language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.scaling import scale_within
from repolens.functions.taxonomy import extension, label, project_languages
from repolens.operators.scope import COMMIT_KEY, authored, counted_lines, distinct_commits


def language_usage(commits: DataFrame, changes: DataFrame, taxonomy: str = "b", line_counts: str = "per_side") -> DataFrame:
    """Per author and language: distinct commit hashes and added plus deleted lines, per stored side row or per hunk.

    Under taxonomy ``b`` unlabelled paths (``/dev/null`` included) are
    dropped; under ``a`` they count as ``Other``.
    """
    known = authored(distinct_commits(commits)).select(*COMMIT_KEY, "author")
    labelled = changes.withColumn("language", label(extension("dst_file"), taxonomy)).where(F.col("language").isNotNull())
    return counted_lines(labelled, line_counts, ["language"]).join(known, COMMIT_KEY).groupBy("author", "language").agg(
        F.count_distinct("commit").alias("commits"),
        F.sum(F.col("count_add") + F.col("count_del")).cast("bigint").alias("lines"),
    )


def _score(usage: DataFrame, w_commits: float, w_lines: float) -> DataFrame:
    s = scale_within(usage, ["language"], {"_sc": "commits", "_sl": "lines"})
    return s.withColumn("score", F.lit(w_commits) * F.col("_sc") + F.lit(w_lines) * F.col("_sl")).drop("_sc", "_sl")


def language_scores(usage: DataFrame, project_type: str | None = "backend") -> DataFrame:
    """0.7 s(commits) + 0.3 s(lines) within each language, then keep the project's languages."""
    scored = _score(usage, 0.7, 0.3)
    langs = project_languages(project_type) if project_type is not None else None
    if langs is not None:
        scored = scored.where(F.col("language").isin(langs))
    return scored.select("author", "language", "commits", "lines", "score")


def author_languages(scores: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Primary language by score (ties by name) and the languages scoring above ``threshold``."""
    good = F.array_sort(F.collect_list(F.when(F.col("score") > F.lit(threshold), F.col("language"))))
    agg = scores.groupBy("author").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("language"))).alias("best"),
        good.alias("good"),
    )
    return agg.select(
        "author",
        F.col("best.language").alias("primary_language"),
        (-F.col("best.neg")).alias("primary_language_score"),
        F.when(F.size("good") > 0, F.array_join("good", ", ")).alias("languages"),
    )


def language_experts(scores: DataFrame, threshold: float = 0.7, top: int = 3) -> DataFrame:
    """Authors scoring above ``threshold``, rank <= top per language with ties, best first."""
    w = Window.partitionBy("language").orderBy(F.col("score").desc())
    kept = scores.where(F.col("score") > F.lit(threshold)).withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= top)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col("author"))))
    return kept.groupBy("language").agg(ordered.alias("_e")).select(
        "language", F.array_join(F.transform("_e", lambda e: e["author"]), ", ").alias("top_experts")
    )


def developer_expertise(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Best expertise score, languages by score and the language with most commits (taxonomy A)."""
    usage = language_usage(commits, changes, taxonomy="a")
    scored = _score(usage, 0.6, 0.4)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col("language"))))
    agg = scored.groupBy("author").agg(
        F.max("score").alias("expertise_score"),
        ranked.alias("_r"),
        F.min(F.struct((-F.col("commits")).alias("neg"), F.col("language"))).alias("_p"),
    )
    return agg.select(
        "author",
        "expertise_score",
        F.transform("_r", lambda e: e["language"]).alias("languages"),
        F.col("_p.language").alias("primary_language"),
    )
