"""Every read-only report as a function of (spark, root): read the stored tables under ``root`` and answer.

These are the entry points a scheduler or notebook calls; each returns a lazy
DataFrame. Parameters that the reports take from their users (date ranges,
repository, priority, project type) have keyword defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import approx, branches, coupling, graph, languages, learned, lineage, ownership, periods, productivity, quality, repos, scope, team
from repolens.operators import authors as author_reports
from repolens.operators import timeseries
from repolens.sources.manifest import validate_sources as _validate
from repolens.sources.tables import read_table


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "git_commit_history")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "git_diff")


# Authors


def author_summary(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.author_summary(_commits(spark, root))


def activity_bounds_by_author(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.activity_bounds(_commits(spark, root), "author")


def activity_bounds_by_repo(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.activity_bounds(_commits(spark, root), "repo_id")


def author_totals(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.author_totals(_commits(spark, root))


def avg_commits_per_active_day(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.avg_commits_per_active_day(_commits(spark, root))


def most_common_word(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.most_common_word(_commits(spark, root))


def most_active_weekday(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.most_active_weekday(_commits(spark, root))


def activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.activity_heatmap(_commits(spark, root))


def active_hours(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.active_hours(_commits(spark, root))


def commits_by_repo(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.commits_by_repo(_commits(spark, root))


def language_share(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.language_share(_commits(spark, root), _changes(spark, root))


def files_per_repo(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.files_per_repo(_commits(spark, root), _changes(spark, root))


def author_profile(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.author_profile(_commits(spark, root))


def author_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return author_reports.author_name_variants(_commits(spark, root))


# Scope


def filter_date_range(spark: SparkSession, root: str, start: str = "2020-03-01", end: str = "2020-03-31") -> DataFrame:
    return scope.filter_date_range(scope.distinct_commits(_commits(spark, root), None), start, end)


def scope_commits(
    spark: SparkSession,
    root: str,
    repo_id: int = 1,
    authors: tuple[str, ...] = ("tidy-bot",),
    start: str = "2021-01-01",
    end: str = "2021-12-31",
) -> DataFrame:
    return scope.distinct_commits(scope.scope_commits(_commits(spark, root), repo_id, list(authors), start, end), None)


def changes_for_commits(spark: SparkSession, root: str, start: str = "2020-03-01", end: str = "2020-03-31") -> DataFrame:
    chosen = filter_date_range(spark, root, start, end)
    return scope.changes_for_commits(_changes(spark, root), chosen)


def attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    return scope.attribute_changes(_changes(spark, root), _commits(spark, root))


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    from repolens.functions.taxonomy import extension, label

    files = _changes(spark, root).select("dst_file").where(scope.real_file()).distinct()
    ext = extension("dst_file")
    return files.select(
        "dst_file",
        ext.alias("ext"),
        *[label(ext, t).alias(f"label_{t}") for t in ("a", "b", "c", "d")],
    ).select("dst_file", F.col("ext"), "label_a", "label_b", "label_c", "label_d")


# Repositories


def top_authors_per_repo(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return repos.top_authors(_commits(spark, root), k)


def change_totals(spark: SparkSession, root: str, line_counts: str = "per_side") -> DataFrame:
    return repos.change_totals(_commits(spark, root), _changes(spark, root), line_counts)


def contribution_by_category(spark: SparkSession, root: str) -> DataFrame:
    return repos.contribution_by_category(_commits(spark, root), _changes(spark, root))


def file_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return repos.file_hotspots(_commits(spark, root), _changes(spark, root))


def author_tenure(spark: SparkSession, root: str) -> DataFrame:
    return repos.author_tenure(_commits(spark, root))


def bus_factor(spark: SparkSession, root: str) -> DataFrame:
    return repos.bus_factor(_commits(spark, root), _changes(spark, root))


def participation_history(spark: SparkSession, root: str) -> DataFrame:
    return repos.participation_history(_commits(spark, root))


def file_commit_counts(spark: SparkSession, root: str) -> DataFrame:
    return repos.file_commit_counts(_changes(spark, root))


def repo_summary(spark: SparkSession, root: str) -> DataFrame:
    return repos.repo_summary(_commits(spark, root), _changes(spark, root))


# Periods


def repository_report(
    spark: SparkSession,
    root: str,
    start: str | None = "2024-01-01",
    end: str | None = "2024-12-31",
    repo_id: int | None = None,
    authors: tuple[str, ...] | None = None,
    line_counts: str = "per_hunk",
) -> DataFrame:
    return periods.repository_report(_commits(spark, root), _changes(spark, root), start, end, repo_id, authors, line_counts)


def author_report(
    spark: SparkSession,
    root: str,
    start: str | None = "2024-01-01",
    end: str | None = "2024-12-31",
    repo_id: int | None = None,
    authors: tuple[str, ...] | None = None,
) -> DataFrame:
    return periods.author_report(_commits(spark, root), _changes(spark, root), start, end, repo_id, authors)


def language_trends(spark: SparkSession, root: str) -> DataFrame:
    return periods.language_trends(_commits(spark, root), _changes(spark, root))


# Time series


def daily_commits(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_commits(_commits(spark, root))


def daily_commits_by_repo(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_commits(_commits(spark, root), ["repo_id"])


def commit_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.moving_averages(daily_commits(spark, root))


def repo_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.moving_averages(daily_commits_by_repo(spark, root), ["repo_id"])


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.contributor_retention(_commits(spark, root))


# Productivity, languages, teams


def developer_productivity(spark: SparkSession, root: str) -> DataFrame:
    return productivity.developer_productivity(_commits(spark, root), _changes(spark, root))


def developer_productivity_per_hunk(spark: SparkSession, root: str) -> DataFrame:
    return productivity.developer_productivity(_commits(spark, root), _changes(spark, root), line_counts="per_hunk")


def developer_regularity(spark: SparkSession, root: str) -> DataFrame:
    return productivity.developer_regularity(_commits(spark, root))


def top_developers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return productivity.top_developers(developer_productivity(spark, root), k)


def scale_author_metrics(spark: SparkSession, root: str) -> DataFrame:
    return productivity.scale_author_metrics(_commits(spark, root), _changes(spark, root))


def language_usage(spark: SparkSession, root: str, line_counts: str = "per_side") -> DataFrame:
    return languages.language_usage(_commits(spark, root), _changes(spark, root), line_counts=line_counts)


def language_scores(spark: SparkSession, root: str, project_type: str = "backend") -> DataFrame:
    return languages.language_scores(language_usage(spark, root), project_type)


def author_languages(spark: SparkSession, root: str) -> DataFrame:
    return languages.author_languages(language_scores(spark, root, "fullstack"))


def language_experts(spark: SparkSession, root: str) -> DataFrame:
    return languages.language_experts(language_scores(spark, root, "fullstack"))


def developer_expertise(spark: SparkSession, root: str) -> DataFrame:
    return languages.developer_expertise(_commits(spark, root), _changes(spark, root))


def team_features(spark: SparkSession, root: str, line_counts: str = "per_side") -> DataFrame:
    return team.team_features(_commits(spark, root), _changes(spark, root), line_counts=line_counts).drop("avg_commit_size")


def team_features_global(spark: SparkSession, root: str) -> DataFrame:
    return team.team_features(_commits(spark, root), _changes(spark, root), scaling="global").drop("avg_commit_size")


def score_team(spark: SparkSession, root: str, priority: str = "stability") -> DataFrame:
    features = team.team_features(_commits(spark, root), _changes(spark, root))
    return team.score_team(features, priority).select("rank", "author", "primary_language", "total_score")


def fullstack_team(spark: SparkSession, root: str, priority: str = "balanced") -> DataFrame:
    features = team.team_features(_commits(spark, root), _changes(spark, root))
    return team.fullstack_team(team.score_team(features, priority))


def developer_ratings(spark: SparkSession, root: str) -> DataFrame:
    return team.developer_ratings(team.team_features(_commits(spark, root), _changes(spark, root)))


# Collaboration graph


def file_contributions(spark: SparkSession, root: str) -> DataFrame:
    return graph.file_contributions(_commits(spark, root), _changes(spark, root))


def collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.collaboration_edges(file_contributions(spark, root))


def collaboration_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.collaboration_nodes(collaboration_edges(spark, root), _commits(spark, root))


def collaboration_links(spark: SparkSession, root: str) -> DataFrame:
    edges = collaboration_edges(spark, root)
    return graph.collaboration_links(edges, graph.collaboration_nodes(edges, _commits(spark, root)))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.collaboration_components(collaboration_edges(spark, root).checkpoint())


def collaboration_centrality(spark: SparkSession, root: str) -> DataFrame:
    return graph.collaboration_centrality(collaboration_edges(spark, root).checkpoint())


# Files and branches


def co_changed_files(spark: SparkSession, root: str) -> DataFrame:
    return coupling.co_changed_files(_changes(spark, root))


def copied_fragments(spark: SparkSession, root: str) -> DataFrame:
    return coupling.copied_fragments(_changes(spark, root))


def suggest_reviewers(spark: SparkSession, root: str) -> DataFrame:
    records, registry = read_table(spark, root, "patch_records"), read_table(spark, root, "repo_path")
    return coupling.suggest_reviewers(records, registry, _commits(spark, root), _changes(spark, root))


def issue_effort(spark: SparkSession, root: str) -> DataFrame:
    return ownership.issue_effort(_commits(spark, root), _changes(spark, root))


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    return lineage.file_lineage(_commits(spark, root), _changes(spark, root))


def unmerged_branches(spark: SparkSession, root: str) -> DataFrame:
    return branches.unmerged_branches(read_table(spark, root, "branch_history"), read_table(spark, root, "repo_heads"))


# Data quality


def orphan_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_changes(_changes(spark, root), _commits(spark, root))


def fork_shared_commits(spark: SparkSession, root: str) -> DataFrame:
    return quality.fork_shared_commits(_commits(spark, root))


def missing_parent_commits(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_parent_commits(_commits(spark, root))


def commit_generation(spark: SparkSession, root: str) -> DataFrame:
    return quality.commit_generation(_commits(spark, root))


# Approximate


def approx_distinct_files_per_author(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_files_per_author(_commits(spark, root), _changes(spark, root))


def approx_daily_active_authors(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_authors(_commits(spark, root))


def approx_commit_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_commit_size_quantiles(_commits(spark, root), _changes(spark, root))


def approx_top_subject_words(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_subject_words(_commits(spark, root))


# Learned


def developer_segments(spark: SparkSession, root: str) -> DataFrame:
    return learned.developer_segments(developer_productivity(spark, root))


def daily_commit_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learned.daily_commit_forecast(_commits(spark, root))


# Load inputs


def validate_sources(spark: SparkSession, root: str, host: str = "forge.example") -> DataFrame:
    return _validate(read_table(spark, root, "source_manifest"), host)


def load_cursor(spark: SparkSession, root: str) -> DataFrame:
    from repolens.plans.store import load_cursor as _cursor

    return _cursor(_commits(spark, root))
