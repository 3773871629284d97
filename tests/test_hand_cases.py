"""Hand-derived results on the five-commit history in ``history_fixture``."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repolens.operators import authors, graph, languages, repos, team, timeseries
from repolens.plans.teams import recommend_teams
from repolens.sources import schemas
from tests import history_fixture as hf


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_language_scores_and_experts(spark):
    usage = languages.language_usage(hf.commits(spark), hf.changes(spark))
    scores = languages.language_scores(usage, None)
    got = {(r["language"], r["author"]): r["score"] for r in scores.collect()}
    assert got == pytest.approx(
        {("Python", "ann"): 1.0, ("Python", "bob"): 0.0, ("JavaScript/TypeScript", "bob"): 0.5, ("Documentation", "ann"): 0.5}
    )
    experts = [tuple(r) for r in languages.language_experts(scores).collect()]
    assert experts == [("Python", "ann")]


def test_balanced_team_scores_and_tie_order(spark):
    features = team.team_features(hf.commits(spark), hf.changes(spark))
    scored = team.score_team(features, "balanced").orderBy("rank").collect()
    assert [r["author"] for r in scored] == ["bob", "cy", "ann"]
    assert [r["total_score"] for r in scored] == pytest.approx([2.730904, 2.730904, 2.241807], abs=1e-6)


def test_unknown_priority_means_balanced(spark):
    features = team.team_features(hf.commits(spark), hf.changes(spark))
    a = [tuple(r) for r in team.score_team(features, "Speed ").select("author", "total_score").collect()]
    b = [tuple(r) for r in team.score_team(features, "balanced").select("author", "total_score").collect()]
    assert a == b


def test_team_size_from_kloc(spark):
    features = team.team_features(hf.commits(spark), hf.changes(spark))
    requests = spark.createDataFrame(
        [(1, 50, "balanced", "backend", None), (2, 1, "speed", "docs", None), (3, 0, "balanced", "backend", None),
         (4, None, "nonsense", None, None), (5, 2000, "balanced", "backend", None)],
        "request_id bigint, estimated_size int, priority string, project_type string, requested_at timestamp",
    )
    result = recommend_teams(requests, features)
    sizes = {r["request_id"]: r["team_size"] for r in result.teams.collect()}
    assert sizes == {1: 3, 2: 2, 4: 3}
    assert sorted(r["request_id"] for r in result.rejected.collect()) == [3, 5]


def test_most_common_word_and_heatmap(spark):
    words = _by(authors.most_common_word(hf.commits(spark)), "author")
    assert (words["ann"]["word"], words["ann"]["n"]) == ("parser", 2)
    heat = [r for r in authors.activity_heatmap(hf.commits(spark)).collect() if r["author"] == "ann"]
    assert len(heat) == 14
    cells = {(r["weekday"], r["hour"]): r["commits"] for r in heat}
    assert cells[(0, 9)] == 2 and cells[(0, 23)] == 1
    assert sum(cells.values()) == 3


def test_contribution_by_first_changed_file(spark):
    got = {(r["author"], r["category"]): r["commits"] for r in repos.contribution_by_category(hf.commits(spark), hf.changes(spark)).collect()}
    assert got == {("ann", "Code"): 2, ("ann", "Documentation"): 1, ("bob", "Code"): 1, ("cy", None): 1}


def test_collaboration_graph_both_directions(spark):
    contrib = graph.file_contributions(hf.commits(spark), hf.changes(spark))
    edges = graph.collaboration_edges(contrib)
    assert sorted(tuple(r) for r in edges.collect()) == [("ann", "bob", 1), ("bob", "ann", 1)]
    nodes = sorted(tuple(r) for r in graph.collaboration_nodes(edges, hf.commits(spark)).collect())
    assert nodes == [(0, "ann", 3, 1), (1, "bob", 1, 1)]


def test_daily_series_and_full_window_means(spark):
    daily = timeseries.moving_averages(timeseries.daily_commits(hf.commits(spark))).orderBy("day").collect()
    assert [r["commit_count"] for r in daily] == [2, 0, 1, 0, 0, 0, 0, 2]
    assert daily[0]["day"] == dt.date(2024, 1, 1)
    assert [r["ma_7"] for r in daily[:6]] == [None] * 6
    assert [r["ma_7"] for r in daily[6:]] == pytest.approx([3 / 7, 3 / 7])
    assert all(r["ma_30"] is None for r in daily)


def test_scaling_gives_half_for_equal_values(spark):
    from repolens.functions.scaling import scale_across

    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "k int, x double")
    got = {r["k"]: r["s"] for r in scale_across(df, {"s": "x"}).collect()}
    assert got == {1: 0.5, 2: 0.5, 3: None}


def test_results_do_not_depend_on_session_time_zone(spark):
    before = sorted(tuple(r) for r in authors.active_hours(hf.commits(spark)).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = sorted(tuple(r) for r in authors.active_hours(hf.commits(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_candidate_lists_match_per_priority_selection(spark, data_dir):
    from repolens.sources.tables import read_table

    folder = f"{data_dir}/sf0.01"
    features = team.team_features(read_table(spark, folder, "git_commit_history"), read_table(spark, folder, "git_diff")).checkpoint()
    cands = team.ranked_candidates(features).collect()
    for p in team.PRIORITIES:
        scored = team.score_team(features, p)
        everyone = [(r["rank"], r["author"]) for r in scored.where(f"rank <= {team.MAX_TEAM}").orderBy("rank").collect()]
        picks = [(r["rank"], r["author"]) for r in team.fullstack_team(scored).orderBy("rank").collect()]
        got_all = sorted((r["rank"], r["author"]) for r in cands if r["priority"] == p and not r["fullstack"])
        got_stack = sorted((r["rank"], r["author"]) for r in cands if r["priority"] == p and r["fullstack"])
        assert got_all == everyone and got_stack == picks
        n = scored.count()
        assert {r["candidates"] for r in cands if r["priority"] == p and not r["fullstack"]} == {n}


def test_lines_count_per_stored_side_row_or_per_hunk(spark):
    """Commit c2 has one hunk with two side rows, each saying 2 added and 1 deleted."""
    args = hf.commits(spark), hf.changes(spark)
    want = {"per_side": (19, 2, 16), "per_hunk": (17, 1, 13)}
    for line_counts, (added, deleted, python) in want.items():
        totals = _by(repos.change_totals(*args, line_counts), "author")["ann"]
        assert (totals["lines_added"], totals["lines_deleted"]) == (added, deleted)
        usage = {(r["author"], r["language"]): r["lines"] for r in languages.language_usage(*args, line_counts=line_counts).collect()}
        assert usage["ann", "Python"] == python
    with pytest.raises(ValueError, match="line_counts"):
        repos.change_totals(*args, "per_word")


def test_team_features_score_languages_by_the_chosen_line_counts(spark):
    """In Python ann changed 6 lines by side rows but 3 by hunks, and bob 5; in JavaScript ann and cy changed 4 each."""
    rows = [("c1", 1, "a.py", 1, 2, True), ("c1", 1, "a.py", 1, 2, False), ("c1", 2, "ui.js", 4, 0, True), ("c3", 1, "a.py", 5, 0, True), ("c5", 1, "ui.js", 4, 0, True)]
    changes = spark.createDataFrame([(c, f, f, 1, d, 1, a, "x", side, "demo", 1, h) for c, h, f, a, d, side in rows], schemas.CHANGES)
    for line_counts, language in (("per_side", "Python"), ("per_hunk", "JavaScript/TypeScript")):
        features = _by(team.team_features(hf.commits(spark), changes, line_counts=line_counts), "author")
        assert features["ann"]["primary_language"] == language
