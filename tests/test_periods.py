"""Period reports over the hand-checked history: the caller's choices reach commits and changes."""

from __future__ import annotations

from repolens.operators import periods
from tests import history_fixture as history


def test_repository_report_counts_hunks_once_unless_told_otherwise(spark):
    commits, changes = history.commits(spark), history.changes(spark)
    rows = {r.author: tuple(r)[2:] for r in periods.repository_report(commits, changes, "2024-01-01", "2024-01-08").collect()}
    # commits, active days, code, documentation, other, unchanged, added, deleted, files
    assert rows == {"ann": (3, 2, 2, 1, 0, 0, 17, 1, 2), "bob": (1, 1, 1, 0, 0, 0, 23, 0, 2), "cy": (1, 1, 0, 0, 0, 1, 0, 0, 0)}
    sides = periods.repository_report(commits, changes, "2024-01-01", "2024-01-01", line_counts="per_side").collect()
    assert [(r.author, r.commits, r.lines_added, r.lines_deleted) for r in sides] == [("ann", 2, 14, 2)]


def test_choices_limit_the_reports(spark):
    commits, changes = history.commits(spark), history.changes(spark)
    assert periods.repository_report(commits, changes, repo_id=2).count() == 0
    assert [r.author for r in periods.repository_report(commits, changes, authors=["bob"]).collect()] == ["bob"]
    report = periods.author_report(commits, changes, "2024-01-02", "2024-01-08", authors=["ann", "cy"])
    # total commits and repositories, then those of the period, busiest hour, files, main language
    assert {tuple(r) for r in report.collect()} == {("ann", 3, 1, 1, 1, 9, 1, None), ("cy", 1, 1, 1, 1, 12, 0, None)}


def test_language_trends_share_a_years_lines(spark):
    rows = {r.language: tuple(r)[1:] for r in periods.language_trends(history.commits(spark), history.changes(spark)).collect()}
    assert rows == {
        "Python": (2024, 3, 2, 16, 16 / 41),
        "JavaScript/TypeScript": (2024, 1, 1, 20, 20 / 41),
        "Documentation": (2024, 1, 1, 5, 5 / 41),
    }
