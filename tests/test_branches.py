"""Main lines, merges and unmerged work in small made-up histories.

    repository 1:   a - b - c - d - e   (e is the head)
                     \\     / \\   /
                      x - y    \\ /
                           \\    z
                            w - v   (never merged)
"""

from __future__ import annotations

import pytest

from repolens.operators.branches import merge_delays, unmerged_branches
from repolens.plans import jobs
from repolens.sources import schemas

PARENTS = {"a": "", "x": "a", "b": "a", "y": "x", "c": "b y", "z": "c", "d": "c", "e": "d z", "w": "y", "v": "w"}
DAYS = {"a": 1, "x": 2, "b": 3, "y": 9, "c": 6, "z": 7, "d": 8, "e": 10, "w": 11, "v": 12}  # y is dated after its merge


def _history(spark, parents, days, repo_id=1):
    rows = [(c, p, "ann", days.get(c) and f"2024-01-{days[c]:02d} 12:00:00 +0000", "m", "demo", repo_id) for c, p in parents.items()]
    return spark.createDataFrame(rows, schemas.COMMITS)


@pytest.fixture
def heads(spark):
    rows = [(1, "main", "e"), (2, "main", "gone"), (3, "main", "q3")]
    return spark.createDataFrame(rows, schemas.REPO_HEADS)


def test_each_side_commit_has_its_first_merge(spark, heads):
    history = _history(spark, PARENTS, DAYS)
    history = history.union(history.limit(3)).union(_history(spark, {"a": "", "b": "a"}, {}, 2))  # copies; a head that is not stored
    history = history.union(_history(spark, {"q3": "lost p3", "p3": "lost"}, {"q3": 4}, 3))  # the line ends where a parent is missing
    found = {(r.repo_id, r["commit"]): (r.merge_commit, r.days) for r in merge_delays(history, heads).collect()}
    assert found == {(1, "x"): ("c", 4.0), (1, "y"): ("c", -3.0), (1, "z"): ("e", 3.0), (3, "p3"): ("q3", None)}


def test_unmerged_tips_count_what_only_they_have_and_what_they_lack(spark, heads):
    history = _history(spark, PARENTS | {"u": "w", "alone": ""}, DAYS)
    found = {r.tip: (r.author, r.date, r.ahead, r.behind) for r in unmerged_branches(history, heads).collect()}
    # v and u share w; both build on a, by way of y
    assert found == {"v": ("ann", "2024-01-12 12:00:00 +0000", 2, 4), "u": ("ann", None, 2, 4), "alone": ("ann", None, 1, 5)}


def test_a_main_line_and_a_branch_of_thousands_of_commits_take_few_rounds(spark, heads, monkeypatch):
    from repolens.plans.workspace import RoundTables

    rounds, keep = [], RoundTables.keep
    monkeypatch.setattr(RoundTables, "keep", lambda self, df, name="round": rounds.append(name) or keep(self, df, name))
    line, side = 20_000, 5_000
    parents = {f"m{i}": f"m{i - 1}" if i else "" for i in range(line)} | {f"s{i}": f"s{i - 1}" if i else "m0" for i in range(side)}
    parents |= {"e": f"m{line - 1} s{side - 1}"}
    found = merge_delays(_history(spark, parents, {}), heads)
    assert found.where("merge_commit = 'e'").count() == found.count() == side
    assert len(rounds) < 60


def test_the_job_writes_medians(spark, data_dir, tmp_path):
    rows = jobs.review_turnaround(spark, f"{data_dir}/sf0.001", str(tmp_path)).where("days is not null").toPandas()
    medians = {r.repo_id: r.median_days for r in spark.read.parquet(f"{tmp_path}/median_days").collect()}
    for repo_id, days in rows.groupby("repo_id").days:
        assert days.quantile(0.5, "lower") <= medians[repo_id] <= days.quantile(0.5, "higher")
