"""Physical plans stay on the JVM, prune columns and never form cartesian products."""

from __future__ import annotations

import pytest

from repolens.plans import reports

HOT = [
    "author_totals", "developer_productivity", "change_totals", "collaboration_edges", "repo_summary",
    "daily_commits_by_repo", "language_usage", "most_common_word", "top_developers", "activity_heatmap",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["language_share", "files_per_repo", "file_contributions", "contribution_by_category", "developer_productivity_per_hunk"])
def test_reports_on_paths_do_not_read_the_side_text(spark, data_dir, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "git_diff" in line]
    read = [s.split("ReadSchema")[-1] for s in scans]
    assert any("dst_file:" in s for s in read) and not any("src:" in s for s in read)


def test_scope_filters_reach_the_scan(spark, data_dir):
    df = reports.scope_commits(spark, f"{data_dir}/sf0.001")
    scan = next(line for line in _plan(df).splitlines() if "FileScan" in line)
    assert "PushedFilters" in scan and "repo_id" in scan and "author" in scan and "date" in scan


def test_side_texts_of_other_commits_are_dropped_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.changes_for_commits(spark, f"{data_dir}/sf0.001")).splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line)
    assert any("Filter" in line and "getbit(" in line for line in plan[shuffle:])
