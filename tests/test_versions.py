"""Loads that publish tables and reports in one step. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from repolens.plans import jobs, versions
from repolens.sources import schemas
from tests import history_fixture

HASHES = [c * 40 for c in "abc"]
LINES = [
    ("/srv/demo", f"{HASHES[0]}\tc5\tann\t2024-02-01 10:00:00 +0000\tMore"),
    ("/srv/new", f"{HASHES[1]}\t\tdee\t2024-02-02 10:00:00 +0000\tFirst"),
    ("/srv/new", f"{HASHES[1]}\t\tdee\t2024-02-02 10:00:00 +0000\tFirst"),
    ("/srv/new", "warning: junk"),
]
PATCH = """commit {}
Author: dee <dee@example.org>
Date:   Fri Feb 2 10:00:00 2024 +0000

    First

diff --git a/x.py b/x.py
--- /dev/null
+++ b/x.py
@@ -0,0 +1,4 @@
+a
+b
+c
+d"""
RECORDS = [("/srv/new", PATCH.format(HASHES[1])), ("/srv/new", "no commit")]

DAY = dt.date
OVERVIEW = [
    (1, "demo", 6, 3, DAY(2024, 1, 1), DAY(2024, 2, 1), 42, 2, 3),
    (2, "new", 1, 1, DAY(2024, 2, 2), DAY(2024, 2, 2), 4, 0, 1),
]
AUTHORS = [
    ("ann", 4, "01.01.2024 09:00", "01.02.2024 10:00"), ("bob", 1, "03.01.2024 10:00", "03.01.2024 10:00"),
    ("cy", 1, "08.01.2024 12:00", "08.01.2024 12:00"), ("dee", 1, "02.02.2024 10:00", "02.02.2024 10:00"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "repo_path": spark.createDataFrame([(1, "demo", "/srv/demo")], schemas.REPO_PATH),
        "git_commit_history": history_fixture.commits(spark),
        "git_diff": history_fixture.changes(spark),
        "commit_log_lines": spark.createDataFrame(LINES, schemas.COMMIT_LOG_LINES),
        "patch_records": spark.createDataFrame(RECORDS, schemas.PATCH_RECORDS),
    }
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_load_stopped_at_any_step_changes_nothing_and_can_be_run_again(spark, root, tmp_path, monkeypatch):
    store, steps = str(tmp_path / "store"), []
    for method in ("write", "publish"):
        whole = getattr(versions.Load, method)

        def step(self, *args, whole=whole):
            steps.append(args[0] if args else "publish")
            if len(steps) == stop_at:
                raise KeyboardInterrupt
            return whole(self, *args)

        monkeypatch.setattr(versions.Load, method, step)
    for stop_at in range(1, 9):
        steps.clear()
        with pytest.raises(KeyboardInterrupt):
            jobs.load_and_report(spark, root, store)
        assert versions.latest_version(spark, store, root).loads == ()
    assert steps[-1] == "publish"

    stop_at = 0
    for _ in range(2):  # the same exports again change no report
        assert _rows(jobs.load_and_report(spark, root, store)) == OVERVIEW
        now = versions.latest_version(spark, store, root)
        assert _rows(now.report(versions.AUTHOR_LIST)) == AUTHORS
        assert now.read("git_commit_history").count() == 7 and now.read("git_diff").count() == 7
        assert _rows(now.read("repo_path")) == [(1, "demo", "/srv/demo"), (2, "new", "/srv/new")]
        assert now.report("rejected_log_lines").first().line == "warning: junk"
        assert now.report("rejected_patch_records").first().record == "no commit"


def test_a_version_stays_as_it_is_and_two_loads_from_it_cannot_both_count(spark, root, tmp_path):
    before = versions.latest_version(spark, str(tmp_path / "store"), root)
    first, second = versions.Load(before), versions.Load(before)
    for load in (first, second):
        for name in ("repo_path", "git_commit_history", "git_diff"):
            load.write(name, before.read(name).limit(1))
    after = first.publish()
    assert (before.read("git_diff").count(), after.read("git_diff").count()) == (6, 7)
    with pytest.raises(RuntimeError, match="meanwhile"):
        second.publish()
