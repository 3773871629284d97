"""Renamed, co-changed and copied files, reviewers, people and load planning. All rows are made up for the tests."""

from __future__ import annotations

from repolens.functions.blocks import in_blocks
from repolens.operators.coupling import co_changed_files, copied_fragments, suggest_reviewers
from repolens.operators.lineage import file_lineage
from repolens.operators.people import name_groups, people
from repolens.plans import jobs
from repolens.sources import schemas
from repolens.sources.requests import plan_source_loads

HASH = {c: c * 40 for c in "abcdef"}


def _commits(spark, rows):
    """Rows of (commit, author, day of January 2024 or None[, repo_id])."""
    made = [(c, "", a, d and f"2024-01-{d:02d} 09:00:00 +0000", "m", "demo", *(r or [1])) for c, a, d, *r in rows]
    return spark.createDataFrame(made, schemas.COMMITS)


def _changes(spark, rows):
    """Rows of (commit, old path, new path[, text, repo_id])."""
    full = [(*r, *("x", 1)[len(r) - 3 :]) for r in rows]
    return spark.createDataFrame([(c, s, d, 1, 0, 1, 1, text, True, "demo", repo, 1) for c, s, d, text, repo in full], schemas.CHANGES)


def test_a_file_renamed_three_times_has_one_history(spark):
    commits = _commits(spark, [("c1", "ann", 1), ("c2", "bob", 2), ("c3", "ann", 3), ("c4", None, 4), ("c5", "cy", 5), ("c6", "dee", None)])
    moves = [
        ("c1", "/dev/null", "a"), ("c2", "a", "b"), ("c3", "b", "c"), ("c4", "c", "a"),
        ("c5", "/dev/null", "b"),  # a new file under an old name
        ("c2", "other", "/dev/null"), ("c6", "a", "undated"), ("orphan", "a", "z"),
    ]
    found = {r.file: (r.old_paths, r.commits, r.authors) for r in file_lineage(commits, _changes(spark, moves + moves[:2])).collect()}
    assert found == {"a": (["b", "c"], 4, 2), "b": ([], 1, 1), "other": ([], 1, 1)}


def test_a_chain_of_renames_takes_few_rounds(spark):
    n = 3000
    made = [(f"c{i:05d}", "", "ann", f"2024-01-01 {i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d} +0000", "m", "demo", 1) for i in range(n)]
    found = file_lineage(spark.createDataFrame(made, schemas.COMMITS), _changes(spark, [(f"c{i:05d}", f"f{i}", f"f{i + 1}") for i in range(n)]))
    assert [(r.file, len(r.old_paths), r.commits) for r in found.collect()] == [(f"f{n}", n, n)]


def test_pairs_of_co_changed_files(spark):
    rows = [("c1", "x", "a"), ("c1", "x", "b"), ("c1", "x", "a"), ("c2", "x", "a"), ("c3", "x", "b"), ("c3", "x", "a"), ("c3", "a", "/dev/null")]
    big = [("big", "x", f"f{i:03d}") for i in range(60)]
    found = {(r.file_a, r.file_b): tuple(r)[3:] for r in co_changed_files(_changes(spark, rows + big), block_size=7).collect()}
    assert found.pop(("a", "b")) == (2, 3, 2, 2 / 3)
    assert len(found) == 60 * 59 // 2 and set(found.values()) == {(1, 1, 1, 1.0)}


def test_copied_fragments_need_two_repositories_and_two_commits(spark):
    text = {c: c * 100 for c in "pqrs"}
    rows = [
        ("c1", "x", "a", text["p"], 1), ("c2", "x", "a", text["p"], 3), ("c2", "x", "b", text["p"], 3),
        ("c3", "x", "a", text["q"], 1), ("c3", "x", "a", text["q"], 2),  # a fork's shared commit
        ("c4", "x", "a", text["r"], 1), ("c5", "x", "a", text["r"], 1),
        ("c4", "x", "a", "short", 1), ("c5", "x", "a", "short", 2),
    ]
    assert [tuple(r) for r in copied_fragments(_changes(spark, rows)).collect()] == [(text["p"], [1, 3], 2)]


def _record(commit, author, *files):
    diffs = "".join(f"\ndiff --git a/{f} b/{f}\n--- a/{f}\n+++ b/{f}\n@@ -1 +1 @@\n-x\n+y" for f in files)
    return f"commit {HASH[commit]}\nAuthor: {author}\nDate:   Mon Jan 1 10:00:00 2024 +0000\n\n    m\n    Author: no <one>\n{diffs}"


def test_reviewers_are_those_who_changed_the_same_files_most(spark):
    people_ = ["ann", "ann", "ann", "bob", "bob", "cy", "dee", None, "eve"]
    commits = _commits(spark, [(f"c{i}", a, 1) for i, a in enumerate(people_)] + [(HASH["a"], "cy", 1)])
    rows = [(f"c{i}", "x", f) for i in range(8) for f in ("a.py", "b.py")] + [("c8", "x", "other"), (HASH["a"], "x", "a.py")]
    records = [("/srv/demo", _record("a", "ann <a@b>", "a.py", "b.py")), ("/srv/unknown", _record("b", "x <y>", "a.py")), ("/srv/demo", _record("c", "x <y>", "new"))]
    args = spark.createDataFrame(records, schemas.PATCH_RECORDS), spark.createDataFrame([(1, "demo", "/srv/demo")], schemas.REPO_PATH), commits, _changes(spark, rows)
    for size in (2, 10_000):  # in many blocks and in one
        found = suggest_reviewers(*args, block_size=size).orderBy("rank").collect()
        assert [tuple(r)[1:] for r in found] == [(HASH["a"], 1, "bob", 2), (HASH["a"], 2, "cy", 1), (HASH["a"], 3, "dee", 1)]


def test_a_popular_file_is_dealt_into_blocks_of_bounded_size(spark):
    members = spark.range(5000).selectExpr("1 AS repo_id", "'popular' AS file", "id AS commit")
    sizes = [r["count"] for r in in_blocks(members, ["repo_id", "file"], "commit", 500).groupBy("_block").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 700


def test_names_joined_by_alternating_evidence_are_one_person(spark):
    commits = _commits(spark, [("c1", "Ann Lee", 1), ("c2", "ann  lee", 2), ("c3", "A. Lee", 3), ("c4", "A. Lee", 4), ("c5", "bob", 5), ("c6", None, 6)])
    records = [
        ("/r", _record("a", "ann lee <ann@x.org>")), ("/r", _record("b", "alee <ANN@x.org>")),
        ("/r", _record("c", "ALee <a.lee@home>")), ("/r", _record("d", "A. Lee <a.lee@home>")),
        ("/r", _record("e", "bob <>")), ("/r", _record("f", "stranger <>")),
    ]
    groups = name_groups(commits, spark.createDataFrame(records, schemas.PATCH_RECORDS))
    assert sorted(map(tuple, people(groups).collect())) == [("A. Lee", ["A. Lee", "Ann Lee", "ann  lee"], 4), ("bob", ["bob"], 1)]
    assert {r.name for r in groups.where("commits is null").collect()} == {"ann lee", "alee", "ALee"}


def test_load_requests_become_a_plan(spark, data_dir, tmp_path):
    url = "https://forge.example/{}/tool.git".format
    manifest = [
        (1, 0, None, "/srv/demo//", None, None), (2, 0, None, "/", None, None), (3, 1, url("a"), None, "/clones", None), (4, 1, url("b"), None, "/clones", None),
        (5, 1, url("a"), None, "", None), (6, 1, "tool", None, "/clones", None), (7, 2, None, None, "/own", "ann"), (8, 2, None, None, "/own", "bob"),
        (9, 2, None, None, None, "ann"), (10, 7, None, None, "/own", "ann"),
    ]
    listings = [("ann", None, 200, f'[{{"clone_url": "{url("a")}"}}, {{"clone_url": "{url("c").replace("tool", "lib")}"}}]')]
    tables = [(manifest, schemas.SOURCE_MANIFEST), (listings, schemas.REPO_LISTINGS), ([(4, "demo", "/srv/demo"), (5, "lib", "/own/lib")], schemas.REPO_PATH)]
    plan = plan_source_loads(*[spark.createDataFrame(rows, schema) for rows, schema in tables], host="forge.example")
    lib = url("c").replace("tool", "lib")
    assert sorted(map(tuple, plan.collect()), key=str) == sorted([
        (1, None, "demo", "/srv/demo", 4, None, False), (2, None, None, None, None, "invalid_value_error", False),
        (3, url("a"), "tool", "/clones/tool", None, None, True), (4, url("b"), "tool", "/clones/tool", None, None, True),
        (5, url("a"), None, None, None, "invalid_value_error", False), (6, "tool", None, None, None, "invalid_extension", False),
        (7, url("a"), "tool", "/own/tool", None, None, False), (7, lib, "lib", "/own/lib", 5, None, False),
        (8, None, None, None, None, "repos_not_found", False), (9, None, None, None, None, "invalid_value_error", False),
    ], key=str)
    jobs.plan_source_loads(spark, f"{data_dir}/odd", folder=str(tmp_path))
    refused, loads = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("refused", "loads"))
    assert refused.where("error is null").count() == loads.where("error is not null").count() == 0 < refused.count()


def test_one_owners_file_for_each_repository(spark, data_dir, tmp_path):
    owners = jobs.code_owners(spark, f"{data_dir}/odd", str(tmp_path), start="2020-01-01")
    for row in owners.groupBy("repo_id").count().collect():
        files = list((tmp_path / "files" / f"repo_id={row.repo_id}").glob("part-*"))
        assert len(files) == 1 and len(files[0].read_text().splitlines()) == row["count"]


def test_commits_that_share_several_files_count_once(spark):
    """Whether their files are compared where they meet or, for large commits, after a shuffle."""
    commits = _commits(spark, [("c1", "bob", 1), ("c2", "bob", 1), ("c3", "cy", 1)])
    rows = [("c1", "x", f) for f in ("a.py", "b.py", "d.py")] + [("c2", "x", "b.py"), ("c3", "x", "a.py"), ("c3", "x", "b.py")]
    records = spark.createDataFrame([("/srv/demo", _record("a", "ann <a@b>", "a.py", "b.py"))], schemas.PATCH_RECORDS)
    registry = spark.createDataFrame([(1, "demo", "/srv/demo")], schemas.REPO_PATH)
    for most in (1, 2, 50):
        found = suggest_reviewers(records, registry, commits, _changes(spark, rows), most_files=most).orderBy("rank").collect()
        assert [tuple(r)[2:] for r in found] == [(1, "bob", 2), (2, "cy", 1)]
