"""Graph algorithms against brute force, and sketches against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from repolens.functions.blocks import in_blocks
from repolens.operators import graph
from repolens.plans import reports


@pytest.fixture(scope="module")
def edges(spark, data_dir):
    return reports.collaboration_edges(spark, f"{data_dir}/sf0.001").checkpoint()


def test_edges_are_symmetric_without_loops(edges):
    rows = {(r["author_x"], r["author_y"]): r["weight"] for r in edges.collect()}
    assert rows and all(x != y for x, y in rows)
    assert all(rows.get((y, x)) == w for (x, y), w in rows.items())


def test_components_match_union_find(spark):
    # Two made-up groups and a pair.
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("x", "y"), ("c", "a")]
    rows = [(x, y, 1) for x, y in pairs] + [(y, x, 1) for x, y in pairs]
    e = spark.createDataFrame(rows, "author_x string, author_y string, weight bigint")
    got = {r["author"]: (r["component"], r["size"]) for r in graph.collaboration_components(e).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "x": ("x", 2), "y": ("x", 2),
    }


def test_centrality_solves_the_pagerank_equation(edges):
    got = {r["author"]: r["rank_score"] for r in graph.collaboration_centrality(edges).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for r in edges.collect():
        w[idx[r["author_x"]], idx[r["author_y"]]] = r["weight"]
    p = w / w.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert sum(got.values()) == pytest.approx(1.0)
    assert [got[k] for k in names] == pytest.approx(list(exact), rel=1e-8)


def test_distinct_files_estimate_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["author"]: r["files_changed"] for r in reports.developer_productivity(spark, folder).collect() if r["files_changed"] is not None}
    est = {r["author"]: r["files_estimate"] for r in reports.approx_distinct_files_per_author(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def _generations_by_search(rows):
    """Longest parent chain per commit by depth-first search (same repository parents only)."""
    stored = {(r[0], r[1]) for r in rows}
    parents = {(r[0], r[1]): [p for p in (r[2] or "").split(" ") if p and (r[0], p) in stored] for r in rows}
    gen = {}
    for start in parents:
        stack = [start]
        while stack:
            v = stack[-1]
            if v in gen:
                stack.pop()
                continue
            todo = [(v[0], p) for p in parents[v] if (v[0], p) not in gen]
            if todo:
                stack.extend(todo)
                continue
            gen[v] = 1 + max((gen[(v[0], p)] for p in parents[v]), default=0)
            stack.pop()
    return gen


def test_commit_generation_matches_search(spark, data_dir):
    from repolens.operators.quality import commit_generation
    from repolens.sources.tables import read_table

    commits = read_table(spark, f"{data_dir}/odd", "git_commit_history")
    got = {(r["repo_id"], r["commit"]): r["generation"] for r in commit_generation(commits).collect()}
    rows = commits.select("repo_id", "commit", "parent_commit").distinct().collect()
    assert got == _generations_by_search(rows)


def test_commit_generation_long_chain_and_merges(spark):
    from repolens.operators.quality import commit_generation
    from repolens.sources.schemas import COMMITS

    # Made-up history: a 3000-commit chain, a side branch longer than the
    # main line before a merge, and a parent stored only in another repository.
    rows, prev = [], ""
    for i in range(3000):
        h = f"m{i:05d}"
        rows.append((h, prev, "a", None, None, "r", 1))
        prev = h
    side = "m00010"
    for i in range(50):
        h = f"s{i:05d}"
        rows.append((h, side, "b", None, None, "r", 1))
        side = h
    rows.append(("merge", f"m00020 {side}", "a", None, None, "r", 1))
    rows.append(("x", "m00005", "c", None, None, "fork", 2))
    got = {(r["repo_id"], r["commit"]): r["generation"] for r in commit_generation(spark.createDataFrame(rows, COMMITS)).collect()}
    assert got[(1, "m02999")] == 3000
    assert got[(1, "merge")] == 11 + 50 + 1
    assert got[(2, "x")] == 1


def test_a_chain_of_over_a_thousand_authors_is_one_component(spark):
    names = [f"a{i:04d}" for i in range(1500)]
    rows = [pair for a, b in zip(names[:-1], names[1:]) for pair in ((a, b), (b, a))] + [("x", "y"), ("y", "x")]
    edges = spark.createDataFrame(rows, "author_x string, author_y string")
    found = {r["author"]: (r["component"], r["size"]) for r in graph.collaboration_components(edges).collect()}
    assert found == {n: ("a0000", 1500) for n in names} | {"x": ("x", 2), "y": ("x", 2)}


def test_pairs_of_a_popular_file_are_spread_over_blocks(spark):
    rows = [(f"a{i:03d}", 1, "popular") for i in range(90)] + [("a000", 1, "own"), ("a001", 1, "own")]
    touched = spark.createDataFrame(rows, "author string, repo_id long, dst_file string")
    blocks = in_blocks(touched, ["repo_id", "dst_file"], "author", 10).where("dst_file = 'popular'")
    assert blocks.groupBy("_block").count().count() == 9
    edges = {(r["author_x"], r["author_y"]): r["weight"] for r in graph.collaboration_edges(touched, block_size=10).collect()}
    assert len(edges) == 90 * 89 and edges["a000", "a001"] == edges["a001", "a000"] == 2 and edges["a005", "a001"] == 1


def test_generations_do_not_rewrite_the_whole_history_for_every_merge(spark, monkeypatch):
    """Only the first steps handle all commits; what follows handles merges."""
    from repolens.operators.quality import commit_generation
    from repolens.plans.workspace import RoundTables
    from repolens.sources.schemas import COMMITS

    # Made-up history: 60 merges, each of the one before it and a side branch of four commits from there.
    named = {"root": ""}
    last = "root"
    for i in range(60):
        for j in range(4):
            named[f"s{i}.{j}"] = f"s{i}.{j - 1}" if j else last
        named[f"m{i}"] = f"{last} s{i}.3"
        last = f"m{i}"
    written = []

    def keep(self, df, name="round", _keep=RoundTables.keep):
        table, path = _keep(self, df, name)
        written.append(table.count())
        return table, path

    monkeypatch.setattr(RoundTables, "keep", keep)
    rows = [(c, p, "a", None, None, "r", 1) for c, p in named.items()]
    got = {r["commit"]: r["generation"] for r in commit_generation(spark.createDataFrame(rows, COMMITS)).collect()}
    assert all(got[f"m{i}"] == 5 * i + 6 and got[f"s{i}.2"] == 5 * i + 4 for i in range(60))
    assert sum(written) < 10 * len(rows)
