"""Data-quality reports over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.scope import COMMIT_KEY, distinct_changes, distinct_commits


def orphan_changes(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """(repo_id, commit) pairs with change rows but no stored commit, with their distinct row count."""
    per_commit = distinct_changes(changes, COMMIT_KEY).groupBy(*COMMIT_KEY).agg(F.count(F.lit(1)).alias("change_rows"))
    known = commits.select(*COMMIT_KEY)
    return per_commit.join(known, COMMIT_KEY, "left_anti").select(*COMMIT_KEY, "change_rows")


def fork_shared_commits(commits: DataFrame) -> DataFrame:
    """Hashes stored under two or more repositories, with the sorted repository ids."""
    pairs = commits.select("commit", "repo_id").where(F.col("repo_id").isNotNull()).distinct()
    return (
        pairs.groupBy("commit")
        .agg(F.count(F.lit(1)).alias("repo_count"), F.array_sort(F.collect_list("repo_id")).alias("repo_ids"))
        .where(F.col("repo_count") >= 2)
    )


def parent_edges(commits: DataFrame) -> DataFrame:
    """(repo_id, commit, parent) for every named parent; '' and NULL name none."""
    c = distinct_commits(commits, ["parent_commit"])
    return c.select(*COMMIT_KEY, F.explode(F.split(F.coalesce("parent_commit", F.lit("")), " ")).alias("parent")).where(
        F.col("parent") != ""
    )


def missing_parent_commits(commits: DataFrame) -> DataFrame:
    """Parents a stored commit names that its own repository does not hold."""
    edges = parent_edges(commits).distinct()
    held = commits.select("repo_id", F.col("commit").alias("parent"))
    return edges.join(held, ["repo_id", "parent"], "left_anti").select(
        "repo_id", "commit", F.col("parent").alias("missing_parent")
    )


def _follow(links: DataFrame, tables) -> tuple[DataFrame, str]:
    """Follow links (id, a, s) from ``id`` to ``a``, ``s`` commits below it, to their ends; returns a written table and its path.

    Pointer jumping: each round every open row jumps to its target's target and
    adds the target's distance, so a chain of length L takes log2 L rounds. A row
    closes when its target has no link of its own.
    """
    state, path = tables.keep(links.select("id", "a", "s", F.lit(True).alias("open")), "jump")
    for _ in range(40):  # chains of up to 2**40 commits; only a cycle is longer
        if not state.where("open").isEmpty():
            up = state.select(F.col("id").alias("a"), F.col("a").alias("_a"), F.col("s").alias("_s"), F.col("open").alias("_open"))
            jumped = state.where("open").join(up, "a", "left").select(
                "id", F.coalesce("_a", "a").alias("a"), (F.col("s") + F.coalesce("_s", F.lit(0))).alias("s"), F.coalesce("_open", F.lit(False)).alias("open")
            )
            state, new_path = tables.keep(state.where("not open").unionByName(jumped), "jump")
            tables.release(path)
            path = new_path
        else:
            return state.select("id", "a", "s"), path
    raise RuntimeError("parent chains did not resolve; the commit graph may contain a cycle")


def commit_generation(commits: DataFrame) -> DataFrame:
    """Generation number of every stored commit: the number of commits on its longest parent chain.

    Only parents stored under the same repo_id count; a commit with none has
    generation 1. Exact and distributed without gathering any repository:

    1. commits get numbers, so that hashes are joined only once;
    2. every commit with a single parent is led to the next merge or root below
       it (see ``_follow``), which leaves a small graph of merges and roots;
    3. there, each merge starts with its first parent, and depths in that forest
       come from ``_follow`` again;
    4. every merge with a deeper parent switches to the deepest, and depths are
       taken again.

    Depths only grow, and at the fixed point each merge's depth is one more
    than its deepest parent's, which is the generation number. Intermediate
    tables live under the session's checkpoint folder.
    """
    from repolens.plans.workspace import RoundTables

    tables = RoundTables(commits.sparkSession, "commit_generation")
    named = distinct_commits(commits, ["parent_commit"]).groupBy(*COMMIT_KEY).agg(F.array_join(F.collect_set("parent_commit"), " ").alias("named"))
    nodes, _ = tables.keep(named.withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select("repo_id", "id", F.posexplode(F.array_distinct(F.split("named", " "))).alias("pos", "commit")).where("commit != ''")
    edges, _ = tables.keep(parents.join(nodes.select(*COMMIT_KEY, F.col("id").alias("parent")), COMMIT_KEY).select("id", "pos", "parent"), "edges")
    count = edges.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("parent").alias("a"))
    lines, _ = _follow(count.where("n = 1").select("id", "a", F.lit(1).cast("bigint").alias("s")), tables)

    ends = lines.select(F.col("id").alias("parent"), "a", "s")
    merging = edges.join(count.where("n > 1").select("id"), "id", "left_semi").join(ends, "parent", "left")
    merging = merging.groupBy("id", F.coalesce("a", "parent").alias("a")).agg(F.min("pos").alias("pos"), (F.max(F.coalesce("s", F.lit(0))) + 1).alias("s"))
    merges, _ = tables.keep(merging, "merges")
    tree, tree_path = tables.keep(merges.groupBy("id").agg(F.min(F.struct("pos", "a", "s")).alias("f")).select("id", "f.a", "f.s"), "tree")
    while True:
        followed, path = _follow(tree, tables)
        depth = followed.select("id", (F.col("s") + 1).alias("depth"))
        below = depth.select(F.col("id").alias("a"), F.col("depth").alias("_below"))
        reach = (F.col("s") + F.coalesce("_below", F.lit(1))).alias("reach")
        best = merges.join(below, "a", "left").groupBy("id").agg(F.max(F.struct(reach, "a", "s")).alias("b"))
        switch, switch_path = tables.keep(best.join(depth, "id").where("b.reach > depth").select("id", F.col("b.a").alias("_a"), F.col("b.s").alias("_s")), "switch")
        if switch.isEmpty():
            break
        tree, new_path = tables.keep(tree.join(switch, "id", "left").select("id", F.coalesce("_a", "a").alias("a"), F.coalesce("_s", "s").alias("s")), "tree")
        for old in (path, switch_path, tree_path):
            tables.release(old)
        tree_path = new_path
    placed = nodes.select(*COMMIT_KEY, "id").join(lines, "id", "left").withColumn("a", F.coalesce("a", "id"))
    generation = F.coalesce("_below", F.lit(1)) + F.coalesce("s", F.lit(0))
    return placed.join(below, "a", "left").select(*COMMIT_KEY, generation.cast("bigint").alias("generation"))
