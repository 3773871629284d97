"""Collaboration graph: who changed the same files, and what that graph looks like.

A file is a (repo_id, dst_file) pair. Edges come from a self-join of the
distinct author-file list on the file, keeping only ``author_x < author_y``
and mirroring afterwards, so each pair is produced once per shared file. The
authors of a popular file are dealt into blocks that are joined pair by pair of
blocks, which spreads its pairs over many tasks.

Components and centrality are iterative DataFrame jobs over the edge list;
every few rounds the state is checkpointed to the session's checkpoint folder
to keep plans short and to survive lost executors.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.blocks import pairs_within
from repolens.functions.ranking import number_rows
from repolens.operators.components import connected_components
from repolens.operators.scope import authored, distinct_commits, touched_files
from repolens.plans.workspace import checkpoint_root


def file_contributions(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct (author, repo_id, dst_file) over changes matched to a stored commit."""
    return touched_files(changes, authored(distinct_commits(commits, ["author"]))).select("author", "repo_id", "dst_file").distinct()


def collaboration_edges(contributions: DataFrame, block_size: int = 1000) -> DataFrame:
    """Ordered author pairs sharing files, weighted by the number of shared files, both directions."""
    pairs = pairs_within(contributions, ["repo_id", "dst_file"], "author", ("author_x", "author_y"), block_size)
    half = pairs.groupBy("author_x", "author_y").agg(F.count(F.lit(1)).alias("weight"))
    mirrored = half.select(
        F.explode(
            F.array(
                F.struct(F.col("author_x").alias("a"), F.col("author_y").alias("b")),
                F.struct(F.col("author_y").alias("a"), F.col("author_x").alias("b")),
            )
        ).alias("p"),
        "weight",
    )
    return mirrored.select(F.col("p.a").alias("author_x"), F.col("p.b").alias("author_y"), "weight")


def collaboration_nodes(edges: DataFrame, commits: DataFrame) -> DataFrame:
    """Authors with an edge, numbered from 0 in name order, valued by their distinct commits.

    Names are numbered by ranges, not in one task.
    """
    names = edges.select(F.col("author_x").alias("name")).distinct()
    value = authored(distinct_commits(commits)).groupBy(F.col("author").alias("name")).agg(F.count(F.lit(1)).alias("value"))
    return number_rows(names.join(value, "name", "left"), [F.col("name").asc()], "id", first=0).select(
        "id", "name", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"), F.lit(1).alias("group")
    )


def collaboration_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges by node id for drawing: (source, target, value)."""
    ids = nodes.select("id", "name")
    return (
        edges.join(ids.withColumnsRenamed({"id": "source", "name": "author_x"}), "author_x")
        .join(ids.withColumnsRenamed({"id": "target", "name": "author_y"}), "author_y")
        .select("source", "target", F.col("weight").alias("value"))
    )


def collaboration_components(edges: DataFrame) -> DataFrame:
    """Connected groups of authors; each is named by its smallest author name."""
    labels = connected_components(edges.select("author_x", "author_y")).toDF("author", "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("author", "component", "size")


def collaboration_centrality(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank: r(v) = (1 - d) / N + d * sum over edges (u, v) of r(u) w(u, v) / W(u).

    Power iteration from the uniform vector until one round changes the
    scores by less than ``tolerance`` in L1 norm. Each round is one join of
    the transition table (partitioned by source) with the scores and one
    aggregate by target. Every node also has a zero-weight row to itself that
    carries its previous score, so every node stays in the result and the
    convergence check reads a single table. Scores are positive and sum to 1.
    Every round shrinks the change by ``damping`` at least, so the rounds end.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("author_x").agg(F.sum("weight").alias("_W"))
    moves = edges.join(out_w, "author_x").select(
        F.col("author_x").alias("u"),
        F.col("author_y").alias("v"),
        (F.col("weight") / F.col("_W")).alias("p"),
        F.lit(False).alias("own"),
    )
    nodes = out_w.select(F.col("author_x").alias("u"))
    stays = nodes.select("u", F.col("u").alias("v"), F.lit(0.0).alias("p"), F.lit(True).alias("own"))
    transition = moves.unionByName(stays).repartition("u").checkpoint()
    n = nodes.select(F.count(F.lit(1)).cast("double")).first()[0] or 0.0
    base = F.lit(1.0 - damping) / n
    rank = nodes.select("u", (F.lit(1.0) / n).alias("r")).checkpoint()
    for i in itertools.count(1):
        step = (
            transition.join(rank, "u")
            .groupBy(F.col("v").alias("u"))
            .agg(
                (base + F.lit(damping) * F.sum(F.col("r") * F.col("p"))).alias("r"),
                F.max(F.when(F.col("own"), F.col("r"))).alias("_prev"),
            )
        )
        # Checkpoint every round: re-planning a growing chain of rounds costs
        # more than writing one small table per round.
        step = step.checkpoint()
        rank = step.select("u", "r")
        if i % check_every == 0:
            delta = step.select(F.sum(F.abs(F.col("r") - F.col("_prev")))).first()[0]
            if delta is None or delta < tolerance:
                break
    return rank.select(F.col("u").alias("author"), F.col("r").alias("rank_score"))
