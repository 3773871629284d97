"""Centroid clustering of vectors in whole numbers, searched with a vantage-point tree.

Components are scaled and floored, so distances, sums and means are exact and a
run gives the same clusters on any cluster of machines. Each round builds a
vantage-point tree over the centroids and broadcasts it; a vector visits the
tree's nodes in the order of their least possible distance and stops when no node
can hold a centroid as near as the best so far. Sums per cluster are taken inside
the tasks, so a cluster with most of the vectors costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus
from repolens.plans.workspace import RoundTables

LEAF = 4
LARGEST = 2**27  # of a scaled component: squared distances of up to 2**7 components then fit 64 bits
SLACK = 1e-9  # relative; rounding never cuts off a centroid at exactly the best distance


@dataclass(frozen=True)
class Node:
    """Centroids of a tree node itself, and its children with the range of their distances from the first of these."""

    members: tuple[int, ...]
    children: tuple[tuple[int, float, float], ...] = ()


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """The nodes of a vantage-point tree, the root first."""
    nodes: list[Node | None] = []

    def build(members: np.ndarray) -> int:
        place = len(nodes)
        nodes.append(None)
        if len(members) <= LEAF:
            nodes[place] = Node(tuple(map(int, members)))
            return place
        point, rest = members[0], members[1:]
        away = np.sqrt(((centroids[rest] - centroids[point]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        children = tuple((build(rest[h]), float(away[h[0]]), float(away[h[-1]])) for h in halves)
        nodes[place] = Node((int(point),), children)
        return place

    build(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number among equals, and its squared distance.

    Every vector has its own queue of nodes, ordered by the least distance that
    a node's centroids can have; vectors that visit the same node do so together.
    """
    n = len(vectors)
    best, label = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    queue = np.full((n, len(tree)), np.inf)
    queue[:, 0] = 0
    waiting = np.arange(n)
    while len(waiting):
        node = queue[waiting].argmin(1)
        least = queue[waiting, node]
        open_ = least <= np.sqrt(best[waiting].astype(float)) * (1 + SLACK)
        waiting, node, least = waiting[open_], node[open_], least[open_]
        for k in np.unique(node):
            rows, bound = waiting[node == k], least[node == k]
            queue[rows, k] = np.inf
            for c in reversed(tree[k].members):
                away = ((vectors[rows] - centroids[c]) ** 2).sum(1)
                nearer = (away < best[rows]) | ((away == best[rows]) & (c < label[rows]))
                best[rows[nearer]], label[rows[nearer]] = away[nearer], c
            for child, low, high in tree[k].children:  # `away` is the distance from the vantage point, the first member
                root = np.sqrt(away.astype(float))
                reach = np.maximum(low - root, root - high) - SLACK * (root + high)
                queue[rows, child] = np.maximum(bound, reach)
    return label, best


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have exactly ``size`` components, none null or not finite, and these scaled and floored."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    values = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(1)
    scaled = np.floor(values[finite] * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components of vectors must lie within {LARGEST / scale:g} of zero")
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite], scaled.astype(np.int64)


@dataclass(frozen=True)
class Clusters:
    """``members``: id, ``cluster``, ``distance`` (squared) of every vector; ``centroids``: ``cluster``, ``centroid``."""

    members: DataFrame
    centroids: DataFrame


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> Clusters:
    """Cluster ``vectors`` by k-means in whole numbers.

    A component x counts as floor(``scale`` * x). The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<id>``. Each round gives every
    vector to the nearest centroid, ties to the smaller number, and moves
    centroids to the floored mean of their vectors; a centroid without vectors
    stays. Vectors that are null, of another size or hold null or non-finite
    components are left out, other columns are ignored. Repeated rows are
    vectors of their own, a null id counts as empty in the checksum. With fewer
    vectors than ``clusters`` each is a centroid; without any, the result is empty.
    ``vectors`` is read once a round: store it first if it is costly to compute.
    """
    spark = vectors.sparkSession
    tables = RoundTables(spark, "centroids")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, scaled = whole_vectors(batch["vector"], size, scale)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(kept)), pa.array(list(scaled), pa.list_(pa.int64()))], ["id", "whole"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.mapInArrow(usable, f"id {kind}, whole array<long>").orderBy(order, "whole").limit(clusters)
    centroids = np.array([r.whole for r in first.select("whole").collect()], np.int64).reshape(-1, size)

    for _ in range(rounds if len(centroids) else 0):
        search = spark.sparkContext.broadcast((centroids, vantage_tree(centroids)))

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points, tree = search.value
            total, count = np.zeros_like(points), np.zeros(len(points), np.int64)
            for batch in batches:
                _, scaled = whole_vectors(batch["vector"], size, scale)
                label, _ = nearest(scaled, points, tree)
                for c in np.unique(label):
                    total[c] += scaled[label == c].sum(0)
                count += np.bincount(label, minlength=len(points))
            found = np.flatnonzero(count)
            columns = [pa.array(found), pa.array(count[found]), pa.array(list(total[found]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

        parts = rows.select("vector").mapInArrow(sums, "cluster long, n long, total array<long>")
        parts = parts.select("cluster", "n", F.posexplode("total").alias("place", "part"))
        means = parts.groupBy("cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect()
        moved = centroids.copy()
        for r in means:
            moved[r.cluster, r.place] = r.total // r.n
        search.unpersist()
        if (moved == centroids).all():  # further rounds change nothing
            break
        centroids = moved

    search = spark.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, scaled = whole_vectors(batch["vector"], size, scale)
            label, away = nearest(scaled, *search.value)
            columns = [batch["id"].take(pa.array(kept)), pa.array(label.astype(np.int32)), pa.array(away)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    members = rows.mapInArrow(assign, f"id {kind}, cluster int, distance long").withColumnRenamed("id", id_col)
    members, _ = tables.keep(members, "members")
    points = [(i, [int(x) for x in c]) for i, c in enumerate(centroids)]
    return Clusters(members, spark.createDataFrame(points, "cluster int, centroid array<long>"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster, squared distance, the sums of these distances and its centroid's checksum."""
    found = cluster_vectors(read_corpus(spark, root, "embeddings"))
    spread = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia")).scalar()
    about = found.centroids.join(spread, "cluster").select(  # one row per cluster
        "cluster", "cluster_inertia", total.alias("inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
    return found.members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
