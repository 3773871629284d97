"""Near duplicates among embeddings by a subspace pigeonhole join.

Unit vectors with cosine c are at squared distance 2 - 2c. Rotated and split into
blocks of a few dimensions, two close vectors must stay within a proportional
share of that distance in at least one block. Each block is joined by range: a
vector lives in one cell of a grid over the block's first coordinates and visits
every cell within reach. Pairs that pass the block's budget are verified on the
original vectors in double precision. A pair counts in the first block that it
passes, so links are counted where they are found and pairs are never written
out; each task reports a spanning forest of its links instead. Equal vectors take
part once, with their number, so copies never meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus
from repolens.operators.components import connected_components
from repolens.plans.workspace import RoundTables

BLOCK = 8
GRID = 2
CELL_REACH = 3  # width of a cell in units of a block's reach
UNIT = 2.0**20
CELL_ROWS = 8192


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, rounded so that products with rounded vectors are exact in doubles."""
    q, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return np.round(q * 2.0**14)


def _blocks(size: int) -> list[slice]:
    cuts = np.linspace(0, size, max(1, size // BLOCK) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated, as whole multiples of 1 / UNIT; the same numbers in whatever batch they are computed."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    return np.round(np.round(unit * UNIT) @ _rotation(vectors.shape[1]) / 2.0**14)


def _budgets(size: int, cosine: float) -> np.ndarray:
    """Squared distance allowed in each block, in units, with room for rounding."""
    share = np.array([b.stop - b.start for b in _blocks(size)]) / size
    return (2 - 2 * cosine) * share * (1 + 1e-3) * UNIT**2 + UNIT * 16


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _cells(rows: DataFrame, cosine: float, with_vectors: bool) -> DataFrame:
    """The cells that each vector visits, one row each; ``home`` marks the one it lives in."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["vector"].value_lengths())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                turned, budgets = _rotated(_matrix(part["vector"])), _budgets(int(size), cosine)
                for number, block in enumerate(_blocks(int(size))):
                    reach = np.sqrt(budgets[number])
                    axes = turned[:, block][:, :GRID]
                    low, home, high = (np.floor(x / (CELL_REACH * reach)).astype(np.int64) for x in (axes - reach, axes, axes + reach))
                    for corner in range(2 ** axes.shape[1]):
                        upper = np.array([corner >> k & 1 for k in range(axes.shape[1])], bool)
                        visited = np.where(upper, high, low)
                        used = np.flatnonzero(((high > low) | ~upper).all(axis=1))
                        cell = visited[used] @ (np.int64(1) << (np.int64(20) * np.arange(axes.shape[1])))
                        own = (visited[used] == home[used]).all(axis=1)
                        taken = part.take(pa.array(used))
                        columns = [taken["row"], taken["copies"], taken["label"], pa.array(np.full(len(used), size, np.int32)), pa.array(np.full(len(used), number, np.int32)), pa.array(cell), pa.array(own)]
                        names = ["row", "copies", "label", "size", "block", "cell", "home"]
                        yield pa.RecordBatch.from_arrays([*columns, *([taken["vector"]] if with_vectors else [])], [*names, *(["vector"] if with_vectors else [])])

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"row long, copies long, label {kinds['label']}, size int, block int, cell long, home boolean"
    return rows.mapInArrow(place, schema + (f", vector {kinds['vector']}" if with_vectors else ""))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 and links sorted by ``a``, present in both directions or one: a root per connected group."""
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    heads = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
    root = np.arange(n)
    while True:
        new = root.copy()
        new[a[heads]] = np.minimum(root[a[heads]], np.minimum.reduceat(root[b], heads))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_in_cell(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors that visit a cell and those that live in it, counted for the visitors."""
    table = table.combine_chunks()
    size, number = table["size"][0].as_py(), table["block"][0].as_py()
    vectors, rows, copies = _matrix(table["vector"].combine_chunks()), table["row"].to_numpy(), table["copies"].to_numpy()
    turned, budgets, blocks = _rotated(vectors), _budgets(size, cosine), _blocks(size)
    visits, lives = (np.flatnonzero(table[c].to_numpy(zero_copy_only=False)) for c in ("visits", "lives"))
    near = turned[:, blocks[number]].astype(np.float32) / np.float32(UNIT)
    norms = np.einsum("ij,ij->i", near, near)
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors / scale, vectors / scale))
    found_a, found_b = [], []
    for start in range(0, len(visits), 1024):
        some = visits[start : start + 1024]
        apart = norms[some][:, None] + norms[lives][None] - 2 * (near[some] @ near[lives].T)
        i, j = np.nonzero(apart <= budgets[number] / UNIT**2 + 1e-5)
        for cut in range(0, len(i), 1 << 17):
            a, b = some[i[cut : cut + (1 << 17)]], lives[j[cut : cut + (1 << 17)]]
            gaps = (turned[a] - turned[b]) ** 2
            passed = np.stack([gaps[:, block].sum(axis=1) for block in blocks], 1) <= budgets
            similar = np.einsum("ij,ij->i", vectors[a] / scale[a], vectors[b] / scale[b]) / (lengths[a] * lengths[b]) >= cosine
            keep = passed[:, number] & ~passed[:, :number].any(axis=1) & similar & (rows[a] != rows[b])
            found_a.append(a[keep])
            found_b.append(b[keep])
    a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (found_a, found_b))
    if not len(a):
        return pa.table([pa.array([], pa.int64())] * 3, ["row", "n", "root"])
    # one vector can be in the table twice, once as a visitor and once as living there
    unique, place = np.unique(rows, return_inverse=True)
    root = _forest(place[a], place[b], len(unique))
    count = np.zeros(len(unique), np.int64)
    np.add.at(count, place[a], copies[b])
    told = np.flatnonzero((count > 0) | (root != np.arange(len(unique))))
    return pa.table([unique[told], count[told], unique[root[told]]], ["row", "n", "root"])


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: the id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and not null and their cosine is
    at least ``cosine``. ``component_id`` is the smallest id that links reach and
    ``kept`` marks the vectors with that id. Vectors that are null, empty or
    zero, or hold nulls or non-finite numbers, are linked with nothing, and so
    are those of different lengths. Repeated rows are vectors of their own.
    """
    tables = RoundTables(vectors.sparkSession, "embedding-dedup")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.col(label_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    same = F.when(fits, F.struct(*[F.xxhash64(F.lit(seed), label_col, vector_col).alias(f"part{seed}") for seed in (1, 2)]))
    rows, _ = tables.keep(
        vectors.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), same.alias("key")
        ),
        "vectors",
    )
    usable = rows.where("key is not null")
    one = [F.min("row").alias("row"), F.count("*").alias("copies"), F.first(F.struct("label", "vector")).alias("own")]
    nodes, _ = tables.keep(usable.groupBy("key").agg(*one).select("key", "row", "copies", "own.*"), "nodes")
    usable = nodes.drop("key")

    place = ["label", "size", "block", "cell"]
    crowded = _cells(usable, cosine, False).groupBy(*place).agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS)
    crowded, _ = tables.keep(crowded.select(*place, F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("parts")), "crowded")
    visits = _cells(usable, cosine, True).join(crowded, place, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # a crowded cell is cut into parts, and each part of its visitors meets each part of those who live there
    own = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    meetings = F.transform(others, lambda x: F.struct(own.alias("visitor"), x.alias("resident"), F.lit(True).alias("visits"), (F.col("home") & (x == own)).alias("lives")))
    living = F.transform(F.filter(others, lambda x: F.col("home") & (x != own)), lambda x: F.struct(x.alias("visitor"), own.alias("resident"), F.lit(False).alias("visits"), F.lit(True).alias("lives")))
    met = visits.withColumn("at", F.explode(F.concat(meetings, living))).select(*place, "row", "copies", "vector", "at.*")
    found = met.groupBy(*place, "visitor", "resident").applyInArrow(lambda table: _links_in_cell(table, cosine), "row long, n long, root long")
    found, _ = tables.keep(found, "links")

    links = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    component = connected_components(found.select("row", "root")).toDF("row", "component")
    linked = nodes.select("key", "row", "copies").join(links, "row", "left").join(component, "row", "left")
    linked = linked.select("key", F.coalesce("component", "row").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.select("row", "id", "key").join(linked, "key", "left").withColumn("component", F.coalesce("component", "row"))
    joined, _ = tables.keep(joined, "joined")
    names = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(names, "component").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings of equal label whose cosine is 0.93 or more."""
    return near_vectors(read_corpus(spark, root, "embeddings"))
