"""Near duplicates by the Jaccard similarity of word shingles, without loss.

An inverted index first finds the shingles that more than one document holds,
and how common each is. Only documents whose shared shingles can reach the
threshold stay in the race, with those shingles alone: others match nothing.

Candidates come from adaptive multi-match prefixes. Shingles are ordered from
rare to common. If two sets are similar, the prefixes that leave out all but the
allowed misses share a shingle, and prefixes longer by l - 1 share l of them.
Each document takes the l with the least estimated cost. How many prefix shingles
a pair must share before it is verified follows from its prefixes and sizes.

Groups of copies stay cheap. Equal sets are one node. The documents under a
prefix shingle are first compared with one of them only; pairs are formed just
between documents that this has not yet linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.blocks import every_block, in_blocks
from repolens.llm.corpus import ROW, keep_rows, numbered, read_corpus, small_batches
from repolens.llm.shingles import HASH_BITS, MAX_DOCS, mix, shingle_sets, text_slices
from repolens.operators.components import connected_components
from repolens.plans.workspace import RoundTables

MAX_MATCHES = 6
BLOCK = 1000  # documents under one shingle that are compared in one go


def _index_parts(docs: DataFrame, words: int, buckets: int) -> DataFrame:
    """Shingles by range of their hash, one row per slice of documents and range, and one row on the documents.

    A shingle goes to its range once per slice: with its document, or with the
    number of documents if several of the slice hold it. Who they are stays in
    ``inner``, so that a very common shingle does not send all its documents to one task.
    """
    kind = docs.schema["id"].dataType

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
            for first, last in text_slices(texts):
                hashes, owner = shingle_sets(texts.slice(first, last - first), words)
                sizes = np.bincount(owner, minlength=last - first)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                sums = [np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64)]).astype(np.uint64) for k in (1, 2)]
                prints = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], 1)
                distinct, heads, place, holders = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                several = (holders > 1)[place]
                inner = (owner[several].astype(np.uint64) << np.uint64(53)) | hashes[several]
                own = np.where(holders > 1, MAX_DOCS - 1 + holders, owner[heads]).astype(np.uint16)
                bucket = ((distinct >> np.uint64(HASH_BITS - 31)) * np.uint64(buckets) >> np.uint64(31)).astype(np.int64)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
                low, high = distinct.astype(np.uint32), (distinct >> np.uint64(32)).astype(np.uint16)
                full = np.flatnonzero(np.diff(cuts))
                rows = [(int(b), *[x[cuts[b] : cuts[b + 1]].tobytes() for x in (low, high, own)], None, None, None) for b in full]
                rows.append((-1 - chunk % buckets, None, None, None, sizes.astype(np.uint32).tobytes(), prints.tobytes(), inner.tobytes()))
                columns = list(zip(*rows, strict=True))
                ids = pa.nulls(len(rows) - 1, pa.list_(batch["id"].type))
                ids = pa.concat_arrays([ids, pa.ListArray.from_arrays([0, last - first], batch["id"].slice(first, last - first))])
                types = [pa.int32(), *[pa.binary()] * 6]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(rows)), *arrays, ids],
                    ["chunk", "bucket", "low", "high", "owner", "sizes", "prints", "inner", "ids"],
                )
                chunk += 1

    schema = f"chunk long, bucket int, low binary, high binary, owner binary, sizes binary, prints binary, inner binary, ids array<{kind.simpleString()}>"
    return docs.mapInArrow(parts, schema)


def _shared_shingles(table: pa.Table) -> pa.Table:
    """Of one hash range, the shingles that several documents hold, each with the logarithm of their number."""
    if table["bucket"][0].as_py() < 0:  # rows on documents pass
        return table.select(["chunk", "sizes", "prints", "inner", "ids"]).add_column(1, "shingles", pa.nulls(len(table), pa.binary()))
    column = {n: [x.as_buffer() for x in table[n]] for n in ("low", "high", "owner")}
    sizes = [b.size // 4 for b in column["low"]]
    low, high, owner = (
        np.concatenate([np.frombuffer(b, t) for b in column[n]]) for n, t in (("low", np.uint32), ("high", np.uint16), ("owner", np.uint16))
    )
    hashes = low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))
    order = np.argsort(hashes)
    edges = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0, [True]]))
    single = owner < MAX_DOCS
    holders = np.where(single, 1, owner.astype(np.int64) - (MAX_DOCS - 1))
    count = np.empty(len(hashes), np.int64)
    count[order] = np.repeat(np.add.reduceat(holders[order], edges[:-1]), np.diff(edges))
    # document (11 bits), commonness (5 bits), shingle (48 bits): sorting a document's values puts rare ones first
    commonness = np.minimum(np.log2(count), 31).astype(np.uint64)
    packed = (np.where(single, owner, 0).astype(np.uint64) << np.uint64(53)) | (commonness << np.uint64(HASH_BITS)) | hashes
    packed, shared = np.where(count > 1, packed, np.uint64(0)), count > 1
    pieces, start = [], 0
    for size in sizes:
        pieces.append(packed[start : start + size][shared[start : start + size]].tobytes())
        start += size
    empty = [pa.nulls(len(table), table.schema.field(n).type) for n in ("sizes", "prints", "inner", "ids")]
    found = pa.table([table["chunk"], pa.array(pieces, pa.binary()), *empty], ["chunk", "shingles", "sizes", "prints", "inner", "ids"])
    return found.filter(pc.greater(pc.binary_length(found["shingles"]), 0))


def _prefix(commonness: np.ndarray, size: int, percent: int) -> int:
    """Length of a document's prefix of shared shingles.

    At most (documents met) / l documents share l shingles, which bounds the
    sets to verify; reading a posting costs 1, verifying a set its length / 8.
    """
    needed = -(-size * percent // 100)
    start = len(commonness) - needed  # allowed misses that unshared shingles have not used up
    most = min(MAX_MATCHES, needed)
    met = np.cumsum(np.exp2(commonness[: start + most]))[start:]
    matches = np.arange(1, most + 1)
    return start + int(np.argmin(met + met / matches * size / 8)) + 1


def _document_rows(table: pa.Table, percent: int) -> pa.Table:
    """Put a slice's documents together again: one row each, with shared shingles if they can suffice."""
    about = next(i for i in range(len(table)) if table["sizes"][i].is_valid)
    ids = table["ids"].combine_chunks()[about].values
    sizes = np.frombuffer(table["sizes"][about].as_buffer(), np.uint32).astype(np.int64)
    prints = np.frombuffer(table["prints"][about].as_buffer(), np.uint8).tobytes()
    packed = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"] if x.is_valid]])
    # shingles that several documents of the slice hold came back once: give them to each
    inner, mask = np.frombuffer(table["inner"][about].as_buffer(), np.uint64), np.uint64(2**HASH_BITS - 1)
    packed = packed[np.argsort(packed & mask)]
    place = np.searchsorted(packed & mask, inner & mask)
    single = np.ones(len(packed), bool)
    single[place] = False
    packed = np.concatenate([packed[single], inner | (packed[place] & (np.uint64(31) << np.uint64(HASH_BITS)))])
    packed.sort()
    ends = np.searchsorted(packed, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(53))
    if len(sizes) == MAX_DOCS:  # the last bound does not fit 64 bits
        ends[-1] = len(packed)
    shingles = (packed & mask).astype(np.int64)
    commonness = ((packed >> np.uint64(HASH_BITS)) & np.uint64(31)).astype(np.int64)
    sets, prefixes = [], []
    for start, end, size in zip(ends[:-1], ends[1:], sizes, strict=True):
        races = size > 0 and 100 * (end - start) >= percent * size
        sets.append(shingles[start:end] if races else None)
        prefixes.append(_prefix(commonness[start:end], int(size), percent) if races else None)
    keys = pa.Array.from_buffers(pa.binary(16), len(sizes), [None, pa.py_buffer(prints)]).cast(pa.binary())
    columns = [ids, pa.array(sizes), keys, pa.array(sets, pa.list_(pa.int64())), pa.array(prefixes, pa.int32())]
    return pa.table(columns, ["id", "size", "key", "shared", "prefix"])


def _similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose prefixes share enough shingles and whose whole sets reach the threshold."""
    both = pairs
    for side in "ab":
        both = both.join(nodes.select("key", "size", "shared", "prefix").toDF(side, *[f"{c}_{side}" for c in ("size", "set", "prefix")]), side)
    for side in "ab":
        both = both.withColumns({f"held_{side}": F.size(f"set_{side}"), f"head_{side}": F.slice(f"set_{side}", 1, F.col(f"prefix_{side}"))})
    both = both.where(_shares_enough(percent))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.withColumn("common", common).where(f"100 * common >= {percent} * (size_a + size_b - common)").select("a", "b")


def _can_be_similar(percent: int) -> Column:
    """Whether sizes and shared shingles of a pair leave room for the threshold."""
    return F.expr(f"{100 + percent} * least(held_a, held_b) >= {percent} * (size_a + size_b)")


def _shares_enough(percent: int) -> Column:
    """Whether two prefixes share as many shingles as those of a similar pair do at least.

    The sets share ``t`` shingles or more. Either prefix leaves out ``held`` - its
    length, so at least ``t`` minus the larger remainder lie in both.
    """
    t = f"(({percent} * (size_a + size_b) + {99 + percent}) div {100 + percent})"
    return F.expr(f"size(array_intersect(head_a, head_b)) >= {t} - greatest(held_a - size(head_a), held_b - size(head_b))")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: the id, ``n_shingles``, and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` % or more; ``component_id`` is the
    smallest id that links reach. Documents without words, null texts included,
    are linked with nothing. Repeated rows are documents of their own, equal to
    each other; null ids never name a component that has others. Other columns
    are ignored. ``docs`` must give its rows in a fixed order, as a stored
    table does.
    """
    spark = docs.sparkSession
    tables, steps = RoundTables(spark, "near-dedup"), RoundTables(spark, "near-dedup-steps")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = _index_parts(rows, words, buckets).groupBy("bucket").applyInArrow(
        _shared_shingles, f"chunk long, shingles binary, sizes binary, prints binary, inner binary, ids array<{kind}>"
    )
    documents = shared.groupBy("chunk").applyInArrow(
        lambda table: _document_rows(table, percent),
        f"id {kind}, size long, key binary, shared array<long>, prefix int",
    )
    with small_batches(spark):
        documents, _ = tables.keep(documents, "documents")

    racing = documents.where("shared is not null")
    nodes, _ = steps.keep(racing.groupBy("key").agg(F.first(F.struct("size", "shared", "prefix")).alias("set")).select("key", "set.*"), "nodes")
    postings = nodes.select("key", "size", F.size("shared").alias("held"), F.posexplode(F.slice("shared", 1, F.col("prefix"))).alias("place", "shingle"))
    postings, postings_path = steps.keep(postings, "postings")

    first = postings.groupBy("shingle").agg(F.min(F.struct(F.col("size") - F.col("held"), "key", "size", "held")).alias("hub"), F.count("*").alias("n"))
    hubs = first.where("n > 1").select("shingle", F.col("hub.key").alias("a"), F.col("hub.size").alias("size_a"), F.col("hub.held").alias("held_a"))
    other = postings.select("shingle", F.col("key").alias("b"), F.col("size").alias("size_b"), F.col("held").alias("held_b"))
    tried, _ = steps.keep(hubs.join(other, "shingle").where("a != b").where(_can_be_similar(percent)).select("a", "b").distinct(), "tried")
    links, _ = steps.keep(_similar(tried, nodes, percent), "links")

    # documents under one shingle that are not linked yet are compared pair by pair
    linked, _ = steps.keep(connected_components(links, steps).withColumnRenamed("node", "key"), "linked")
    placed = postings.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    divided = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
    placed, placed_path = steps.keep(placed.join(divided, "shingle", "left_semi"), "placed")
    steps.release(postings_path)
    columns = ["key", "size", "held", "place", "component"]
    dealt = in_blocks(placed, ["shingle"], "key", BLOCK)  # each pair of a common shingle's blocks meets on its own
    blocks = [F.col("_block").alias("block_a"), every_block().alias("block_b")], [every_block().alias("block_a"), F.col("_block").alias("block_b")]
    sides = [dealt.select("shingle", *b, *[F.col(c).alias(f"{c}_{s}") for c in columns]) for s, b in zip("ab", blocks, strict=True)]
    # whatever a pair shares comes after its first common shingle, whose places thus bound it;
    # the prefixes themselves are fetched and compared only for the few pairs that this leaves
    met = sides[0].join(sides[1], ["shingle", "block_a", "block_b"]).where("key_a < key_b and component_a != component_b")
    met = met.where(F.expr(f"{100 + percent} * least(held_a - place_a, held_b - place_b) >= {percent} * (size_a + size_b)"))
    met = met.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()
    untried, _ = steps.keep(met.join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"), "untried")
    heads = nodes.select("key", "size", F.size("shared").alias("held"), F.slice("shared", 1, F.col("prefix")).alias("head"))
    both = untried.join(heads.toDF("a", "size_a", "held_a", "head_a"), "a").join(heads.toDF("b", "size_b", "held_b", "head_b"), "b")
    untried = both.where(_shares_enough(percent)).select("a", "b")
    steps.release(placed_path)
    more, _ = steps.keep(_similar(untried, nodes, percent), "more-links")

    # only links between components are new, so it is enough to join components
    for side in "ab":
        more = more.join(linked.toDF(side, f"component_{side}"), side, "left").withColumn(side, F.coalesce(f"component_{side}", side))
    joined = connected_components(more.select("a", "b"), steps).toDF("component", "joined")
    smallest = documents.where("size > 0").groupBy("key").agg(F.min("id").alias("own")).join(linked, "key", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", "key")).join(joined, "component", "left")
    smallest, _ = tables.keep(smallest.select("key", "own", F.coalesce("joined", "component").alias("component")), "smallest")
    steps.close()
    named = smallest.groupBy("component").agg(F.min("own").alias("name"))
    names = smallest.join(named, "component").select("key", "name")
    name = F.when(F.col("size") > 0, F.coalesce("name", "id")).otherwise(F.col("id"))
    return documents.join(names, "key", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), name.alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    rows = numbered(docs, "near-dedup")
    groups = near_duplicates(rows.select(ROW, "document.text"), id_col=ROW)
    return keep_rows(rows, groups.where(F.col(ROW) == F.col("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the corpus by texts that share 85 % of their four-word shingles."""
    return near_duplicates(read_corpus(spark, root, "documents"), words=4, percent=85)
