"""Exact, near and embedding duplicates against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from repolens.llm import embedding_dedup, near_dedup
from repolens.llm.embedding_dedup import near_vectors
from repolens.llm.corpus import BATCH_BYTES, small_batches
from repolens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from repolens.llm.mixing import mix_corpus, mix_sources, repeating_weights
from repolens.llm.near_dedup import drop_near_duplicates, near_duplicates
from repolens.llm.quality import drop_low_quality
from repolens.llm.shingles import shingle_sets
from repolens.operators import components

DOCS = "doc_id long, text string, row long"  # `row` clashes with a name used inside


def groups(ids, links):
    """Smallest id that links reach, for each id."""
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_exact_duplicates_ignore_white_space_and_keep_the_longest(spark):
    rows = [(5, "a b", 0), (3, "ab", 0), (4, "a  b", 0), (1, "a\tb\n", 0), (9, None, 0), (8, "", 0), (7, "A b", 0), (None, "ab", 0)]
    found = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, DOCS), counters=2).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        5: (1, 5, False), 3: (1, 5, False), 4: (1, 5, False), 1: (1, 5, True), None: (1, 5, False),
        9: (8, 2, False), 8: (8, 2, True), 7: (7, 1, True),
    }
    assert found[4].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_one_of_repeated_rows_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(1, "x y", 7), (1, "x y", 7), (2, "z", 8)], DOCS)
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [(1, "x y", 7), (2, "z", 8)]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.randrange(3, 160))
        for _ in range(draw.randrange(1, 12)):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(draw.choice(["\n", " ", "  "]).join(copy).title())
    texts += ["", None, "one", "ONE", " \t", "two words", "É é", "é é", "x " * 50_000]
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    similar = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = groups(sets, similar)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS).coalesce(3)
    got = near_duplicates(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_a_table_may_hold_fewer_words_than_a_shingle(spark):
    for text in ("one", "two words", "now three words"):
        docs = spark.createDataFrame([(1, text, 0)], DOCS)
        assert [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()] == [(1, 1, 1)]
        assert drop_near_duplicates(docs).collect() == docs.collect()


def test_shingles_of_many_texts_take_bounded_memory():
    """Workers keep what they once took, so hashing a slice must not take many times its size."""
    texts = pa.array([f"{i} many words of a text " * 40 for i in range(4000)], pa.large_string())
    tracemalloc.start()
    hashes, owner = shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes
    alone = [shingle_sets(texts.slice(i, 1), 5)[0] for i in (0, 1999, 3999)]
    assert [hashes[owner == i].tolist() for i in (0, 1999, 3999)] == [a.tolist() for a in alone]


def test_long_texts_reach_python_in_small_batches(spark):
    """10,000 texts at once would fill the memory beside the heap."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    with small_batches(spark):
        rows = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(rows) == 4000 and max(rows) * 10_000 <= BATCH_BYTES + 10_000
    assert [r.n for r in texts.mapInArrow(sizes, "n long").collect()] == [4000]


def test_near_duplicate_stage_keeps_texts_without_words_and_one_of_each_group(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text + " end", 0), (3, None, 0), (4, "", 0)], DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect())[:2] == ["", ""] and kept.count() == 3
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 64))
    rows = []
    for i in range(300):
        vector = centres[i % 6] + draw.normal(size=64) * draw.choice([0.02, 0.25, 0.4])
        rows.append((i, [float(np.float32(x)) for x in vector], i % 2))
    odd = [None, [*rows[0][1], None], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64, [1.0, 2.0, 3.0], [2.0, 4.0, 6.0]]
    rows += [(300 + k, v, 0) for k, v in enumerate(odd)] + [(400, rows[0][1], None), (401, rows[0][1], 0)]
    links = [(306, 307)]
    usable = [r for r in rows if r[2] is not None and (r[0] < 300 or r[0] == 401)]
    for a, b in itertools.combinations(usable, 2):
        x, y = np.array(a[1]), np.array(b[1])
        if a[2] == b[2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            links.append((a[0], b[0]))
    assert len(links) > 1000
    want = groups([r[0] for r in rows], links)
    count = {i: sum(i in link for link in links) for i in want}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect()}
    assert got == {i: (count[i], want[i], want[i] == i) for i in want}


def test_stages_keep_columns_of_any_name(spark):
    """Columns named like those that the stages use inside come back as they were."""
    extra = ["label", "_row", "_place", "_id", "_own", "_source", "document", "statistics", "row", "key", "_copy"]
    rows = [(i, f"word{i} " * 40 + "Some text, with a stop.", "web", *([i] * len(extra))) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *extra])
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(None, 0), (3, None)], "doc_id long, quality int")
    want = sorted(map(tuple, rows))
    for stage in (lambda d: drop_low_quality(d, labels), drop_exact_duplicates, drop_near_duplicates):
        kept = stage(docs)
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == want
    mixed = mix_corpus(docs)
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} <= {r[3:] for r in want}
    taken = mix_sources(docs, repeating_weights(docs), F.lit(1))
    assert taken.columns == [*docs.columns, "size", "source_size", "target", "taken"] and taken.count() == 60


def test_almost_similar_pages_of_one_template_keep_their_links(spark, monkeypatch):
    """Pages share most of their words, but only neighbours enough to be linked; the common shingles are dealt into blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    texts = [" ".join([*(f"t{k}" for k in range(60)), *(f"p{i // 2}.{k}" for k in range(25)), f"x{i}"]) for i in range(80)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(80)}


def test_components_with_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "HOT_SHARE", 3)
    links = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1050)] + [(399, 5000), (5000, 5001), (7, 7), (9000, 9000)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups({n for link in links for n in link}, links)


def test_copies_of_a_vector_meet_as_one(spark, monkeypatch):
    """A vector repeated 100,000 times is compared once, and each copy is linked with all others."""
    met = spark.sparkContext.accumulator(0)
    whole = embedding_dedup._links_in_cell

    def counted(table, cosine):
        met.add(len(table))
        return whole(table, cosine)

    monkeypatch.setattr(embedding_dedup, "_links_in_cell", counted)
    rows = spark.range(100_002).selectExpr("id AS vec_id", "array(if(id = 100000, 1.01F, 1F), if(id = 100001, -5F, 1F)) AS embedding", "1 AS label")
    found = near_vectors(rows).groupBy("n_links", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 100_001, 1), (100_000, 0, 100_001)]
    assert 0 < met.value < 100
