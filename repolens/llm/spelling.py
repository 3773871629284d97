"""Grouping the spelling variants of a vocabulary through Bloom filters.

Every word's neighbours at one edit are generated and probed against broadcast
Bloom filters of the vocabulary, one for each word length. A key sets its bits in a
single 64-bit block, so a probe is one look into memory. Edits are hashed without
building their text: a word's hash is a sum over its letters and places, which an
edit changes in one term. Only positives are shuffled, to a join with the
vocabulary that compares the texts and so removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.shingles import mix
from repolens.plans.workspace import RoundTables

LETTERS = "[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BITS = 16  # filter bits per word
SEGMENT = 4096  # blocks of a filter that one task fills
MAX_SEGMENTS = 1024  # of all filters together: 32 MB are broadcast at most
LONGEST = 40  # words of this length or more share a filter
CHUNK = 1 << 17  # letters probed at a time

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``word`` of every run of Latin letters in the texts, A-Z lower-cased; null texts have none."""
    words = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(id_col, F.explode(words).alias("word"))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together, in chunks: their places in the list and their code points."""
    lengths = np.array([len(w) for w in words])
    for size in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == size)
        for part in np.array_split(places, -(-len(places) * size // CHUNK)):
            if len(part):
                yield part, np.array([words[i] for i in part], f"<U{size}").view(np.uint32).reshape(len(part), size)


def _terms(codes: np.ndarray) -> np.ndarray:
    """What each letter at its place adds to its word's hash."""
    return mix(codes.astype(np.uint64)) * _powers(codes.shape[1])


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit hash of every word."""
    keys = np.zeros(len(words), np.uint64)
    for places, codes in _by_length(words):
        keys[places] = mix(_terms(codes).sum(1, dtype=np.uint64))
    return keys


def _bits(keys: np.ndarray) -> np.ndarray:
    """The four bits that a key sets in its block."""
    bits = np.zeros_like(keys)
    for s in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((keys >> np.uint64(s)) & np.uint64(63))
    return bits


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block of a key in a filter whose size is a power of two."""
    return ((keys >> np.uint64(24)) & np.uint64(blocks - 1)).astype(np.int64)


def _filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the vocabulary's ``key`` column for each word length.

    Their size follows the number of words up to a fixed bound, beyond which more
    probes are false positives. Each segment is filled in a task of its own.
    """
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(length).count().collect()}
    segments = {n: 1 << max(0, -(-count * BITS // (64 * SEGMENT)) - 1).bit_length() for n, count in counts.items()}
    while sum(segments.values()) > MAX_SEGMENTS:
        segments[max(segments, key=segments.get)] //= 2

    def fill(table: pa.Table) -> pa.Table:
        size, keys = table["length"][0].as_py(), table["key"].to_numpy().astype(np.uint64)
        bits = np.zeros(SEGMENT, np.uint64)
        np.bitwise_or.at(bits, _block(keys, segments[size] * SEGMENT) % SEGMENT, _bits(keys))
        return table.select(["length", "segment"]).slice(0, 1).append_column("bits", pa.array([bits.tobytes()], pa.binary()))

    if not segments:
        return {}
    per_length = F.create_map(*[F.lit(x) for n, s in segments.items() for x in (n, s)])
    block = F.shiftrightunsigned("key", 24 + SEGMENT.bit_length() - 1)
    keyed = vocabulary.select(length, "key").withColumn("segment", block.bitwiseAND(per_length[F.col("length")].cast("long") - 1))
    filters = {n: np.zeros(s * SEGMENT, np.uint64) for n, s in segments.items()}
    for r in keyed.groupBy("length", "segment").applyInArrow(fill, "length int, segment long, bits binary").collect():
        filters[r["length"]][r.segment * SEGMENT : (r.segment + 1) * SEGMENT] = np.frombuffer(r.bits, np.uint64)
    return filters


def _probe(keys: np.ndarray, size: int, filters: dict[int, np.ndarray]) -> np.ndarray:
    """Which keys of words with ``size`` letters the vocabulary may hold."""
    known = filters.get(min(size, LONGEST))
    if known is None:
        return np.zeros(keys.shape, bool)
    bits = _bits(keys)
    return known[_block(keys, len(known))] & bits == bits


def _edits(codes: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, str, np.ndarray]]:
    """Edits that the vocabulary may hold: word, place, new letter (none for a deletion) and the key of the result.

    Insertions are the deletions of the other word, and of two words that differ
    in one letter the one with the smaller letter finds the other. Of a run of
    equal letters only the first is deleted, so every pair comes up once.
    """
    size, terms = codes.shape[1], _terms(codes)
    total = terms.sum(1, dtype=np.uint64)[:, None]
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    keys = mix(before + (total - before - terms) * _INVERSE)
    opens = np.ones(codes.shape, bool)
    opens[:, 1:] = codes[:, 1:] != codes[:, :-1]
    word, place = np.nonzero(opens & _probe(keys, size - 1, filters))
    yield word, place, "", keys[word, place]
    powers = _powers(size)
    for letter in alphabet:
        keys = mix(total - terms + mix(np.array([letter], np.uint64)) * powers)
        word, place = np.nonzero((codes < letter) & _probe(keys, size, filters))
        yield word, place, chr(letter), keys[word, place]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of a vocabulary at one inserted, deleted or replaced letter, with ``near_n``.

    ``vocabulary`` holds distinct ``word``, ``n`` and ``key`` (see ``word_keys``) and is a stored table.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect() if r.letter), np.uint32)  # one row per letter in use
    search = spark.sparkContext.broadcast((alphabet, _filters(vocabulary)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, filters = search.value
        for batch in batches:
            own = batch["key"].to_numpy()
            for places, codes in _by_length(batch["word"].to_pylist()):
                for word, place, letter, keys in _edits(codes, alphabet, filters):
                    if len(word):
                        columns = [own[places[word]], place.astype(np.int32), [letter] * len(word), keys.astype(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "place", "letter", "near_key"])

    spread = vocabulary.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").select("word", "key")
    found = spread.mapInArrow(candidates, "key long, place int, letter string, near_key long")
    near = vocabulary.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = found.join(near, "near_key").join(vocabulary, "key")
    edited = F.concat(F.substr("word", F.lit(1), F.col("place")), "letter", F.substr("word", F.col("place") + 2))
    pairs = both.where(edited == F.col("near"))
    sides = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(sides))


def _roots(forms: DataFrame, tables: RoundTables) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Forms are more frequent by a factor, so chains are short."""
    links, path = tables.keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        up = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved, new_path = tables.keep(links.join(up, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        tables.release(path)
        links, path = moved.drop("next"), new_path
        if moved.where("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Group the rare spellings of frequent words.

    ``words`` holds one row per occurrence in its column ``word``; null words are
    ignored, and so are other columns. Words with at least ``min_letters`` code
    points and ``min_count`` occurrences each give a row: ``word``; ``form``, the
    most frequent word at one edit (ties to the first in code-point order) if it
    occurs ``factor`` times as often or more, else null; ``root``, where forms
    lead from word to word, else the word; ``n``, ``n_near`` and ``form_n``,
    the occurrences, the number of words at one edit and the form's occurrences.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, so that forms never lead back to a word")
    tables = RoundTables(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(word_keys(batch["word"].to_pylist()).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], keys], ["word", "n", "key"])

    vocabulary, _ = tables.keep(counts.mapInArrow(keyed, "word string, n long, key long"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= factor * F.col("n")
    known = known.select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    known, _ = tables.keep(known, "forms")
    roots = _roots(known.where("form is not null"), tables)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
