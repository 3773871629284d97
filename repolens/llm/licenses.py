"""Finding licence notices in texts through a positional index of their rarest words.

A notice's words are indexed by their places. In each text the notice's rarest
words are looked up, rare meaning that few texts of the corpus hold them. Where
several of them stand as far apart as in the notice, it is compared word by word,
and it counts only if its key phrases stand there too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus

#: phrases that name a licence wherever they stand, and its label
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: wording of common licence notices: label, text, and the phrases that must stand in it
NOTICES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction", ["permission is hereby granted", "free of charge"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ["general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation", ["free software foundation"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", ["source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["with or without fee"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["commons attribution 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["attribution sharealike"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["attribution noncommercial"]),
]

#: A-Z as a-z; digits, letters and all bytes of non-ASCII characters stay; the rest separates words
_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A-Z as a-z."""
    return text.translate(_WORDS).split()


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[bytes, ...]
    keys: tuple[tuple[bytes, ...], ...]

    @cached_property
    def postings(self) -> dict[bytes, list[int]]:
        places = defaultdict(list)
        for i, word in enumerate(self.words):
            places[word].append(i)
        return dict(places)

    @cached_property
    def key_words(self) -> frozenset[bytes]:
        return frozenset(word for key in self.keys for word in key)


def notices(rows: Iterable[tuple[str, str, list[str]]]) -> list[Notice]:
    """Notices from rows of label, text and key phrases."""
    return [Notice(label, tuple(split_words(text.encode())), tuple(tuple(split_words(k.encode())) for k in keys)) for label, text, keys in rows]


def _phrase_places(phrase: tuple[bytes, ...], words: list[bytes], places: dict[bytes, list[int]]) -> list[int]:
    """Where a phrase's words stand consecutively, found from the places of its last word."""
    n = len(phrase) - 1
    return [i - n for i in places.get(phrase[-1], ()) if i >= n and tuple(words[i - n : i + 1]) == phrase]


class NoticeIndex:
    """The notices and phrases to find, with the corpus frequency of their words."""

    def __init__(self, known: list[Notice], phrases: dict[str, str], frequency: dict[bytes, int], lookups: int, share: float, drift: int):
        self.notices, self.lookups, self.share, self.drift = known, lookups, share, drift
        self.phrases = [(tuple(split_words(p.encode())), label) for p, label in phrases.items()]
        self.frequency = frequency
        self.vocabulary = frozenset(w for n in known for w in n.words) | {w for p, _ in self.phrases for w in p}

    def find(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Phrases (label, start) and notices (label, start, end, share of words in place) of one text."""
        present = self.vocabulary.intersection(words)
        likely = [n for n in self.notices if n.key_words <= present]
        rare = [sorted(present & n.postings.keys(), key=lambda w: (self.frequency.get(w, 0), w))[: self.lookups] for n in likely]
        wanted = {w for ws in rare for w in ws} | {p[-1] for p, _ in self.phrases if present.issuperset(p)} | {k[-1] for n in likely for k in n.keys}
        places: dict[bytes, list[int]] = {w: [] for w in wanted}
        if wanted:
            for i, word in enumerate(words):
                if word in places:
                    places[word].append(i)
        named = [(label, i) for phrase, label in self.phrases for i in _phrase_places(phrase, words, places)]
        found = [hit for n, ws in zip(likely, rare, strict=True) for hit in self._aligned(n, ws, words, places)]
        return named, found

    def _aligned(self, notice: Notice, rare: list[bytes], words: list[bytes], places: dict[bytes, list[int]]) -> Iterator[tuple[str, int, int, float]]:
        size = len(notice.words)
        keys = [sorted(_phrase_places(key, words, places)) for key in notice.keys]
        if not all(keys):
            return
        votes = Counter(i - place for word in rare for place in notice.postings[word] for i in places[word])
        starts = sorted(start for start, n in votes.items() if n >= min(2, len(rare)))
        group: list[int] = []
        for start in [*starts, None]:  # inserted or missing words shift the rest of a notice a little
            if group and (start is None or start > group[0] + self.drift):
                first, end = max(group[0], 0), min(group[-1] + size, len(words))
                kept = sum(any(0 <= s + j < len(words) and words[s + j] == word for s in group) for j, word in enumerate(notice.words))
                near = all(found[max(0, bisect_left(found, end) - 1)] in range(first, end) for found in keys)
                if near and kept >= self.share * size:
                    yield notice.label, first, end, kept / size
                group = []
            if start is not None:
                group.append(start)


def find_licenses(
    docs: DataFrame, known: list[Notice] | None = None, phrases: dict[str, str] | None = None,
    lookups: int = 6, share: float = 0.6, drift: int = 8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_words``, ``phrases`` and ``notices`` found in its whole text.

    ``phrases`` holds the label and first word (counted from 0) of every place
    where a phrase's words stand one after another. ``notices`` holds label,
    ``start``, ``end`` and the share of a notice's words that stand in their
    place, from ``share`` on. Of each notice, the ``lookups`` rarest words that a text holds are
    looked up; its parts may be up to ``drift`` words out of place. Null and empty texts have
    no words and nothing is found in them; repeated rows and null ids each give a
    row of their own; other columns are ignored. ``docs`` is read twice.
    """
    known = notices(NOTICES) if known is None else known
    phrases = PHRASES if phrases is None else phrases
    vocabulary = NoticeIndex(known, phrases, {}, lookups, share, drift).vocabulary

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    count.update(vocabulary.intersection(split_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(count), pa.binary()), "n": pa.array(list(count.values()), pa.int64())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    counted = rows.select("text").mapInArrow(frequencies, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    index = NoticeIndex(known, phrases, {bytes(r.word): r.n for r in counted.collect()}, lookups, share, drift)  # one row per word of the notices

    found = pa.schema([
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = split_words(text.as_py()) if text.is_valid else []
                named, hits = index.find(words)
                out.append({
                    "n_words": len(words),
                    "phrases": [dict(zip(("label", "start"), x, strict=True)) for x in named],
                    "notices": [dict(zip(("label", "start", "end", "share"), x, strict=True)) for x in hits],
                })
            columns = pa.RecordBatch.from_pylist(out, found)
            yield pa.RecordBatch.from_arrays([batch["id"], *columns.columns], ["id", *found.names])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, phrases array<struct<label string, start long>>, notices array<struct<label string, start long, end long, share double>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, and a score: the best notice's share of words in place, or 0.5 for a mere phrase."""
    found = find_licenses(read_corpus(spark, root, "documents"))
    starts = F.col("phrases.start")
    base = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "notices.label"))
    best = F.greatest(F.array_max("notices.share"), F.when(F.size(starts) > 0, 0.5), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), best.alias("score"),
    )
