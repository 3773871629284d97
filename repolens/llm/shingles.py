"""Word shingles of many texts at once, as 48-bit hashes in numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

HASH_BITS = 48
MAX_DOCS = 2048
SLICE_BYTES = 4 << 20
PART_BYTES = 512 << 10  # of text hashed in one go, which takes many times as much memory

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.random.default_rng(7).integers(1, 2**64 - 1, 256, np.uint64)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Cut a column of texts into runs of bounded bytes and rows; a longer text is a run of its own."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    cuts, first = [], 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + MAX_DOCS, len(texts))
        cuts.append((first, last))
        first = last
    return cuts


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a slice of large strings without nulls: hashes and the text each belongs to, sorted by text.

    A-Z count as a-z. A text with fewer words than a shingle has is one shingle as a whole; one without words has none.
    """
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for first, last in text_slices(texts, PART_BYTES):
        hashes, owner = _part_sets(texts.slice(first, last - first), words)
        found.append((hashes, owner + first))
    hashes, owner = zip(*found, strict=True)
    return np.concatenate(hashes), np.concatenate(owner)


def _part_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and ends[-1] > ends[0] else np.empty(0, np.uint8)
    ends = ends - ends[0]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)

    up, down = _powers(1 << int(max(len(data), PART_BYTES) - 1).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * up[: len(data)], dtype=np.uint64)])
    hashes = mix((total[stops] - total[starts]) * down[starts])
    owner = np.searchsorted(ends, starts, "right") - 1

    n = len(hashes)
    shingle, full = hashes.copy(), np.ones(n, bool)
    for k in range(1, words):
        more = np.zeros(n, np.uint64)
        same = np.zeros(n, bool)
        pairs = max(n - k, 0)  # none if the slice has no more than k words
        same[:pairs] = owner[k:] == owner[:pairs]
        more[:pairs] = hashes[k:]
        shingle = mix(shingle + np.uint64(k)) + np.where(same, more, np.uint64(0))
        full &= same
    opens = np.concatenate([[True], owner[1:] != owner[:-1]])
    kept = full | (opens & ~full)  # the first word of a short text stands for the whole
    key = (owner[kept].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(shingle[kept]) >> np.uint64(64 - HASH_BITS))
    key.sort()
    key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    return key & np.uint64(2**HASH_BITS - 1), (key >> np.uint64(HASH_BITS)).astype(np.int64)
