"""Spelling variants against a comparison of all pairs of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from repolens.llm import spelling
from repolens.llm.spelling import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter leads from one word to the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("segment", [4096, 1])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, segment):
    monkeypatch.setattr(spelling, "SEGMENT", segment)  # with single blocks, some filters have several segments
    monkeypatch.setattr(spelling, "MAX_SEGMENTS", 64)
    draw = random.Random(6)
    words = ["".join(draw.choices("abcéÿ", k=draw.randrange(4, 9))) for _ in range(60)]
    for _ in range(3):
        words += [w[:i] + draw.choice(["", "a", "ÿ", w[i : i + 1] * 2]) + w[i + 1 :] for w in words for i in [draw.randrange(len(w))]]
    rows = Counter({w: draw.choice([4, 5, 6, 25, 30, 150, 800]) for w in set(words)}) + Counter({"x" * 3000: 40, "x" * 3001: 5})
    table = spark.createDataFrame([(w, n) for w, n in rows.items()] + [(None, 7)], "word string, times int")
    got = spelling_variants(table.selectExpr("word", "explode(sequence(1, times)) AS n")).collect()

    known = {w: n for w, n in rows.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in known if one_edit(w, v)), key=lambda v: (-known[v], v)) for w in known}
    form = {w: vs[0] for w, vs in near.items() if vs and known[vs[0]] >= 5 * known[w]}
    assert len(form) > 20

    def root(word):
        return root(form[word]) if word in form else word

    want = {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ab-ÀbÇ×ß7Œx  c", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "ab"), (1, "ÀbÇ×ß"), (1, "x"), (1, "c")]
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0
