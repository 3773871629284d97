"""Licence notices and phrases on small made-up texts."""

from __future__ import annotations

import random
import re

from repolens.llm.licenses import NOTICES, PHRASES, find_licenses, notices

DOCS = "doc_id long, text string, n_words int"  # `n_words` clashes with a result's name


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    pieces = ["MIT", "license", "Apache", "general", "public", "License", "é", "licenseé", "2"]
    texts = ["".join(draw.choice(pieces) + draw.choice([" ", "-", "\n", ", ", ""]) for _ in range(draw.randrange(40))) for _ in range(200)]
    texts += [None, "", "mit license " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS).repartition(3)
    found = {r.doc_id: r for r in find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(label, k) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert found[i].n_words == len(words)
        assert sorted(map(tuple, found[i].phrases)) == sorted(places)


def test_notices_are_found_with_other_words_between_and_need_their_key_phrases(spark):
    text = {(label, i): text for i, (label, text, _) in enumerate(NOTICES)}
    filler = "the of and software to a with license or any " * 50
    bsd = next(t for (label, _), t in text.items() if label == "bsd")
    rows = [filler + t.upper() + ". " + filler for t in text.values()]
    rows += [bsd.replace("with or", "with (see below) or"), bsd.replace("binary", "printed"), filler, "cc by", bsd + " x " + bsd]
    found = find_licenses(spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], DOCS)).orderBy("doc_id").collect()
    for row, notice in zip(found, notices(NOTICES), strict=False):
        start = len(filler.split())
        assert (notice.label, start, start + len(notice.words), 1.0) in set(map(tuple, row.notices))
        assert {n.label for n in row.notices} == {notice.label}
    more = [[n.label for n in r.notices] for r in found[len(NOTICES) :]]
    assert more == [["bsd"], [], [], [], ["bsd", "bsd"]]


def test_every_row_gets_its_own_result(spark):
    docs = spark.createDataFrame([(None, "MIT License", 0), (1, "MIT License", 0), (1, "MIT License", 0)], DOCS)
    assert [len(r.phrases) for r in find_licenses(docs).collect()] == [1, 1, 1]
    assert find_licenses(docs.limit(0)).count() == 0
