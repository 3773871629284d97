"""Corpus operators against plain Python versions of their rules, on random made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from repolens.llm.exact_dedup import exact_duplicates
from repolens.llm.mixing import mix_sources, repeating_weights, word_count
from repolens.llm.secret_scan import find_secrets
from repolens.llm.url_filter import judge_urls


@pytest.mark.parametrize("counters", [2, 1024])
def test_exact_duplicates(spark, counters):
    draw = random.Random(11)
    # a file separator, a next-line sign and a no-break space are no white space here
    signs = ["a", "b", "é", "\U0001f600", " ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x85", "\xa0"]
    rows = [(i, "".join(draw.choices(signs, k=draw.randrange(5)))) for i in range(700)] + [(700, None), (701, "a" * 90_000 + " ")]
    draw.shuffle(rows)
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            want[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), counters=counters).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def test_base_secrets(spark):
    draw = random.Random(12)
    # made-up credentials; a long s and a Kelvin sign are no letters of a key's name
    parts = [
        "password", "PassWd", "secret", "TOKEN", "api_key", "apiKey", "\u017fecret", "to\u212aen", '"', "'", " ", "  ", ":", "=", "=",
        "abcdefgh", "a1", "AKIA", "ZZ99ZZ99", "0123456789abcdef", "f", "F", "é", "\U0001f600", "\n", "\x01", "-", "/",
    ]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(1500)]
    name = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (re.compile(name, re.IGNORECASE | re.ASCII), 2, 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile("[0-9a-f]+"), 0, 32),
    }
    want = {}
    for i, text in enumerate(texts):
        hits = [(m.start(), k, kind, m.end()) for k, (kind, (rule, group, least)) in enumerate(rules.items()) for m in rule.finditer(text) if len(m[group]) >= least]
        want[i] = [(start, kind, end) for start, _, kind, end in sorted(hits)]
    assert {kind for spans in want.values() for _, kind, _ in spans} == set(rules)
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind in rules] for r in found.collect()} == want


def test_listed_url_rules(spark):
    draw = random.Random(13)
    listed = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    hosts = ["example.com", "WWW.example.com", "m.www.example.com", "notexample.com", "a.net", "net", "com", "x.org", "net.org", "", "É.com", "a.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/es/", "/FR/", "/fr/?a=/es/", "?/en/", "#/en/", "/x#y?z", "/\n/"]
    urls = [draw.choice(["http://", "https://", "://", "", "a://b://"]) + draw.choice(hosts) + draw.choice(paths) for _ in range(900)]
    want = {}
    for i, url in enumerate(urls):
        _, mark, rest = url.partition("://")
        host = re.match("[^/?#]*", rest)[0] if mark else ""
        path = re.match("[^?#]*", rest[len(host):])[0] if mark else ""
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in listed if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[i] = (host, path, *(max(fits)[1:] if fits else (None, None)))
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(found) == len(urls)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found} == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mix_targets(spark, seed):
    draw = random.Random(seed)
    sources = ["b", "B", "é", "\uffee", "\U0001f600", "", None]
    rows = [(i, "w " * draw.choice([0, 1, 5, 40]), draw.choices(sources, weights=[90, 30, 9, 5, 3, 2, 1])[0]) for i in range(900)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [5, 2, 1][k % 3] for k, s in enumerate(order)}
    target, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        share = {s: (budget - sum(target.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 2 * sizes[s]]
        if not above:
            break
        target |= {s: Fraction(2 * sizes[s]) for s in above}
    assert target  # some source is capped
    target |= share
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, repeating_weights(docs), word_count(F.col("text"))).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(900))
    taken = defaultdict(int)
    for r in mixed:
        assert (r.size, r.source_size) == (len(rows[r.doc_id][1].split()), sizes[r.source])
        assert r.target == pytest.approx(float(target[r.source])) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
