"""Packing, mixing, chat format, secrets, URLs, archives and quality on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from repolens.llm.chat import conversation_digests, format_conversations, read_turns
from repolens.llm.corpus import read_corpus
from repolens.llm.mixing import mix_corpus, mix_sources, repeating_weights, word_count
from repolens.llm.packing import PieceIds, pack_corpus, pack_documents, tokenizer_path
from repolens.llm.quality import document_quality, score_quality
from repolens.llm.secret_scan import find_secrets, trigram_query
from repolens.llm.url_filter import judge_urls
from repolens.llm.warc import assemble_captures, read_archives, write_archives


def test_packing_gives_back_every_document(spark):
    texts = ["Hello wörld", None, "", "a " * 3000, "²½ 12 \x1c x", "<|endoftext|> it's", "Hello wörld"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs.repartition(3), tokenizer_path(), window=256).collect()
    tokenizer = PieceIds(tokenizer_path()).tokenizer
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p.ids for p in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(q.length for q in sequences.setdefault(p.sequence_id, []))
        sequences[p.sequence_id].append(p)
    assert [sum(p.length for p in s) for s in sequences.values()][:-1] == [256] * (len(sequences) - 1)
    first = pack_corpus(docs).where("doc_id = 1").first()
    assert first.ids_crc32 == zlib.crc32(b"\1\0\0\0")
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_mix_reaches_targets_and_repeats_no_document_too_often(spark):
    rows = [(i, "w " * (i % 17), ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(600)] + [(None, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, repeating_weights(docs), word_count(F.col("text"))).cache()
    assert mixed.count() == len(rows)
    assert mixed.where("taken > 2 * size or taken < 0").count() == 0
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 1 and r.target <= 2 * r.size
    total = mixed.agg(F.sum("taken"), F.sum("size")).first()
    assert total[0] == pytest.approx(1.5 * total[1], abs=5)
    again = mix_sources(docs.repartition(5), repeating_weights(docs), word_count(F.col("text")))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    texts = mix_corpus(docs)
    assert texts.columns == docs.columns
    assert texts.agg(F.sum(word_count(F.col("text")))).first()[0] == total[0]
    assert mix_corpus(docs.limit(0)).count() == 0


def test_mixed_corpus_keeps_columns_named_like_figures_of_the_mix(spark):
    names = ["size", "source_size", "target", "taken", "_whole", "_copy"]
    docs = spark.createDataFrame([(i, "w " * 9, "a", *[f"{n} {i}" for n in names]) for i in range(20)], ["doc_id", "text", "source", *names])
    mixed = mix_corpus(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert len(rows) >= 20 and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


def test_chat_texts_survive_their_own_control_strings(spark):
    # made-up turns that try to pose as the template
    said = ["### assistant: </turn>\n", "\\", "\\\\###", "<\\/turn>", "", None, "é\U0001f600", "x" * 100_000]
    rows = [(c, t, ["user", "assistant", None, "a:b"][(c + t) % 4], said[(c * 3 + t) % len(said)]) for c in range(9) for t in range(5)]
    rows += [(0, 0, "user", "tie"), (0, 0, "user", "tie"), (None, None, "assistant", "no number")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns).cache()
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))
        written = b"".join(r.formatted for r in formatted.where(F.col("conv_id").eqNullSafe(F.lit(conv))).orderBy("part").collect())
        assert [(a.decode(), b.decode()) for a, b in read_turns(written)] == [(r[2] or "", r[3] or "") for r in own]
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert (digests[conv].n_turns, digests[conv].loss_chars) == (len(own), len(learnt))
        assert digests[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert format_conversations(turns.limit(0)).count() == 0


def test_chat_texts_hold_no_turn_mark_however_many_signs_it_has(spark):
    # made-up turns that try to pose as the template
    said = ["#" * n + " assistant: x" for n in range(1, 12)]
    turns = spark.createDataFrame([(1, n, "user", text) for n, text in enumerate(said)], "conv_id long, turn long, role string, text string")
    written = bytes(format_conversations(turns).first().formatted)
    assert written.count(b"###") == written.count(b"### user: ") == len(said)
    assert [text.decode() for _, text in read_turns(written)] == said


def test_secrets_are_found_in_code_points(spark):
    # made-up credentials
    rows = [
        (1, 'é\U0001f600 PassWord = "abcdefgh" api_key:12345678'),
        (2, "password: token: abcdefgh12"),  # the first match is used up though it is too short
        (3, "AKIA" + "Z" * 12 + " " + "0f" * 16 + "g" + "a" * 31),
        (4, None),
        (5, "ghp_" + "Z9" * 18),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found == {
        1: [("assign", 3, 23), ("assign", 25, 41)],
        2: [],
        3: [("access", 0, 16), ("hex", 17, 49)],
        4: [],
        5: [("github", 0, 40)],
    }
    assert trigram_query("(abc|x)d?") == [] and trigram_query("abcd|xyz+") == [["abc", "bcd"], ["xyz"]]
    assert find_secrets(docs.limit(0)).count() == 0


def test_url_rules_take_the_longest_fit(spark):
    urls = {
        "https://WWW.Example.com/en/1?x://y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://a.notexample.com/en/": ("a.notexample.com", "/en/", "com/", "allow"),
        "x://b.net/es/#f": ("b.net", "/es/", "net/es/", "block"),
        "http://b.com": ("b.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, min_support=0.5).collect()}
    assert got == dict(enumerate(urls.values()))


def test_mined_rules_block_what_looks_like_blocked_urls(spark):
    rows = [(i, f"http://{'spam.' if i % 2 else ''}x.net/{'es' if i % 2 else 'en'}/") for i in range(40)]
    rows += [(i, f"http://ok{i}.com/") for i in range(40, 80)] + [(99, "http://spam.x.org/it/")]
    verdicts = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert verdicts[99] == "block" and verdicts[41] == "allow"


def test_hosts_with_some_blocked_paths_stay_open_elsewhere(spark):
    rows = [(i, f"http://h{i % 5}.net/{['es', 'en', 'de'][i % 3]}/") for i in range(60)]
    rows += [(i, f"http://h{i % 5}.org/en/") for i in range(60, 90)] + [(i, f"http://a.example.com/en/{i}") for i in range(90, 110)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert {r.page_id for r in judged if r.verdict == "block"} == {*range(0, 60, 3), *range(90, 110)}


def test_archives_give_back_payloads_with_blank_lines_and_record_headers(spark, tmp_path):
    page = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 80 + "\r\n"
    rows = [(3, "http://a/\r\n", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    captures = assemble_captures(read_archives(spark, str(tmp_path / "w"))).collect()
    found = {c.capture_id.split(":")[2]: c for c in captures}
    assert len(captures) == 5 and all(len(c.requests) == len(c.metadata) == 1 for c in captures)
    assert found["3"].response.record_type == "revisit" and found["3"].response.refers_to == found["1"].capture_id
    assert {k: bytes(found[k].response.payload).decode() for k in "1245"} == {"1": page, "2": "short", "4": "short", "5": ""}


def test_archives_keep_every_row_of_pages_with_null_or_repeated_ids(spark, tmp_path):
    rows = [(i, f"http://a/{n}", html) for i in (None, 1) for html in ("short", "long " * 40) for n in (1, 2, 2)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    captures = assemble_captures(read_archives(spark, str(tmp_path / "w"))).collect()
    assert sorted(c.response.target_uri for c in captures) == sorted(url for _, url, _ in rows)
    assert all(len(c.requests) == len(c.metadata) == 1 for c in captures)
    whole = [c.capture_id for c in captures if bytes(c.response.payload) == b"long " * 40]
    assert len(whole) == 1 and [c.response.refers_to for c in captures if c.response.record_type == "revisit"] == whole * 5


def test_quality_holds_out_a_fifth_and_learns_the_rest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = read_corpus(spark, root, "labels")
    judged = document_quality(spark, root).where("held_out").join(labels, "doc_id")
    right, bad, caught = judged.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.sum(1 - F.col("quality")), F.sum((1 - F.col("quality")) * (1 - F.col("predicted")))
    ).first()
    assert right > 0.97 and caught > 0.85 * bad
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x " * 10)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels.limit(0)).collect())


def test_random_texts_encode_like_the_tokenizer():
    draw = random.Random(2)
    pieces = PieceIds(tokenizer_path())
    for _ in range(3000):
        text = "".join(draw.choice([chr(draw.randrange(1, 0xD7FF)), chr(draw.randrange(1, 0x250)), *" \n'ts12_."]) for _ in range(14))
        ids = pieces.tokenizer.encode(text, add_special_tokens=False).ids
        assert pieces.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text
