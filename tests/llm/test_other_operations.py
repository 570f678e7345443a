"""Toxicity scores, archives, URL rules, license notices and the pipeline.

Pages, URLs and notices here are made up for the tests.
"""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from foldwise.llm import licenses, toxicity, url_rules, warc
from foldwise.session import work_dir


def test_toxicity_on_held_out_labels(spark, sf001):
    sf01 = sf001.replace("sf0.01", "sf0.1")
    scores = toxicity.toxicity_scores(spark, sf01)
    assert scores.count() == scores.filter("score BETWEEN 0 AND 1").count() == 10_000
    told = scores.filter("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in told.collect()}
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0] and n[1, 1] >= 0.7 * (n[1, 1] + n.get((1, 0), 0))


def test_clauses_count_not_words():
    grammar = toxicity.Grammar({})
    weight = lambda clause: grammar.clause_weight(clause.split())
    assert weight("you idiot") > weight("an idiot") > weight("he never was an idiot") > weight("a day") == 0
    assert weight("she said you idiot") < weight("you idiot")


def test_pages_with_one_header_are_no_copies(spark):
    """The insult and the pages are made up for the test."""
    header = "welcome to the forum " * 12
    pages = [(i, header + " ".join(f"w{i}x{j}" for j in range(60)) + " zorbling", 1) for i in range(8)]
    copies = [(i, "quaxing " + " ".join(f"v{j}" for j in range(60)), 1) for i in range(8, 16)]
    stems = toxicity.learn_stems(spark.createDataFrame(pages + copies, "doc long, text string, toxic int"))
    assert "zorblin" in stems and "quaxing" not in stems


def test_every_telling_stem_is_learned(spark):
    """Sixty insults, made up for the test, have five stems each."""
    insults = [a + b + c + "zzzz" for a in "bdfg" for b in "aeiou" for c in "klm"]
    texts = [(i, " ".join(insults[i * k % 61 - 1] for k in range(1, 61)), 1) for i in range(1, 9)]
    assert len(toxicity.learn_stems(spark.createDataFrame(texts, "doc long, text string, toxic int"))) == 300


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "idiot")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


@pytest.mark.parametrize("least", [0, 10])
def test_archives_round_trip(spark, least):
    pages = {1: "é" * 10, 5: None, 2: "", 7: "é" * 10, 3: "z" * 3_000_000, 4: "a\r\n\r\nb", 9: "a\r\n\r\nb"}
    df = spark.createDataFrame([(i, "http://x/\n y", h) for i, h in pages.items()], "page_id long, url string, html string")
    written = warc.write_archives(df, work_dir(spark, "archive-test"), least).checkpoint()
    found, first = warc.read_archives(written).collect(), {}
    assert sorted(r.page_id for r in found) == sorted(pages)
    for i in sorted(pages):
        first.setdefault((pages[i] or "").encode(), i)
    for r in found:
        payload = (pages[r.page_id] or "").encode()
        original = first[payload] if len(payload) >= least else r.page_id
        revisit = original != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", original) if revisit else ("response", None))
        assert r.payload is None if revisit else (bytes(r.payload) == payload and r.digest_ok)


def test_cut_archive_is_an_error():
    import io
    record = warc._record(1, "u", b"x" * 100, None)
    assert len(list(warc.read_records(io.BytesIO(record * 2)))) == 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_url_rules(spark):
    cases = {"HTTP://Sub.Example.ORG/es/x": ("sub.example.org", "/es/x", "example.org/es/", "block"),
             "x://borg/": ("borg", "/", None, "allow"), "http://a.com/fr/1?x#y": ("a.com", "/fr/1", "com/fr/", "allow"),
             "http://example.org/en/1x": ("example.org", "/en/1x", "example.org/en/1", "block"),
             "http://é.COM/de/#a": ("é.com", "/de/", "com/de/", "block"), "no url": ("", "", None, "allow"),
             "http://a.net?q": ("a.net", "", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    found = url_rules.judge_urls(df).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(cases.values())
    assert url_rules.judge_urls(df.limit(0)).count() == 0


def test_mined_combinations(spark):
    rows = [(["a", "b"], "block")] * 20 + [(["a"], "allow")] * 20 + [(["b"], "allow")] * 20
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "parts array<string>, verdict string"))
    assert [(r.combination, r.confidence) for r in mined.collect()] == [(["a", "b"], 1.0)]


def test_license_notices(spark):
    mit, apache = "Released under the MIT License.", "licensed, under the Apache License Version 2.0"
    texts = [f"Foo. {apache}! {mit} {mit}", None, "", "the public version of a license", "É " * 5000 + mit]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[n.license for n in r.notices] for r in found] == [["Apache-2.0", "MIT", "MIT"], [], [], [], ["MIT"]]
    notice = found[0].notices[0]
    assert texts[0][notice.start:notice.end] == apache


def test_reworded_license_notice():
    """Any one of five words may differ at a coverage of 0.8."""
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    assert [n[:2] for n in scanner.notices("Licensed under the MIT License")] == [("MIT", 0.8)]


@pytest.mark.parametrize("name, text", [
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (None, "Released under the Foo License."),
])
def test_common_licenses(name, text):
    found = licenses.Scanner(licenses.TEMPLATES, 0.8).notices(f"Foo.\n{text}\nBar.")
    assert [n[0] for n in found] == [name] * (name is not None)


def test_alignment_recurses_into_gaps():
    pairs = licenses.align("a x b x c".split(), "a y x b x z c".split())
    assert pairs == [(0, 0), (1, 2), (2, 3), (3, 4), (4, 6)]


def test_pipeline_stages_keep_clean_documents(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        before, after = docs.count(), kept.count()
        assert 0.85 * before < after < before
        docs = kept.checkpoint()
    assert docs.filter(F.col("n_chars") != F.char_length("text")).count() == 0
