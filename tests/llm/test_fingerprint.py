"""Estimated likeness against the exact share of common shingles."""

import hashlib

import numpy as np

from foldwise.llm.fingerprint import fingerprint_report, with_next


def shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def alike(one, other):
    a, b = shingles(one), shingles(other)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_is_unbiased(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    rows, errors = fingerprint_report(spark, sf001).collect(), []
    assert len(rows) == len(texts)
    for row in rows:
        text, third = texts[row.doc_id], len(texts[row.doc_id]) // 3
        edited = text[:len(text) - third] + texts[after[row.doc_id]][:third]
        assert hashlib.sha256(edited.encode()).hexdigest() == row.edited_sha256
        errors.append(row.near_edited - alike(text, edited))
        assert abs(row.near_next - alike(text, texts[after[row.doc_id]])) < 0.2
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06


def test_next_rows_across_ranges(spark):
    rows = spark.range(0, 15000, 3).selectExpr("id", "id AS value")
    found = {r.id: r.next_value for r in with_next(rows, "id", ["value"]).collect()}
    assert found == {i: i - 3 if i else 14997 for i in range(0, 15000, 3)}


def test_odd_texts(spark, scratch):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "a"), (5, " \n")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/t/documents.parquet")
    rows = {r.doc_id: r for r in fingerprint_report(spark, f"{scratch}/t").collect()}
    assert rows[1].fingerprint == rows[2].fingerprint == "" and rows[3].fingerprint == rows[4].fingerprint
    assert rows[4].near_next == 1.0 and rows[3].near_next == 0.0 and rows[2].near_next == 1.0
