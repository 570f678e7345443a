"""Shared passages against a look-up of all word windows."""

import hashlib
import re
import string

from foldwise.llm.decontaminate import decontaminate

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def check(docs, items, span=10):
    words = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = {}
    for item in items.collect():
        found = words(item.text)
        size = min(span, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(str(item.item_id))
    texts, n_hits = {r.doc_id: words(r.text) for r in docs.collect()}, 0
    for row in decontaminate(docs, items, span=span).collect():
        found, hit, names = texts[row.doc_id], set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if known := windows.get(tuple(found[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= known
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(found), len(hit), len(names), digest, bool(hit))
        n_hits += bool(hit)
    return n_hits


def test_documents(spark, sf001):
    assert check(spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet")) > 0


def test_short_items_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "A b c d"), (2, None), (3, "x y"), (4, "One two three four five six seven eight nine ten eleven"),
                                  (5, ""), (6, "zz É é x Y. q ΑΣ two"), (7, "αΣ")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b C"), (2, "two three four five six seven eight nine ten eleven twelve"), (3, ""), (4, None),
                                   (5, "x"), (6, "É é x"), (7, "ΑΣ"), (8, "y")], "item_id long, text string")
    assert check(docs, items) == 4
    assert check(docs, items.limit(0)) == 0
    assert check(docs.limit(0), items) == 0
