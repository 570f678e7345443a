"""Ranked search against the scores of all documents."""

import math
import random
import re
import string
from collections import Counter

import pytest

from foldwise.llm.lexical_search import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def best(docs: list, items: dict, top: int) -> set:
    counts = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    total, terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held, out = Counter(w for _, c in counts for w in c), set()
    for item, text in items.items():
        words, scored = set(TERM.findall((text or "").translate(LOWER))), []
        for doc, c in counts:
            m = 50 + 50 * c.total() * total // terms
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("options", [{}, {"query_chars": 2_000, "first_vectors": 60}])
def test_documents(spark, sf001, options):
    docs, items = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "benchmark"))
    found = [tuple(r) for r in ranked_search(docs, items, **options).collect()]
    want = best([(r.doc_id, r.text) for r in docs.collect()], {r.item_id: r.text for r in items.collect()}, 50)
    assert len(found) == len(want) and set(found) == want


def test_odd_rows(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("a B c é É x1 ΑΣ 漢".split()) for _ in range(rng.randrange(9))) for _ in range(300)]
    texts += [None, "", "...", "a_a-a", "c " * 100_000] + ["a b"] * 40
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(t, d, 1, 2) for d, t in rows], "text string, doc_id int, rank int, query int")
    items = {"p": "A b", "q": None, "r": "", "s": "É é", "t": "nowhere", "u": "x1, ασ; c 漢"}
    queries = spark.createDataFrame([(i, t) for i, t in items.items()] + [(None, "a")], "item_id string, text string")
    for first_vectors in (20_000, 30):
        assert {tuple(r) for r in ranked_search(docs, queries, 20, first_vectors=first_vectors).collect()} == best(rows, items, 20)
    assert ranked_search(docs.limit(0), queries).count() == ranked_search(docs, queries.limit(0)).count() == 0
