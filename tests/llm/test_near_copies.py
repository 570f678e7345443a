"""Near-copy groups against a comparison of all pairs."""

import random
import re
import string

import pytest

from foldwise.llm.near_copies import _neighbours, near_copies
from foldwise.operators.graph import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups(docs: dict, size: int) -> dict:
    def shingles(text):
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    sets = {d: shingles(t) for d, t in sorted(docs.items())}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def check(spark, docs: dict, size: int = 2, **options):
    df = spark.createDataFrame([(d, t, "x") for d, t in docs.items()], "doc_id long, text string, component string")
    found = {r.doc_id: tuple(r)[1:] for r in near_copies(df, size, **options).collect()}
    assert found == groups(docs, size)


def test_odd_texts(spark):
    check(spark, {1: "a", 2: "A", 3: "a a", 4: None, 5: "", 6: "\t \n", 7: "x y z", 8: "x y  z", 9: "é É", 10: "é é", 11: "b a"})
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block_chars", [4_000_000, 60_000])
def test_edited_copies(spark, block_chars):
    """Similarities lie around the limit, so groups hang together by some links only."""
    rng = random.Random(1)
    base = [str(rng.randrange(9999)) for _ in range(300)]
    def edited():
        words = list(base)
        for _ in range(rng.randrange(32)):
            words[rng.randrange(300)] = str(rng.randrange(9999))
        return " ".join(words)
    check(spark, {i: edited() for i in range(200)}, block_chars=block_chars)


@pytest.mark.parametrize("block_docs", [4_000, 3])
def test_all_members_of_a_bucket_meet(spark, block_docs):
    """Near copies find each other though neither the first nor the last document is like them."""
    kinds = [0, 1, 2, 3, 1, 4, 2, 5, 1, 6, 7, 2, 8]
    rows = [(doc, [7], bytearray([kind] * 128)) for doc, kind in enumerate(kinds)]
    signed = spark.createDataFrame(rows, "doc long, bands array<long>, signature binary")
    found = {(r.node, r.component) for r in connected_components(_neighbours(signed, block_docs)).collect()}
    assert found == {(1, 1), (4, 1), (8, 1), (2, 2), (6, 2), (11, 2)}
