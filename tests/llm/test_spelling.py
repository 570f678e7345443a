"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import string
from collections import Counter

import pytest

from foldwise.llm.spelling import spelling_variants

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts: list, letters: int, count: int, times: int) -> set:
    runs = Counter(r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    words = {w: n for w, n in runs.items() if len(w) >= letters and n >= count}
    # Words one edit apart are equal, or equal but for one letter each, without some letter.
    shorter = lambda w: {w} | {w[:i] + w[i + 1:] for i in range(len(w) if len(w) < 1000 else 1)}
    alike = {}
    for w in words:
        for s in shorter(w):
            alike.setdefault(s, set()).add(w)
    near = {w: [v for v in set().union(*(alike[s] for s in shorter(w))) if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= times * words[w] else None for w, f in form.items()}
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("task_words", [20_000, 30])
def test_random_words(spark, task_words):
    rng = random.Random(7)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(12)) for _ in range(rng.choice([1, 1, 9]))) for _ in range(500)]
    texts += [None, "", "×÷aa-ab", "漢aab漢", "b" * 50_000 + " " + "b" * 50_001]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    found = spelling_variants(docs, least_letters=3, least_count=1, times=2, task_words=task_words)
    assert {tuple(r) for r in found.collect()} == variants(texts, 3, 1, 2)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in spelling_variants(docs).collect()]
    texts = [r.text for r in docs.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == variants(texts, 6, 5, 5)


def test_forms_lead_to_the_root(spark):
    """The words and their numbers are made up for the test."""
    counts = {"abcdefgh": 1, "abcdefg": 5, "abcdef": 25, "xbcdef": 125, "zzzzzz": 1}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    found = {r.word: (r.form, r.root) for r in spelling_variants(docs, least_count=1).collect()}
    assert found == {"abcdefgh": ("abcdefg", "xbcdef"), "abcdefg": ("abcdef", "xbcdef"), "abcdef": ("xbcdef", "xbcdef"),
                     "xbcdef": (None, "xbcdef"), "zzzzzz": (None, "zzzzzz")}
    assert spelling_variants(docs.limit(0)).count() == 0
