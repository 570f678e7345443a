"""Secret patterns against Python's regular expressions, and window entropy against its formula.

All credentials here are made up for the tests.
"""

import math
import random
import re
import time

from pyspark.sql import functions as F

from foldwise.llm.secret_scan import find_secrets, window_entropy

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
KINDS = [("assign", ASSIGN, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]


def test_patterns(spark):
    rng = random.Random(2)
    parts = ["token=", "Secret : ", "api_key='", "abc", "0123456789abcdef" * 2, "AKIA", "ABCDEFGH12345", " é🙂 ", "\n", "pass", "word=", "x" * 9, '"', "secret"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_secrets(df).collect():
        want = sorted((m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(KINDS)
                      for m in p.finditer(texts[row.doc_id] or "") if len(m[g]) >= n)
        found = [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "random"]
        assert found == [(s, KINDS[k][0], e) for s, k, e in want]


def test_random_strings_and_allowed_ones(spark):
    rng = random.Random(4)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = [f"see {key}.", "a-long-name-of-several-words", "123e4567-e89b-12d3-a456-426614174000", "q1" * 20]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows] == [[("random", 4, 44)], [], [], []]


def test_very_long_strings(spark):
    """One random string, one of hyphenated words and one path, each longer than any page."""
    rng = random.Random(9)
    long = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(100_000))
    texts = [long, "ab-" * 30_000, "a1/" * 30_000, "x " + long[:20], "x " + long[:19]]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id")
    rows.collect()
    start = time.monotonic()
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows.collect()] == [[("random", 0, 100_000)], [], [], [("random", 2, 22)], []]
    assert time.monotonic() - start < 10


def test_window_entropy(spark):
    def highest(value, size=20):
        size = min(size, len(value))
        windows = [value[i:i + size] for i in range(len(value) - size + 1)] if value else []
        return max((-sum(w.count(c) / size * math.log2(w.count(c) / size) for c in set(w)) for w in windows), default=0.0)
    rng = random.Random(6)
    values = ["", "a", "abab"] + ["".join(rng.choice("abcdef01") for _ in range(50)) for _ in range(20)]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", window_entropy(F.col("v")).alias("bits"))
    assert all(abs(r.bits - highest(r.v)) < 1e-9 for r in df.collect())
