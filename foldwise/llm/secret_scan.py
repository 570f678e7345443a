"""Find secrets in texts: credential patterns and strings that look random.

Patterns give the base findings: assigned passwords and keys, access key ids and long
hexadecimal strings. Strings that no pattern names are judged by the Shannon entropy of a
sliding window, with a threshold for the character class that the string is written in. An
allow-list drops strings that look random but are no secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrays import let

# kind -> (pattern, group whose length counts, least length of that group). A run of letters or
# digits is matched whole or not at all, so its least length can stand in the pattern. A short
# assigned value still uses up its text, so its length is judged afterwards.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Strings that may hold a random secret: one run of base64 or URL-safe characters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Characters in a window, and the entropy in bits a window needs: a random string of 20
# hexadecimal digits has about 3.4 bits, one of 20 base64 characters about 4.1.
WINDOW = 20
LEAST_BITS = {"hex": 3.0, "base64": 3.8}
# Whole strings that are no secrets: words joined by hyphens or underscores, paths, numbers with
# separators, UUIDs and runs without a digit or without a letter. Groups repeat possessively, as
# Java's other loops over groups take stack space for every round.
ALLOWED = [r"[A-Za-z]++(?:[-_/=+][A-Za-z]++)*+[-_/=+]*+", r"[0-9+/_=-]++", r"(?:/?[a-z0-9_-]{1,15}+/)++[a-z0-9_=-]{0,15}",
           r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"]
SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"


def _matches(text: Column, pattern: str) -> Column:
    """start, end (code points, end exclusive) and text of a pattern's non-overlapping matches.

    The text between matches and the matches take turns, so their lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    begin = F.array().cast("array<struct<start: bigint, end: bigint, match: string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        item = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(item)).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), begin.alias("spans"))
    spans = F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), start, add, lambda s: s["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(begin)


def _pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    counted = lambda m: F.char_length(F.regexp_extract(m["match"], pattern, group)) >= least
    return F.transform(F.filter(_matches(text, pattern), counted),
                       lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` ASCII characters in a row.

    While the window slides, only the terms of the character that goes and of the one that comes
    change, by how often the others in the window have it. A shorter string is one window; an empty
    one has 0.
    """
    size = F.least(F.char_length(value), F.lit(window))
    term = lambda n: n * math.log2(n) if n else 0.0
    # What one more occurrence of a character adds, by the number of the others.
    steps = F.array(*[F.lit(term(n + 1) - term(n)) for n in range(window)])
    # The first window slides in over as many characters that stand for nothing and occur once.
    empty = "".join(chr(0x100 + i) for i in range(window))

    def slide(state: Column, char: Column) -> Column:
        others = F.substring(state["window"], 2, window)
        added = lambda rest, c: F.element_at(steps, F.char_length(rest) - F.char_length(F.replace(rest, c, F.lit(""))) + 1)
        total = lambda rest: state["sum"] - added(rest, F.left(state["window"], F.lit(1))) + added(rest, char)
        moved = let(others, lambda rest: F.struct(F.concat(rest, char).alias("window"), total(rest).alias("sum")))
        full = lambda s: ~F.contains(s["window"], F.lit(empty[-1]))
        return let(moved, lambda s: F.struct(s["window"].alias("window"), s["sum"].alias("sum"), F.when(
            full(s), F.least(state["least"], s["sum"])).otherwise(state["least"]).alias("least")))

    start = F.struct(F.right(F.lit(empty), size).alias("window"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
    bits = F.aggregate(F.split(value, ""), start, slide, lambda s: F.log2(size) - s["least"] / size)
    return F.when(size > 0, bits).otherwise(F.lit(0.0))


def _random_spans(text: Column) -> Column:
    allowed = "^(?:" + "|".join(ALLOWED) + ")$"
    bits = lambda m: window_entropy(m["match"])
    least = lambda m: F.when(m["match"].rlike("^[0-9A-Fa-f]+$"), LEAST_BITS["hex"]).otherwise(LEAST_BITS["base64"])
    random = F.filter(F.filter(_matches(text, CANDIDATE), lambda m: ~m["match"].rlike(allowed)),
                      lambda m: bits(m) >= least(m))
    return F.transform(random, lambda m: F.struct(F.lit("random").alias("kind"), m["start"], m["end"]))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``secrets``, an array of (kind, start, end) by start.

    Positions count code points; the end is exclusive. ``random`` findings that overlap a
    pattern's finding are left out. A null or empty text has an empty array, repeated rows are
    scanned alike, and other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    spans = texts.select("_key", F.concat(*[_pattern_spans(F.col("_text"), k) for k in PATTERNS]).cast(SPAN).alias("_base"),
                         _random_spans(F.col("_text")).cast(SPAN).alias("_random"))
    new = F.filter("_random", lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*PATTERNS, "random"])), s["kind"])
    ordered = F.array_sort(F.transform(F.concat("_base", new), lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return spans.select(F.col("_key").alias(key), F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, spans and a digest of the pattern findings of every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(named(base), 256).alias("base_sha256"),
                        named(F.col("secrets")).alias("spans"))
