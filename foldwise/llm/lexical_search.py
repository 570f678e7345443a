"""Rank documents for queries by the words they share, longest vectors first.

A document is a vector of integer impacts over the query words, a query one of word weights, and
the score is their product. Vectors are searched in buckets from the longest to the shortest, as
LEMP does: by the Cauchy-Schwarz inequality, no vector of a bucket scores more than the longest one's
length times the query's. Inside a bucket, the impacts of a query's heaviest words and the length that
they leave over bound each score. What passes both is scored exactly.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.batches import slices
from foldwise.session import materialize

# Best documents of each query.
TOP = 50
# Characters of query texts that are searched together, about; more queries take more passes.
QUERY_CHARS = 1_000_000
# Longest vectors, about, that set a first limit for all others, and vectors in a bucket.
FIRST_VECTORS, BUCKET = 20_000, 2_048
# Share of a query's length that its lighter words may have; the others are looked at first.
LIGHT = 0.3
# Bounds are computed in floating point and may be too low by less than this share.
ROUNDING = 1 + 1e-9

# ASCII letters and digits and all bytes of other characters make terms; A-Z are lower-cased.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_WORD_BYTES).split()


def _counted(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """Per row of docs (doc, text): ``doc``, number ``n`` of terms, and ``words`` it has with their ``times``."""
    known = docs.sparkSession.sparkContext.broadcast(words)  # at most QUERY_CHARS and one more query's

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look_up, size = known.value.get, len(known.value) + 1
        for batch in batches:
            texts = [t or b"" for t in batch.text]
            for a, b in slices(texts):
                found = [terms(t) for t in texts[a:b]]
                n = np.array([len(f) for f in found])
                ids = np.fromiter((look_up(t, size - 1) for f in found for t in f), np.int64, n.sum())
                places, times = np.unique(np.repeat(np.arange(b - a), n) * size + ids, return_counts=True)
                of, ids = np.divmod(places, size)
                of, ids, times = of[ids < size - 1], ids[ids < size - 1], times[ids < size - 1]
                cuts = np.searchsorted(of, np.arange(1, b - a))
                yield pd.DataFrame({"doc": batch.doc.iloc[a:b].array, "n": n, "words": np.split(ids, cuts), "times": np.split(times, cuts)})

    return docs.mapInPandas(count, "doc long, n long, words array<int>, times array<long>")


@dataclass
class Query:
    """A query's words from the heaviest to the lightest; its best documents so far; the score to reach."""

    words: np.ndarray
    weights: np.ndarray
    least: int
    scores: np.ndarray
    docs: np.ndarray

    def __post_init__(self):
        squares = self.weights.astype(float) ** 2
        self.length = math.sqrt(squares.sum())
        left = np.sqrt(np.maximum(squares.sum() - np.cumsum(squares), 0))  # of the words after each one
        self.heavy = int((left > LIGHT * self.length).sum()) + 1
        self.rest = float(np.sqrt(squares[self.heavy:].sum()))

    def add(self, scores: np.ndarray, docs: np.ndarray, top: int) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[:top]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == top:
            self.least = max(self.least, int(self.scores[-1]))


def _search_bucket(query: Query, postings: dict, lengths: np.ndarray, docs: np.ndarray, top: int) -> None:
    """Add the documents of a bucket that reach the query's least score. ``lengths`` fall."""
    if query.length * lengths[0] * ROUNDING < query.least:
        return
    scores, squares = np.zeros(len(docs), np.int64), np.zeros(len(docs))
    for place, (word, weight) in enumerate(zip(query.words, query.weights)):
        if place == query.heavy:
            left = np.sqrt(np.maximum(lengths ** 2 * ROUNDING - squares, 0))
            if ((scores + query.rest * left) * ROUNDING < query.least).all():
                return
        if word in postings:
            rows, impacts = postings[word]
            scores[rows] += weight * impacts
            squares[rows] += impacts.astype(float) ** 2
    found = np.flatnonzero(scores >= max(query.least, 1))
    if len(found):
        query.add(scores[found], docs[found], top)


def _best(vectors: DataFrame, queries: dict, top: int, least: dict) -> DataFrame:
    """The best documents of every task for each query: ``query``, ``doc``, ``score``.

    ``queries`` holds words and weights by number, ``least`` the scores that are worth a row.
    """
    sent = vectors.sparkSession.sparkContext.broadcast((queries, least))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        asked = {i: Query(*q, sent.value[1].get(i, 0), none, none) for i, q in sent.value[0].items()}
        for batch in batches:
            batch = batch.sort_values("length", ascending=False)
            for start in range(0, len(batch), BUCKET):
                part = batch.iloc[start:start + BUCKET]
                rows = np.repeat(np.arange(len(part)), part.words.str.len())
                words, impacts = np.concatenate(part.words.array), np.concatenate(part.impacts.array)
                order = np.argsort(words, kind="stable")
                held, cuts = np.unique(words[order], return_index=True)
                postings = dict(zip(held.tolist(), zip(np.split(rows[order], cuts[1:]), np.split(impacts[order], cuts[1:]))))
                for query in asked.values():
                    _search_bucket(query, postings, part.length.to_numpy(), part.doc.to_numpy(), top)
        for i, query in asked.items():
            yield pd.DataFrame({"query": i, "doc": query.docs, "score": query.scores})

    return vectors.mapInPandas(search, "query int, doc long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: dict, top: int, first_vectors: int) -> DataFrame:
    """``query`` (place in ``texts``), ``rank``, ``doc`` and ``score`` for a block of queries' terms."""
    numbers = {w: i for i, w in enumerate(sorted(set().union(*texts.values())))}
    counted = materialize(_counted(docs, numbers))
    total = counted.filter("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = {r.word: r["count"] for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weight = {i: math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for i, n in held.items()}
    queries = {}
    for place, words in enumerate(texts.values()):
        ids = sorted((i for i in map(numbers.get, words) if i in weight), key=lambda i: (-weight[i], i))
        queries[place] = np.array(ids, np.int64), np.array([weight[i] for i in ids], np.int64)
    sized = counted.filter(F.size("words") > 0).withColumn("m", F.expr(f"50 + (50 * n * {total.docs}L) div {max(total.terms, 1)}L"))
    impacts = F.expr("transform(times, t -> (1000000000L * t) div (1000L * t + 20L * m))")
    squares = F.aggregate("impacts", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    vectors = sized.withColumn("impacts", impacts).select("doc", "words", "impacts", F.sqrt(squares).alias("length"))
    share = min(1.0, first_vectors / max(total.docs, 1))
    cut = (vectors.approxQuantile("length", [1 - share], share / 4) or [0.0])[0]
    first = materialize(_ranked(_best(vectors.filter(F.col("length") >= cut), queries, top, {}), top))
    least = {r["query"]: r.score for r in first.filter(F.col("rank") == top).collect()}
    others = _best(vectors.filter(F.col("length") < cut), queries, top, least)
    return _ranked(first.drop("rank").unionByName(others), top)


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP, key: str = "doc_id", query_key: str = "item_id",
                  text: str = "text", query_chars: int = QUERY_CHARS, first_vectors: int = FIRST_VECTORS) -> DataFrame:
    """The ``top`` documents for each query: ``query_key``, ``rank`` (from 1), ``key``, ``score``.

    Scores are whole numbers above 0; equal ones are ranked by ascending key. A document counts for
    a word by how often it has it, against its number of terms; rare words weigh more. Null texts have no
    terms. Rows without a key are left out, rows of one query are one query, and documents that
    repeat a key are ranked each. Document keys are whole numbers.
    """
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    asked = queries.filter(F.col(query_key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(query_key).alias("query"), F.col(text).cast("binary").alias("text"), F.char_length(text).alias("size"))
    blocks = math.ceil((asked.agg(F.sum("size")).first()[0] or 0) / query_chars)
    spark, kind = docs.sparkSession, queries.schema[query_key].dataType.simpleString()
    result = spark.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` long, score long")
    for block in range(blocks):
        texts: dict = {}
        for row in asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["query"], set()).update(terms(row.text))
        if texts:
            names = spark.createDataFrame(list(enumerate(texts)), f"query int, `{query_key}` {kind}")
            found = _search_block(docs, texts, top, first_vectors).join(names, "query")
            result = result.unionByName(found.select(query_key, "rank", F.col("doc").alias(key), "score"))
    return result


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, items)
