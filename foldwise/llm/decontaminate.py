"""Find benchmark passages in documents by winnowed word fingerprints.

Both sides keep the smallest hash of ``GRAM``-word shingles in every sliding window, so a shared
passage of ``span`` words always leaves a common fingerprint. Documents and items that share one
are joined, and each hit is extended word by word: the exact windows around it are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.arrays import shingle_hashes, sliding_min
from foldwise.session import materialize

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Consecutive words that count as a copied passage, and words in a fingerprinted shingle.
SPAN = 10
GRAM = 3
# Benchmark fingerprints up to this many rows (16 bytes each) are broadcast; more are shuffled.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprints(folded: Column, span: int = SPAN, gram: int = GRAM) -> Column:
    """Distinct smallest ``gram``-word hashes of all windows of ``span`` words.

    Texts of fewer than ``span`` words have none.
    """
    return F.array_distinct(sliding_min(shingle_hashes(folded, gram), span - gram + 1))


def _folded(text: Column) -> Column:
    """Words for the search alone: all case is folded, which can only add candidates."""
    return words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def shared_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                    text: str = "text", span: int = SPAN) -> DataFrame:
    """Per document and benchmark item with a common passage: ``key``, ``item_key``, ``span``, ``starts``.

    ``starts`` lists where in the document's words (from 1) a window of ``span`` consecutive item
    words occurs. An item of fewer words is one window; one without words never occurs. Words are
    compared with A-Z lower-cased. Repeated rows of a key are one document; rows without a key
    and null texts have no passages.
    """
    items = items.select(F.col(item_key).alias("_item"), words(_lower_ascii(F.col(text))).alias("_item_words"),
                         _folded(F.col(text)).alias("_folded"))
    items = materialize(items.filter(F.size("_item_words") > 0).withColumn(
        "_span", F.least(F.size("_item_words"), F.lit(span))))
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    pairs = docs.sparkSession.createDataFrame([], T.StructType(
        [docs.schema["_doc"], items.schema["_item"], T.StructField("_prints", T.ArrayType(T.LongType()))]))
    for row in items.select("_span").distinct().collect():  # at most ``span`` values
        size = row["_span"]
        prints = F.explode(fingerprints(F.col("_folded"), size, min(GRAM, size))).alias("_print")
        known = materialize(items.filter(F.col("_span") == size).select("_item", prints))
        if known.count() <= BROADCAST_ROWS:
            known = F.broadcast(known)
        common = docs.withColumn("_folded", _folded(F.col("_text"))).select("_doc", prints).join(known, "_print")
        pairs = pairs.unionByName(common.groupBy("_doc", "_item").agg(F.collect_set("_print").alias("_prints")))
    hits = _extend(docs, items, materialize(pairs))
    return hits.select(F.col("_doc").alias(key), F.col("_item").alias(item_key), F.col("_span").alias("span"), "starts")


def _extend(docs: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the windows around every common fingerprint of the paired documents and items."""
    span, gram = F.col("_span"), F.least(F.col("_span"), F.lit(GRAM))
    window = lambda values, i: F.array_join(F.slice(values, i, span), " ")
    known = items.select("_item", "_span", F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size("_item_words") - span + 1),
        lambda i: window(F.col("_item_words"), i))).alias("_windows"))
    rows = (docs.join(pairs, "_doc").withColumn("_words", words(_lower_ascii(F.col("_text"))))
            .withColumn("_folded", _folded(F.col("_text"))).drop("_text").join(known, "_item"))
    shingles = F.coalesce(*[F.when(gram == g, shingle_hashes(F.col("_folded"), g)) for g in range(1, GRAM + 1)])
    places = F.filter(F.transform(shingles, lambda h, i: F.when(F.array_contains("_prints", h), i + 1)),
                      lambda i: i.isNotNull())
    last = F.size("_words") - span + 1
    around = F.transform(places, lambda i: F.sequence(F.greatest(F.lit(1), i - span + gram), F.least(i, last)))
    starts = F.filter(F.array_distinct(F.flatten(around)),
                      lambda i: F.array_contains("_windows", window(F.col("_words"), i)))
    return rows.select("_doc", "_item", "_span", starts.alias("starts")).filter(F.size("starts") > 0)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and a digest of the items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return decontaminate(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def decontaminate(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                  text: str = "text", span: int = SPAN) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    ``n_hit`` counts words inside a shared passage, ``items_sha256`` is the digest of the item
    keys as sorted strings. A null text has no words; rows with the same key get the same hits.
    """
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + F.col("span") - 1)))
    hits = shared_passages(docs, items, key, item_key, text, span).groupBy(key).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col(item_key).cast("string"))).alias("_items"))
    counted = docs.select(key, F.size(words(F.col(text))).cast("long").alias("n_words"))
    items_found = F.coalesce("_items", F.array().cast("array<string>"))
    return counted.join(hits, key, "left").select(
        key, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
