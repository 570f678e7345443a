"""Group near-duplicate documents by min-max hashing.

Both the smallest and the largest shingle hash under each permutation are kept, so 64
permutations give a signature of 128 values. Bands of the signature bring similar documents
together; signatures then rule out most chance meetings. What stays forms small neighbourhoods,
in which shingle sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.batches import slices
from foldwise.operators.graph import connected_components
from foldwise.session import materialize

PERMUTATIONS = 64
# Values in a band. Documents of similarity 0.8 meet in one of 32 bands of four but for one pair
# in twenty million.
BAND = 4
# Signatures that agree in fewer places belong to documents of similarity below 0.8: they would
# agree in 102 of 128 on average, and in fewer than 72 once in ten billion pairs.
LEAST_AGREEING = 72
# Characters of text that are compared in one task; larger neighbourhoods are cut into blocks.
BLOCK_CHARS = 4_000_000
# Documents of one band bucket whose signatures are compared in one task; larger buckets are cut into blocks.
BLOCK_DOCS = 4_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20)
_BYTE = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _random.integers(1 << 63, size=PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _random.integers(1 << 63, size=PERMUTATIONS, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``size`` words.

    Words are separated by ASCII white space and compared with A-Z lower-cased. A text of fewer
    words is one shingle; one without words has none.
    """
    raw = [t.encode() for t in texts]
    data = _LOWER[np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(_SPACE[data]))  # the byte before each word and its last byte
    first, last = edges[::2] + 1, edges[1::2] + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    words = _mixed((sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first] + (last - first).astype(np.uint64))
    starts = np.cumsum([1] + [len(r) + 1 for r in raw])
    bounds = np.searchsorted(first, starts)
    places = _PLACE[np.arange(size) % len(_PLACE)]
    run = sum((words[i:len(words) - size + 1 + i] * places[i] for i in range(size)), np.zeros(max(0, len(words) - size + 1), np.uint64)) \
        if len(words) >= size else words[:0]
    run = _mixed(run)
    out = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= size:
            out.append(np.unique(run[begin:end - size + 1]))
        else:  # the number of words counts, so that one word never equals two
            few = words[begin:end] * places[:end - begin]
            out.append(_mixed(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin)) if end > begin else few)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of smallest and largest hashes under every permutation for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i in range(PERMUTATIONS):
        permuted = (values ^ _FLIP[i]) * _FACTOR[i]
        out[:, i] = np.minimum.reduceat(permuted, starts)
        out[:, PERMUTATIONS + i] = np.maximum.reduceat(permuted, starts)
    return out


def signed_texts(docs: DataFrame, size: int) -> DataFrame:
    """doc, n_shingles, n_chars, set_key, bands and packed signature of every row (doc, text)."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.text]
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], size)
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys, bands, packed = [None] * (b - a), [None] * (b - a), [None] * (b - a)
                if filled:
                    values = signatures([sets[i] for i in filled])
                    # A band takes values from four permutations, and mixes smallest and largest ones.
                    dealt = values.reshape(len(filled), BAND, -1).transpose(0, 2, 1)
                    places = _PLACE[:BAND]
                    banded = _mixed((dealt * places).sum(axis=2, dtype=np.uint64) + np.arange(dealt.shape[1], dtype=np.uint64)).view(np.int64)
                    low = (_mixed(values) & np.uint64(255)).astype(np.uint8)
                    for row, i in enumerate(filled):
                        s = sets[i]
                        both = (int(_mixed(s).sum(dtype=np.uint64)), int((s * _PLACE[9]
                                ^ (s >> np.uint64(29))).sum(dtype=np.uint64)), len(s))
                        keys[i], bands[i], packed[i] = "%x-%x-%x" % both, banded[row], low[row].tobytes()
                yield pd.DataFrame({"doc": batch.doc.iloc[a:b].array, "n_shingles": [len(s) for s in sets],
                                    "n_chars": [len(t) for t in texts[a:b]], "set_key": keys, "bands": bands, "signature": packed})

    return docs.mapInPandas(sign, "doc long, n_shingles long, n_chars long, set_key string, bands array<long>, signature binary")


def _roots(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first one that a chain of links leads to.

    ``near(i, others)`` tells which of the others are linked to item i.
    """
    root, left = np.full(count, -1), np.arange(count)
    while len(left):
        root[left[0]] = left[0]
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            linked = near(i, left)
            root[left[linked]] = root[i]
            reached += left[linked].tolist()
            left = left[~linked]
    return root


def alike_roots(rows: pd.DataFrame) -> np.ndarray:
    """For each of the rows (doc, signature) the first doc that a chain of well agreeing signatures leads to."""
    values, docs = np.frombuffer(b"".join(rows.signature), np.uint8).reshape(len(rows), -1), rows.doc.to_numpy()
    return docs[_roots(len(docs), lambda i, others: (values[others] == values[i]).sum(axis=1) >= LEAST_AGREEING)]


def _alike(rows: DataFrame) -> DataFrame:
    """Links (a, b) that connect the documents of each task (task, doc, signature) whose signatures agree well."""
    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task = task.drop_duplicates("doc").sort_values("doc")
        root = alike_roots(task)
        return pd.DataFrame({"a": task.doc, "b": root})[task.doc != root]

    return rows.groupBy("task").applyInPandas(compare, "a long, b long")


def _neighbours(signed: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Links (a, b) that connect all documents that share a band and whose signatures agree well."""
    banded = signed.select("doc", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count(F.lit(1)).alias("n"))
    met = materialize(banded.join(buckets.filter("low < high"), "band"))
    # Up to three documents all meet if each one meets the first and the last.
    pairs = met.filter("n <= 3").select(F.col("doc").alias("a"), F.explode(F.array("low", "high")).alias("b")).filter("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    of = lambda side: signed.select(F.col("doc").alias(side), F.col("signature").alias(f"of_{side}"))
    signed_pairs = pairs.join(of("a"), "a").join(of("b"), "b")

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1) for c in ("of_a", "of_b"))
            yield batch.loc[(one == two).sum(axis=1) >= LEAST_AGREEING, ["a", "b"]]

    blocks = F.ceil(F.col("n") / block_docs).cast("int")
    larger = met.filter("n > 3").select("doc", F.col("band").alias("component"), blocks.alias("blocks"))
    larger = larger.withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    larger = materialize(larger.join(signed.select("doc", "signature"), "doc"))
    return signed_pairs.mapInPandas(similar, "a long, b long").unionByName(_in_blocks(larger, "signature", _alike))


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that a chain of links leads to, by comparing sets in full."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(max(int(c.max()) for c in codes) + 1, bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        marked[codes[i]] = True
        starts = np.cumsum([0, *sizes[others[:-1]]])
        common = np.add.reduceat(marked[np.concatenate([codes[j] for j in others])].astype(np.int64), starts)
        marked[codes[i]] = False
        return 100 * common >= percent * (sizes[i] + sizes[others] - common)

    return _roots(len(sets), near)


def _confirmed(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each task (task, doc, text) as their full sets do."""
    def confirm(task: pd.DataFrame) -> pd.DataFrame:
        task = task.drop_duplicates("doc").sort_values("doc")
        texts, sets = task.text.tolist(), []
        for a, b in slices(texts):
            sets += shingle_sets(texts[a:b], size)
        docs = task.doc.to_numpy()
        root = docs[_linked(sets, percent)]
        return pd.DataFrame({"a": docs, "b": root})[docs != root]

    return rows.groupBy("task").applyInPandas(confirm, "a long, b long")


def _in_blocks(members: DataFrame, value: str, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect the members of each component as comparing all of them would.

    ``members`` has component, blocks (their number), block, doc and ``value``; ``compare`` links the
    documents of each task (task, doc, value).
    """
    # A component of several blocks compares every block with the first, which holds a random part.
    others = F.when((F.col("block") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("block"))
    task = lambda *parts: F.concat_ws("-", "component", *parts).alias("task")
    links = materialize(compare(members.withColumn("with", F.explode(others)).select(task("with"), "doc", value)))
    large = members.filter("blocks > 2")
    if not large.isEmpty():
        links = links.unionByName(_stragglers(large, links, value, compare, task))
    return links


def _stragglers(large: DataFrame, links: DataFrame, value: str, compare: Callable[[DataFrame], DataFrame], task) -> DataFrame:
    """Compare what the first blocks didn't connect to the main group with every block."""
    groups = connected_components(links).withColumnsRenamed({"node": "doc", "component": "group"})
    grouped = large.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    main = grouped.groupBy("component", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("component").agg(
        F.max_by("group", F.struct("n", "group")).alias("main"))
    grouped = materialize(grouped.join(main, "component"))
    apart = grouped.filter("group <> main")
    parts = apart.groupBy("component").agg(F.collect_set("block").alias("parts"))  # at most all blocks
    one = apart.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(task("block", "with"), "doc", value)
    two = grouped.join(parts, "component").withColumn("part", F.explode("parts")).select(task("part", "block"), "doc", value)
    return materialize(compare(one.unionByName(two)))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if at least ``percent`` per cent (80 or more) of their distinct shingles of
    ``size`` words are common; ``component_id`` is the smallest key that links lead to, and ``kept``
    marks that document. Null texts and texts without words have no shingles and no links. Keys are
    whole numbers; rows with equal texts are linked, rows without a key are left out.
    """
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = materialize(signed_texts(docs, size))
    # Of equal shingle sets one document goes on.
    sets = materialize(signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc").alias("first")))
    single = materialize(signed.join(sets.select(F.col("first").alias("doc")), "doc", "left_semi")
                         .dropDuplicates(["doc"]).select("doc", "n_chars", "bands", "signature"))
    around = connected_components(_neighbours(single))
    placed = materialize(around.withColumnRenamed("node", "doc").join(single.select("doc", "n_chars"), "doc"))
    blocks = placed.groupBy("component").agg(F.ceil(F.sum("n_chars") / block_chars).cast("int").alias("blocks"))
    placed = placed.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    texts = materialize(docs.join(placed.drop("n_chars"), "doc"))
    links = _in_blocks(texts, "text", lambda rows: _confirmed(rows, size, percent))
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    of_set = sets.join(groups, "first", "left").select("set_key", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc")
    return signed.select("doc", "n_shingles", "set_key").join(of_set, "set_key", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept"))


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other, by their pairs of neighbouring words."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"), size=2)
