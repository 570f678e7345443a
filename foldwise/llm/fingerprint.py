"""Short fingerprints of documents that tell how alike two texts are.

One-permutation MinHash: each shingle is hashed once and the high bits of the hash name its bin;
a bin keeps its smallest hash. Empty bins take the value of a bin chosen by a hash of their own
number, again and again until all are filled (optimal densification), so likeness stays unbiased
for short texts. The fingerprint packs four low-order bits of each bin; the likeness of two
fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.arrays import let, shingle_hashes

# Words in a shingle, bins as a power of two, and bits kept of each bin (one hexadecimal digit).
SHINGLE = 5
BIN_BITS = 8
KEPT_BITS = 4
BINS = 1 << BIN_BITS
IN_BIN = 64 - BIN_BITS
# No hash of a bin is larger than this in its low bits; a bin that holds it is empty.
EMPTY = (1 << IN_BIN) - 1
# Documents are put in order within ranges of about this many rows, at most so many ranges.
RANGE_ROWS = 2000
MOST_RANGES = 10_000


def _filled(bins: Column) -> Column:
    """Fill empty bins; each round asks another bin for every bin that is still empty.

    The last rounds pair bins that differ in one bit, which fills all bins if one was filled.
    """
    empty = lambda x: x.bitwiseAND(F.lit(EMPTY)) == EMPTY

    def step(bins: Column, attempt: Column) -> Column:
        other = lambda i: F.when(attempt <= BIN_BITS, F.pmod(F.hash(attempt, i), F.lit(BINS))).otherwise(
            i.bitwiseXOR(F.element_at(F.array(*[F.lit(1 << b) for b in range(BIN_BITS)]), attempt - BIN_BITS)))
        return F.when(F.exists(bins, empty), F.transform(
            bins, lambda x, i: F.when(empty(x), F.get(bins, other(i))).otherwise(x))).otherwise(bins)

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * BIN_BITS)), bins, step)


def fingerprint(text: Column) -> Column:
    """One hexadecimal digit for each bin; an empty string for a text without words.

    Words are separated by white space, and case counts. A text of fewer than five words is a
    single shingle.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    hashes = let(words, lambda w: F.when(F.size(w) >= SHINGLE, shingle_hashes(w, SHINGLE)).when(
        F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))))
    ends = F.expr(f"transform(sequence(-{BINS // 2}, {BINS // 2 - 1}), "
                  f"b -> shiftleft(bigint(b), {IN_BIN}) | {EMPTY}L)")
    new_bin = lambda x, before: F.coalesce(F.shiftright(x.bitwiseXOR(before), IN_BIN) != 0, F.lit(True))
    # With one end value for each bin, every bin is there, and its first value is its smallest.
    smallest = let(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(
        s, lambda x, i: new_bin(x, F.get(s, i - 1))))
    # Bins that share a value still get bits of their own, else one chance match would count often.
    digits = F.transform(_filled(smallest), lambda x, i: F.hex(F.xxhash64(x, i).bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, 0 to 1; two texts without words are alike."""
    equal = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda x, y: x == y), lambda same: same))
    chance = 1 / (1 << KEPT_BITS)
    estimate = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return F.when(one == other, F.lit(1.0)).when((one == "") | (other == ""), F.lit(0.0)).otherwise(estimate)


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next row in descending ``key`` order; the first follows the last.

    Rows are ordered within key ranges. Each range also gets the first row of the range below it,
    so no row needs to be looked up in another range. Rows without a key are left out; rows with
    the same key stand in the order of ``columns``.
    """
    docs = docs.filter(F.col(key).isNotNull()).withColumn("_place", F.col(key).cast("double"))
    ranges = min(MOST_RANGES, docs.count() // RANGE_ROWS + 1)
    bounds = docs.approxQuantile("_place", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [float("-inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(docs).drop("_place")
    # At most MOST_RANGES rows: the highest key of each range, and the range above it.
    highest = ranged.groupBy("_range").agg(F.max(key).alias("_top"))
    above = F.lead("_range").over(Window.orderBy("_range"))
    lowest = F.min("_range").over(Window.partitionBy())
    tops = highest.select("_range", "_top", F.coalesce(above, lowest).alias("_above"))
    copied = ranged.join(F.broadcast(tops), "_range")
    place = lambda r, copy: F.struct(r.alias("range"), F.lit(copy).alias("copy"))
    places = F.when(F.col(key) == F.col("_top"), F.array(place(F.col("_range"), 0), place(F.col("_above"), 1)))
    placed = copied.withColumn("_at", F.explode(F.coalesce(places, F.array(place(F.col("_range"), 0)))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.col(key).desc(), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return (placed.withColumns(following).filter(F.col("_at.copy") == 0)
            .drop("_range", "_top", "_above", "_at"))


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``fingerprint`` of every row; a null text counts as empty."""
    texts = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every document.

    The edited text has its last third replaced by the beginning of the next document.
    """
    docs = fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    pairs = with_next(docs, "doc_id", ["text", "fingerprint"])
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = pairs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    marked = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return marked.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
