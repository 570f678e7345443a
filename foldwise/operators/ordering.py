"""Global positions, reproducible shuffles, folds, batches and shards.

A global row number over an unpartitioned window runs in one task.  Here the
order key is first cut into ranges (of a uniform hash, or of the whole sort
key), the small table of bucket counts gives each bucket its starting
offset, and rows are numbered within their bucket in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.hashing import unit_hash
from foldwise.session import materialize

# Seed of the corpus shuffle that fixes every document's fold.
SHUFFLE_SEED = 169169961
DEFAULT_BUCKETS = 1024


def _number_by_range(df: DataFrame, order_by: list, within: list[str], out: str, total: str | None) -> DataFrame:
    """Number rows by their place in ranges of the whole sort key, so that ties spread over many tasks."""
    ranged = df.repartitionByRange(*within, *order_by).sortWithinPartitions(*within, *order_by)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts the rows of a partition
    placed = materialize(ranged.withColumns({"_part": F.spark_partition_id(), "_at": place}))
    runs = placed.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    if total:
        runs = runs.withColumn(total, F.sum("_bn").over(Window.partitionBy(*within)))
    joined = placed.join(F.broadcast(runs.drop("_bn")), [*within, "_part"])
    return joined.withColumn(out, F.col("_off") + F.col("_at") - F.col("_first")).drop("_part", "_at", "_first", "_off")


def number_rows(df: DataFrame, order_by: list, within: list[str] | None = None,
                out: str = "row_no", bucket: Column | None = None, total: str | None = None) -> DataFrame:
    """Add a 0-based row number in ``order_by`` order within each ``within`` group.

    Rows are numbered in parallel within ranges of the sort key, which Spark samples, or within the
    buckets of ``bucket``, a column that never decreases in the ordering. Only the table of range
    sizes (at most groups x ranges rows, a fixed bound) is broadcast. Ranges need ``df`` twice.
    """
    within = list(within or [])
    if bucket is None:
        return _number_by_range(df, order_by, within, out, total)
    keyed, bcol = df.withColumn("_bucket", bucket), "_bucket"
    counts = keyed.groupBy(*within, bcol).agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*within).orderBy(bcol).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_bn").over(Window.partitionBy(*within)))
    offsets = offsets.drop("_bn")
    joined = keyed.join(F.broadcast(offsets), [*within, bcol])
    inner = Window.partitionBy(*within, bcol).orderBy(*order_by)
    return (joined.withColumn(out, (F.col("_off") + F.row_number().over(inner) - 1).cast("long"))
            .drop("_off", bcol))


def seeded_shuffle(df: DataFrame, key: str = "doc_id", seed: int = SHUFFLE_SEED,
                   purpose: str = "shuffle", within: list[str] | None = None,
                   out: str = "pos", n_buckets: int = DEFAULT_BUCKETS,
                   total: str | None = None) -> DataFrame:
    """Number rows in the order of a keyed hash draw, ties broken by key."""
    u = unit_hash(f"{seed}:{purpose}:", F.col(key))
    with_u = df.withColumn("_u", u)
    bucket = F.least(F.floor(F.col("_u") * n_buckets), F.lit(n_buckets - 1))
    return number_rows(with_u, [F.col("_u"), F.col(key)], within=within, out=out,
                       bucket=bucket, total=total).drop("_u")


def assign_folds(labelled: DataFrame, k: int = 5, seed: int = SHUFFLE_SEED,
                 key: str = "doc_id", fold_size: int | None = None) -> DataFrame:
    """Shuffle by a keyed hash and cut positions into ``k`` near-equal folds.

    With ``fold_size``, fold f is positions [f*size, (f+1)*size) and rows past
    ``k * fold_size`` get a null fold: they are never validated, always trained on.
    """
    shuffled = seeded_shuffle(labelled, key=key, seed=seed, total="_n")
    if fold_size is None:
        fold = F.expr(f"CAST((pos * {k}) DIV _n AS INT)")
    else:
        fold = F.when(F.col("pos") < k * fold_size, F.floor(F.col("pos") / F.lit(fold_size))).cast("int")
    return shuffled.withColumn("fold", fold).drop("_n")


def kfold_split(folds: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows of one fold; rows without a fold always train."""
    train = folds.filter(F.col("fold").isNull() | (F.col("fold") != fold))
    return train, folds.filter(F.col("fold") == fold)


def kfold_membership(folds: DataFrame, k: int = 5) -> DataFrame:
    """Every document's role ('train' or 'val') in each of the ``k`` folds."""
    exploded = folds.select("doc_id", F.col("fold").alias("_own"),
                            F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    role = F.when(F.col("_own") == F.col("fold"), "val").otherwise("train")
    return exploded.select(F.col("fold").cast("int"), "doc_id", role.alias("role"))


def _fold_ranges(folds: DataFrame) -> DataFrame:
    return folds.groupBy("fold").agg(F.min("pos").alias("_start"),
                                     F.max("pos").alias("_end"),
                                     F.count(F.lit(1)).alias("_nf"))


def assign_batches(folds: DataFrame, size: int = 64, drop_last: bool = False,
                   max_batches: int | None = None) -> DataFrame:
    """Consecutive fixed-size batches of each fold's documents in ``pos`` order.

    Folds cut from one shuffled order are contiguous position ranges, so a
    document's rank inside its fold is ``pos - start``: no sort is needed.  A
    fold whose positions are not contiguous is ranked with ``number_rows``.
    """
    ranges = _fold_ranges(folds)
    gaps = ranges.filter(F.col("_end") - F.col("_start") + 1 != F.col("_nf")).limit(1)
    if gaps.count() == 0:
        ranked = (folds.join(F.broadcast(ranges), "fold")
                  .withColumn("_i", F.col("pos") - F.col("_start")))
    else:
        ranked = number_rows(folds, ["pos"], within=["fold"], out="_i").join(
            F.broadcast(ranges), "fold")
    batch_no = F.floor(F.col("_i") / F.lit(size)).cast("long")
    rows = F.least(F.lit(size), F.col("_nf") - batch_no * F.lit(size)).cast("long")
    out = ranked.withColumn("batch_no", batch_no).withColumn("batch_rows", rows)
    if drop_last:
        out = out.filter(F.col("batch_rows") == size)
    if max_batches is not None:
        out = out.filter(F.col("batch_no") < max_batches)
    return out.select("fold", "doc_id", "batch_no", "batch_rows")


def head_sample(folds: DataFrame, k: int = 5) -> DataFrame:
    """Per fold, the training documents with the smallest pos, as many as its validation set.

    A training document's rank among fold f's training rows is ``pos`` below
    the fold's range and ``pos - n_f`` above it, so no sort is needed.
    """
    ranges = _fold_ranges(folds).withColumnRenamed("fold", "f")
    others = folds.select("doc_id", "pos", "fold",
                          F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("f"))
    pairs = others.filter(F.col("fold") != F.col("f")).join(F.broadcast(ranges), "f")
    rank = F.when(F.col("pos") < F.col("_start"), F.col("pos")).otherwise(F.col("pos") - F.col("_nf"))
    return (pairs.filter(rank < F.col("_nf"))
            .select(F.col("f").cast("int").alias("fold"), "doc_id", "pos"))


def epoch_shards(train: DataFrame, epochs: int = 3, workers: int = 4, seed: int = 42,
                 key: str = "doc_id") -> DataFrame:
    """Reshuffle training rows once per epoch and deal them round-robin to workers."""
    per_epoch = train.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    u = unit_hash(f"{seed}:epoch", F.col("epoch"), ":", F.col(key))
    keyed = per_epoch.withColumn("_u", u)
    bucket = F.least(F.floor(F.col("_u") * DEFAULT_BUCKETS), F.lit(DEFAULT_BUCKETS - 1))
    numbered = number_rows(keyed, [F.col("_u"), F.col(key)], within=["epoch"], out="pos",
                           bucket=bucket)
    return numbered.select(F.col("epoch").cast("int"), key, "pos",
                           (F.col("pos") % workers).cast("int").alias("shard"))
