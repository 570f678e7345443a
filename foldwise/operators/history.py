"""How a corpus of files changed over time, told from the times of its file versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.corpus import parse_review_path
from foldwise.session import materialize

CHANGES = ["n_docs", "n_changed", "n_removed"]


def corpus_changes(files: DataFrame) -> DataFrame:
    """By how much each moment changes the corpus of labelled documents: modified, n_docs, n_changed, n_removed.

    Summed up to a moment, these are the documents that the files gave then, those among them with another
    text today, and those that today's corpus lacks. A document is there from its first readable version
    until a second path takes the same id; then both are rejected for good.
    """
    parsed = files.filter(F.col("text").isNotNull()).withColumns(parse_review_path(F.col("path"))).filter("valid AND split = 'train'")
    # Of versions with equal times the greatest text counts.
    versions = parsed.groupBy("doc_id", "path", "modified").agg(F.max("text").alias("text")).select(
        "doc_id", "path", "modified", F.sha2("text", 256).alias("text"))
    versions = materialize(versions)
    paths = versions.groupBy("doc_id", "path").agg(F.min("modified").alias("since"), F.max(F.struct("modified", "text")).alias("last"))
    docs = materialize(paths.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_paths"), F.min(F.struct("since", "path")).alias("opened"), F.first("last.text").alias("today")))
    single, shared = docs.filter("n_paths = 1"), docs.filter("n_paths > 1").select("doc_id", "opened")

    def change(n_docs, n_changed, n_removed) -> list:
        return [F.lit(n).cast("long").alias(name) if isinstance(n, int) else n.cast("long").alias(name)
                for n, name in zip((n_docs, n_changed, n_removed), CHANGES)]

    arrived = single.select(F.col("opened.since").alias("modified"), *change(1, 0, 0))
    by_time = Window.partitionBy("doc_id").orderBy("modified")
    differs = versions.join(single.select("doc_id", "today"), "doc_id").withColumn("differs", (F.col("text") != F.col("today")).cast("int"))
    turns = differs.withColumn("turn", F.col("differs") - F.lag("differs", 1, 0).over(by_time)).filter("turn <> 0")
    edited = turns.select("modified", *change(0, F.col("turn"), 0))
    # The second path may come at the same moment as the first; then the two changes cancel out.
    others = paths.join(shared, "doc_id").filter("path <> opened.path")
    taken = others.groupBy("doc_id").agg(F.min("since").alias("modified"))
    came = shared.select(F.col("opened.since").alias("modified"), *change(1, 0, 1))
    went = taken.select("modified", *change(-1, 0, -1))
    events = arrived.unionByName(edited).unionByName(came).unionByName(went)
    return events.groupBy("modified").agg(*[F.sum(c).alias(c) for c in CHANGES])


def totals_at(moments: DataFrame, changes: DataFrame, at: str) -> DataFrame:
    """Add to every row of ``moments`` the sums of ``changes`` up to its time ``at``, that time included.

    Whole hours are summed first, and there are under 9,000 of them in a year. Only the changes within a
    row's own hour are then compared with it one by one.
    """
    changes = materialize(changes.withColumn("hour", F.date_trunc("hour", "modified")))
    hours = changes.groupBy("hour").agg(*[F.sum(c).alias(c) for c in CHANGES])
    own = moments.select(at).distinct().withColumn("hour", F.date_trunc("hour", at))
    # An hour in which nothing changed takes part with zeros, so that every row finds its own.
    every = hours.unionByName(own.select("hour", *[F.lit(0).cast("long").alias(c) for c in CHANGES]))
    every = every.groupBy("hour").agg(*[F.sum(c).alias(c) for c in CHANGES])
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    lower = every.select("hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in CHANGES])
    within = own.join(changes, "hour").filter(F.col("modified") <= F.col(at)).groupBy(at).agg(*[F.sum(c).alias(c) for c in CHANGES])
    sums = own.join(lower, "hour").join(within, at, "left")
    return moments.join(sums.select(at, *[(F.col(f"{c}_before") + F.coalesce(c, F.lit(0))).alias(c) for c in CHANGES]), at)
