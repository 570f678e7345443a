"""Delete runs of lines that repeat earlier text.

The corpus is read as one sequence of line numbers for each document. Prefix doubling ranks the
suffixes of these sequences by their first 1, 2, 4, ... lines: a round sorts the pairs of ranks
that the two halves of a prefix have. Only suffixes that share their rank go on, since no longer
prefix of the others repeats. Suffixes whose longest common prefix reaches a given number of
words form the intervals that reveal repeated runs; the earliest copy of a run stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import materialize

# Words a repeated run of lines needs to be deleted; shorter repeats are left alone.
MIN_WORDS = 50


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines that have words: doc, at (place among them), no (place among all), hashes, words."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    # Two hashes with different seeds, so that different lines never share both.
    facts = F.transform(lines, lambda l, i: F.struct(
        i.alias("no"), F.xxhash64(l).alias("first"), F.xxhash64(F.lit(1), l).alias("second"),
        F.size(F.array_remove(F.split(l, " "), "")).alias("words")))
    placed = F.posexplode(F.filter(facts, lambda l: l["words"] > 0)).alias("at", "line")
    return docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("doc"), placed).select("doc", "at", "line.*")


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Replace first and second by ``rank``: equal for equal pairs, and in the order of pairs.

    Suffixes that share their pair with no other are left out.
    """
    pairs = suffixes.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    ranks = pairs.sort("first", "second").withColumn("rank", F.monotonically_increasing_id())
    return materialize(suffixes.join(materialize(ranks), ["first", "second"]).drop("first", "second"))


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words`` words: doc, start, size, from_no, to_no.

    There is one from each first line onwards and one from each last line backwards. Together
    they cover every longer run whose parts repeat.
    """
    row = F.row_number().over(Window.partitionBy("doc").orderBy("at"))
    run = Window.partitionBy("doc", "stretch")
    before = F.sum("words").over(run.orderBy("at")) - F.col("words")
    placed = lines.withColumn("stretch", F.col("at") - row).withColumn("before", before)
    after = F.col("before") + F.col("words")
    # Edges between lines, and for each line the edge that its passage has to reach, in one order.
    event = lambda value, kind, edge=None: F.struct(value.cast("long").alias("value"), F.lit(kind).alias("kind"),
                                                    (F.lit(None).cast("struct<at:int,no:int>") if edge is None else edge).alias("edge"))
    line = F.struct("at", "no")
    events = placed.select("doc", "stretch", "at", "no", F.explode(F.array(
        event(F.col("before"), "start", line), event(after, "end", line),
        event(F.col("before") + min_words, "onwards"), event(after - min_words, "backwards"))).alias("e"))
    of = lambda kind: F.when(F.col("e.kind") == kind, F.col("e.edge"))
    own = F.col("e.kind").isin("onwards", "backwards").cast("int")  # an edge at the same value counts
    end = F.last(of("end"), ignorenulls=True).over(run.orderBy(F.col("e.value").desc(), own))
    start = F.last(of("start"), ignorenulls=True).over(run.orderBy("e.value", own))
    found = events.withColumn("to", F.when(F.col("e.kind") == "onwards", end)).withColumn(
        "from", F.when(F.col("e.kind") == "backwards", start))
    first, last = F.coalesce("from", line), F.coalesce("to", line)
    return found.filter(F.coalesce("to", "from").isNotNull()).select(
        "doc", first["at"].alias("start"), (last["at"] - first["at"] + 1).alias("size"),
        first["no"].alias("from_no"), last["no"].alias("to_no")).distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Later copies of repeated runs of lines: ``key``, ``from_no``, ``to_no`` (line places from 0).

    A run has ``min_words`` words or more and stands earlier too: in a document with a smaller
    key, or higher up in the same one. So every listed line stays in one earlier place at least.
    Runs may overlap. Blank lines neither make nor break a run. Null and empty texts and rows
    without a key have none. Keys are expected to be distinct; rows that share one get the same runs.
    """
    suffixes = _ranked(_lines(docs, key, text))
    passages = materialize(_passages(suffixes, min_words))
    longest = passages.agg(F.max("size")).first()[0] or 0  # at most min_words, as each line has a word
    suffixes, depth, found = suffixes.select("doc", "at", "rank"), 1, []
    while depth <= longest:
        # Two prefixes of ``depth`` lines that overlap cover passages of up to twice the size.
        halves = passages.filter(F.col("size").between(depth, 2 * depth - 1)).withColumn(
            "then", F.col("start") + F.col("size") - depth)
        ranked = (halves.join(suffixes.withColumnsRenamed({"at": "start", "rank": "first"}), ["doc", "start"])
                  .join(suffixes.withColumnsRenamed({"at": "then", "rank": "second"}), ["doc", "then"]))
        interval = ["size", "first", "second"]
        earliest = ranked.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("kept"),
                                                 F.count(F.lit(1)).alias("n")).filter("n > 1")
        later = ranked.join(earliest, interval).filter(F.struct("doc", "start") > F.col("kept"))
        found.append(materialize(later.select("doc", "from_no", "to_no")))
        if 2 * depth <= longest:
            ahead = F.first("rank").over(Window.partitionBy("doc").orderBy("at").rangeBetween(depth, depth))
            pairs = suffixes.withColumn("second", ahead).withColumnRenamed("rank", "first")
            suffixes = _ranked(pairs.filter("second IS NOT NULL"))
        depth *= 2
    runs = passages.select("doc", "from_no", "to_no").limit(0)
    for part in found:
        runs = runs.unionByName(part)
    return runs.withColumnRenamed("doc", key)


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``docs`` without later copies of repeated runs, plus ``lines_deleted`` (long).

    Other columns and all rows stay; a text whose lines all go is empty, and a null one stays null. A
    column that is already named lines_deleted is replaced.
    """
    places = F.flatten(F.collect_set(F.sequence("from_no", "to_no")))
    runs = repeated_runs(docs, min_words, key, text).groupBy(F.col(key).alias("_doc")).agg(
        F.array_distinct(places).alias("_deleted"))
    columns = [c for c in docs.columns if c != "lines_deleted"]
    # In a struct, the columns can't clash with those of the runs.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    of = lambda name: F.col("_row")[name]
    joined = rows.join(runs, of(key) == F.col("_doc"), "left")
    kept = F.filter(F.split(of(text), "\n"), lambda line, i: ~F.array_contains("_deleted", i))
    left = F.when(F.col("_deleted").isNull(), of(text)).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(left if c == text else of(c)).alias(c) for c in columns],
                         F.coalesce(F.size("_deleted"), F.lit(0)).cast("long").alias("lines_deleted"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents have."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return delete_repeated_lines(docs).select("doc_id", "text", "lines_deleted")
