"""File sources and sinks: raw review folders, datasets, predictions,
submissions, sentence corpora, tokenizer files and metric logs."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators.corpus import parse_review_path
from foldwise.sources.tables import RUN_LOG

MAX_DOCS_PER_CORPUS_FILE = 20_000


# ------------------------------------------------------------ raw review folders

def read_review_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``.txt`` file below ``root``: path relative to root, text, modified.

    Whole-file reads keep ``\\r\\n``; line ends are normalized to ``\\n`` the
    way a text-mode read would.  Empty files are skipped by Spark's whole-text
    source; an empty review therefore has no row.
    """
    base = root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.txt").text(base, wholetext=True)
           .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("_full"),
                   F.col("_metadata.file_modification_time").alias("modified")))
    rel = F.substring_index("_full", (urlparse(base).path or base) + "/", -1)
    text = F.replace(F.replace(F.col("text"), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    return raw.select(rel.alias("path"), text.alias("text"), F.lit(None).cast("string").alias("url"), "modified")


def read_labeled_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews of ``root/train/{pos,neg}``: doc_id, label, score, path, text."""
    files = read_review_folder(spark, root)
    parsed = files.withColumns(parse_review_path(F.col("path")))
    return parsed.filter(F.col("valid") & (F.col("split") == "train")).select(
        "doc_id", "label", "score", "path", "text")


def read_unlabeled_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled reviews of ``root/test``: doc_id, path, text."""
    files = read_review_folder(spark, root)
    parsed = files.withColumns(parse_review_path(F.col("path")))
    return parsed.filter(F.col("valid") & (F.col("split") == "test")).select("doc_id", "path", "text")


# ------------------------------------------------------------ datasets

def save_dataset(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: list[str] | None = None) -> None:
    """Parquet store; ``errorifexists`` guards trained outputs, ``ignore`` reuses a cache."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_predictions(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Probability table partitioned by model, split and fold."""
    save_dataset(df, path, mode, ["model", "split", "fold"])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Probability table with partition columns rediscovered from the folder names."""
    return spark.read.parquet(path)


def write_class_csvs(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``Id,Category`` CSVs, one folder per model, split and fold."""
    (df.select("model", "split", "fold", F.col("doc_id").alias("Id"), F.col("category").alias("Category"))
     .repartition("model", "split", "fold").sortWithinPartitions("Id")
     .write.mode(mode).partitionBy("model", "split", "fold").option("header", True).csv(path))


def write_submission(df: DataFrame, path: str, single_file: bool = False,
                     mode: str = "errorifexists") -> None:
    """``Id,Category`` CSV with a header, sorted by Id (one part file on request)."""
    out = df.select("Id", "Category").orderBy("Id")
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).option("header", True).csv(path)


# ------------------------------------------------------------ sentence corpora

def write_sentence_corpus(sentences: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per sentence, a blank line between documents, documents in ``pos`` order.

    Documents are range-partitioned by ``pos`` and part files are capped in
    documents, so part-file name order is document order.
    """
    docs = sentences.groupBy("doc_id", "pos").agg(
        F.array_sort(F.collect_list(F.struct("sent_idx", "sentence"))).alias("_s"))
    block = F.array_join(F.transform("_s", lambda s: s["sentence"]), "\n")
    (docs.select("pos", block.alias("value"))
     .repartitionByRange("pos").sortWithinPartitions("pos")
     .select("value").write.mode(mode).option("maxRecordsPerFile", MAX_DOCS_PER_CORPUS_FILE)
     .option("lineSep", "\n\n").text(path))


def read_sentence_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Documents (split at blank lines) and stripped lines: doc_no, sent_idx, sentence.

    Each part file is read whole, so positions inside it are exact; document
    numbers continue across part files in file-name order.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_name").alias("file"), F.col("value")))
    docs = raw.select("file", F.posexplode(F.split("value", "\n[ \t]*\n")).alias("d", "block"))
    docs = docs.filter(F.col("block").rlike(r"(?U)\S"))
    w_in_file = Window.partitionBy("file").orderBy("d")
    docs = docs.withColumn("d", F.row_number().over(w_in_file) - 1)
    per_file = docs.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = docs.join(F.broadcast(offsets), "file").withColumn("doc_no", (F.col("_off") + F.col("d")).cast("long"))
    lines = numbered.select("doc_no", F.posexplode(F.split("block", "\n")).alias("sent_idx", "sentence"))
    stripped = lines.withColumn("sentence", F.regexp_replace("sentence", r"(?U)^\s+|\s+$", ""))
    return stripped.select("doc_no", F.col("sent_idx").cast("int"), "sentence")


# ------------------------------------------------------------ tokenizer files

def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object of token -> id, read whole: token, token_id."""
    raw = spark.read.text(path, wholetext=True)
    m = F.from_json("value", "map<string,int>")
    return raw.select(F.explode(m).alias("token", "token_id"))


def read_merges(spark: SparkSession, path: str) -> DataFrame:
    """A merges text file read whole into (line_no, line), ready for ranking."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.posexplode(F.split("value", "\n")).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("long"))


# ------------------------------------------------------------ metric logs

def write_metric_log(df: DataFrame, path: str) -> None:
    """Append records as JSON lines (NaN written as a bare token)."""
    df.write.mode("append").json(path)


def read_metric_log(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-line records back with the declared schema."""
    return spark.read.schema(RUN_LOG).option("allowNonNumericNumbers", True).json(path)
