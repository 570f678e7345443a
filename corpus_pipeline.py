"""Prepare a document corpus for language-model training, stage by stage.

Every stage takes the documents that the one before it kept. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import decontaminate, line_runs, near_copies, sentence_pieces, toxicity
from foldwise.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, model, out="_toxicity")
    return scored.filter("_toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those left without any text go."""
    deduplicated = line_runs.delete_repeated_lines(docs)
    changed = F.col("lines_deleted") > 0
    left = deduplicated.filter(~changed | (F.trim("text") != ""))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = near_copies.near_copies(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontaminate.shared_passages(docs, items).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return sentence_pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
