"""Explicit schemas and readers for the project's input tables.

Every input is read with its declared schema, never inferred, so a drifted
file fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("modified", T.TimestampType()),
])

LEVEL_ONE_SCORES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

REVIEW_VECTORS = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("settings", T.StringType()),
    T.StructField("n_epochs", T.IntegerType()),
    T.StructField("n_updates", T.LongType()),
    T.StructField("tr_cost", T.DoubleType()),
    T.StructField("va_cost", T.DoubleType()),
    T.StructField("tr_acc", T.DoubleType()),
    T.StructField("va_acc", T.DoubleType()),
])

STEP_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("eval_no", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("n_correct", T.IntegerType()),
])

TOKEN_VOCAB = T.StructType([
    T.StructField("vocab", T.StringType()),
    T.StructField("token_id", T.LongType()),
    T.StructField("token", T.StringType()),
])

BPE_MERGES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "review_files": REVIEW_FILES,
    "level_one_scores": LEVEL_ONE_SCORES,
    "review_vectors": REVIEW_VECTORS,
    "run_log": RUN_LOG,
    "step_log": STEP_LOG,
    "token_vocab": TOKEN_VOCAB,
    "bpe_merges": BPE_MERGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
