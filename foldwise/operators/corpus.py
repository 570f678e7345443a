"""Corpus loading: file names to document ids, version collapse, rejection.

A review file is ``train/pos/<id>_<rating>.txt`` (label 1),
``train/neg/<id>_<rating>.txt`` (label 0) or ``test/<id>.txt``.  Positive and
negative files reuse the same id numbers, so a labelled document's id is
shifted by ``12500 * label``.  Every check that guards the load (bad names,
unreadable files, colliding ids) is a DataFrame of offending rows, so the job
can quarantine them instead of stopping at the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shift that separates positive from negative ids in the labelled id space.
LABEL_ID_OFFSET = 12500

TRAIN_PATH = r"^train/(pos|neg)/([0-9]+)_([0-9]+)\.txt$"
TEST_PATH = r"^test/([0-9]+)\.txt$"

DOCUMENT_COLUMNS = ["split", "doc_id", "label", "score", "text", "path", "modified"]


def parse_review_path(path: Column, offset: int = LABEL_ID_OFFSET) -> dict[str, Column]:
    """Columns valid, split, file_id, label, score, doc_id parsed from a path."""
    is_train = path.rlike(TRAIN_PATH)
    is_test = path.rlike(TEST_PATH)
    digits = (F.when(is_train, F.regexp_extract(path, TRAIN_PATH, 2))
              .when(is_test, F.regexp_extract(path, TEST_PATH, 1)))
    file_id = digits.try_cast("bigint")
    score = F.when(is_train, F.regexp_extract(path, TRAIN_PATH, 3).try_cast("int"))
    label = F.when(is_train, F.when(F.regexp_extract(path, TRAIN_PATH, 1) == "pos", 1)
                   .otherwise(0))
    valid = F.coalesce(
        (is_train & file_id.isNotNull() & score.between(1, 10))
        | (is_test & file_id.isNotNull()), F.lit(False))

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    return {
        "valid": valid,
        "split": keep(F.when(is_train, F.lit("train")).otherwise(F.lit("test"))),
        "file_id": keep(file_id),
        "label": keep(label).cast("int"),
        "score": keep(score).cast("int"),
        "doc_id": keep(file_id + F.coalesce(label, F.lit(0)).cast("bigint") * F.lit(offset)),
    }


def derive_document_ids(files: DataFrame, offset: int = LABEL_ID_OFFSET) -> DataFrame:
    """One row per distinct path with its parsed id fields."""
    paths = files.select("path").distinct()
    return paths.withColumns(parse_review_path(F.col("path"), offset)).select(
        "path", "valid", "split", "file_id", "label", "score", "doc_id")


def latest_per_path(rows: DataFrame) -> DataFrame:
    """Collapse versions of one path: latest ``modified``, then greatest text.

    ``max`` over a struct compares fields in order, and strings compare by
    code points, so this is one map-side-combined aggregation by path.
    """
    payload = [c for c in rows.columns if c not in ("path", "modified", "text")]
    best = F.max(F.struct("modified", "text", *payload)).alias("_best")
    return rows.groupBy("path").agg(best).select(
        "path", "_best.modified", "_best.text", *[f"_best.{c}" for c in payload])


def latest_per_document(rows: DataFrame) -> DataFrame:
    """The latest version of each document (split, doc_id); ids that several paths map to are left out.

    Versions are chosen as in ``latest_per_path``. Both rules share one aggregation, so texts are moved once.
    """
    payload = [c for c in rows.columns if c not in ("split", "doc_id", "modified", "text")]
    one = rows.groupBy("split", "doc_id").agg(
        F.max(F.struct("modified", "text", *payload)).alias("_best"), F.min("path").alias("_first"), F.max("path").alias("_last"))
    return one.filter("_first = _last").select("split", "doc_id", "_best.*")


def load_documents(files: DataFrame, offset: int = LABEL_ID_OFFSET) -> tuple[DataFrame, DataFrame]:
    """Kept documents and rejected rows (with a ``reason``) of a file listing.

    Rejected first: paths that break the layout (``bad_path``) and rows whose
    text could not be read (``unreadable``).  The rest collapse per path to the
    latest version; if two kept paths of one split map to the same doc_id, all
    of them are rejected as ``duplicate_id``.  For the kept documents the texts
    are shuffled once, by id.
    """
    parsed = files.withColumns(parse_review_path(F.col("path"), offset))
    reason = (F.when(~F.col("valid"), F.lit("bad_path"))
              .when(F.col("text").isNull(), F.lit("unreadable")))
    early = parsed.withColumn("reason", reason)
    bad = early.filter(F.col("reason").isNotNull()).select(*files.columns, "reason")
    good = early.filter(F.col("reason").isNull()).select(
        "path", "modified", "text", "split", "doc_id", "label", "score")
    latest = latest_per_path(good)
    colliding = colliding_ids(files, offset)
    kept = latest_per_document(good).select(*DOCUMENT_COLUMNS)
    dup = (latest.join(colliding, ["split", "doc_id"], "left_semi")
           .withColumn("url", F.lit(None).cast("string"))
           .withColumn("reason", F.lit("duplicate_id"))
           .select(*files.columns, "reason"))
    return kept, bad.unionByName(dup)


def _readable_paths(files: DataFrame, offset: int) -> DataFrame:
    return (files.filter(F.col("text").isNotNull()).select("path").distinct()
            .withColumns(parse_review_path(F.col("path"), offset)).filter("valid"))


def colliding_ids(files: DataFrame, offset: int = LABEL_ID_OFFSET) -> DataFrame:
    """(split, doc_id) keys that two or more readable, valid paths map to."""
    return (_readable_paths(files, offset).groupBy("split", "doc_id")
            .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("split", "doc_id"))


def document_keys(files: DataFrame, offset: int = LABEL_ID_OFFSET) -> DataFrame:
    """split, doc_id, label of the documents ``load_documents`` keeps, from paths only."""
    paths = _readable_paths(files, offset)
    n_paths = F.count(F.lit(1)).over(Window.partitionBy("split", "doc_id"))
    return (paths.withColumn("_n", n_paths).filter(F.col("_n") == 1)
            .select("split", "doc_id", "label"))


def duplicate_doc_ids(files: DataFrame, offset: int = LABEL_ID_OFFSET) -> DataFrame:
    """(split, doc_id) reached by two or more distinct readable, valid paths."""
    parsed = _readable_paths(files, offset)
    return (parsed.groupBy("split", "doc_id")
            .agg(F.count(F.lit(1)).alias("n_paths"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .filter(F.col("n_paths") > 1))


def duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def assert_unique(df: DataFrame, *keys: str, what: str = "table") -> None:
    """Fail when a key repeats; reports a bounded sample of offenders."""
    sample = duplicate_keys(df, *keys).limit(5).collect()
    if sample:
        raise ValueError(f"{what} repeats key {keys}: {[tuple(r) for r in sample]}")


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """Select, order and cast to ``schema``; absent columns become typed nulls."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def make_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Classifier examples: text_a the text, no text_b, label or -1 when unlabelled."""
    return docs.select(
        "split", "doc_id",
        F.col(text_col).alias("text_a"),
        F.lit(None).cast("string").alias("text_b"),
        F.coalesce(F.col("label"), F.lit(-1)).cast("int").alias("label"))


def drop_blank_text(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text has at least one visible character."""
    return df.filter(F.col(col).rlike(r"(?U)\S"))


def split_overlap(train: DataFrame, val: DataFrame, key: str) -> DataFrame:
    """Validation rows whose key also occurs in training."""
    return val.join(train.select(key).distinct(), key, "left_semi")


def invalid_features(df: DataFrame, length: int, cols: list[str]) -> DataFrame:
    """Rows where any feature array is null or not of the fixed length."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | (F.size(c) != length)
    return df.filter(cond)
