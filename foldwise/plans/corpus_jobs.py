"""Corpus jobs: loading, ids, folds, batches, cleaning, sentences and tokens.

Each function takes the session and the folder of input tables and returns
the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import text as tx
from foldwise.operators import corpus, features, ordering, text
from foldwise.plans import common
from foldwise.session import materialize


def load_review_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Kept review files as documents: one row per (split, doc_id)."""
    return common.documents(spark, root)


def derive_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Parsed split, file id, label, rating and shifted id of every distinct path."""
    return corpus.derive_document_ids(common.review_files(spark, root))


def duplicate_doc_ids(spark: SparkSession, root: str) -> DataFrame:
    """Document ids that two or more readable, valid paths map to."""
    return corpus.duplicate_doc_ids(common.review_files(spark, root))


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible shuffle position and fold of every labelled document."""
    return common.folds(spark, root)


def kfold_membership(spark: SparkSession, root: str) -> DataFrame:
    """Training or validation role of every labelled document in all five folds."""
    return ordering.kfold_membership(common.folds(spark, root))


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """0-based positional id of each document within its split, by ascending doc_id."""
    docs = common.document_keys(spark, root).select("split", "doc_id")
    return ordering.number_rows(docs, ["doc_id"], within=["split"], out="row_no")


def clean_corpus(spark: SparkSession, root: str, unescape_first: bool = False) -> DataFrame:
    """Every document with the corpus markup rules applied, after decoding its references if asked to."""
    return common.cleaned(spark, root, unescape_first)


def compare_cleaning_orders(spark: SparkSession, root: str) -> DataFrame:
    """Tokens whose number in some document depends on when character references are decoded.

    Only texts with '&' can differ, so only those are cleaned twice. The others add to the totals.
    """
    docs = materialize(common.documents(spark, root).select("split", "doc_id", "text"))
    stored, escaped = F.col("text"), F.col("text").contains("&")

    def counted(clean: str, late: int, early: int) -> Column:
        return F.transform(tx.tokens(F.col(clean)), lambda t: F.struct(
            t.alias("token"), F.lit(late).alias("late"), F.lit(early).alias("early")))

    twice = docs.filter(escaped).select("split", "doc_id", tx.clean_markup(stored).alias("after"),
                                        tx.clean_markup(tx.html_unescape(stored)).alias("before"))
    tokens = twice.select("split", "doc_id", F.inline(F.concat(counted("after", 1, 0), counted("before", 0, 1))))
    per_doc = tokens.groupBy("split", "doc_id", "token").agg(F.sum("late").alias("late"), F.sum("early").alias("early"))
    others = text.token_table(text.clean_corpus(docs.filter(~escaped))).groupBy("token").agg(F.count(F.lit(1)).alias("late"))
    rows = per_doc.drop("split", "doc_id").unionByName(others.withColumn("early", F.col("late")))
    return rows.groupBy("token").agg(F.sum("late").alias("n_late"), F.sum("early").alias("n_early"),
                                     F.count(F.when(F.col("late") != F.col("early"), 1)).alias("n_docs")).filter("n_docs > 0")


def classifier_examples(spark: SparkSession, root: str) -> DataFrame:
    """Example rows: cleaned text, no second text, label or -1."""
    docs = common.documents(spark, root).select("split", "doc_id", "label", "text")
    clean = text.clean_corpus(docs).join(docs.select("split", "doc_id", "label"), ["split", "doc_id"])
    return corpus.make_examples(clean)


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Scoring batches of 64 over each fold's validation documents in shuffled order."""
    return ordering.assign_batches(common.folds(spark, root), size=64)


def epoch_shards(spark: SparkSession, root: str) -> DataFrame:
    """Fold 0's training documents reshuffled per epoch (3) and dealt to 4 workers."""
    train = common.folds(spark, root).filter(F.col("fold") != 0).select("doc_id")
    return ordering.epoch_shards(train, epochs=3, workers=4, seed=42)


def head_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, the first training documents in shuffled order, as many as validate."""
    return ordering.head_sample(common.folds(spark, root))


def _other_fold_matches(docs: DataFrame, key: str, kind: str) -> DataFrame:
    """Rows whose ``key`` value also occurs in another fold, with that count."""
    per_fold = docs.groupBy(key, "fold").agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_fold.groupBy(key).agg(
        F.sum("_c").alias("_t"),
        F.map_from_entries(F.collect_list(F.struct("fold", "_c"))).alias("_by"))
    n_train = (F.col("_t") - F.element_at("_by", F.col("fold"))).cast("long")
    return (docs.join(per_key, key).withColumn("n_train", n_train)
            .filter(F.col("n_train") > 0)
            .select("fold", "doc_id", F.lit(kind).alias("kind"), "n_train"))


def fold_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Validation documents whose id or exact text also occurs in the fold's training set."""
    f = common.folds(spark, root).select("doc_id", "fold")
    # Texts are compared through their SHA-256, so only 64 characters per
    # document travel through the shuffles.
    docs = (common.labelled(spark, root).select("doc_id", F.sha2("text", 256).alias("_text_key"))
            .join(f, "doc_id"))
    by_id = _other_fold_matches(f.withColumn("_id", F.col("doc_id")), "_id", "id")
    by_text = _other_fold_matches(docs, "_text_key", "text")
    return by_id.unionByName(by_text)


def soft_ordinal_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled review's rating spread over six ordinal classes."""
    lab = common.labelled(spark, root).select("doc_id", "score")
    return features.soft_ordinal_labels(lab).select("doc_id", "score", "y", "weights")


def standardize_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned documents with punctuation runs padded and white space normalized."""
    return text.standardize_text(common.cleaned(spark, root))


def repair_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned documents with mojibake, quotes, line ends, controls and form repaired."""
    return text.repair_text(common.cleaned(spark, root))


def sentence_table(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed sentences of every cleaned document with their order."""
    return text.sentence_table(common.cleaned(spark, root))


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word and punctuation tokens of every cleaned document."""
    return common.token_table(spark, root)


# SQL (DuckDB dialect) stating what these jobs return, used to check them.
LOAD_REVIEW_CORPUS_SQL = common.DOCUMENTS_SQL_CTE + """
SELECT split, doc_id, CAST(label AS INTEGER) AS label, CAST(score AS INTEGER) AS score, text, path, modified
FROM documents
"""

DERIVE_DOCUMENT_IDS_SQL = common.DOCUMENTS_SQL_CTE + """
SELECT DISTINCT path, valid,
       CASE WHEN valid THEN CASE WHEN is_train THEN 'train' ELSE 'test' END END AS split,
       CASE WHEN valid THEN file_id END AS file_id,
       CASE WHEN valid THEN CAST(label AS INTEGER) END AS label,
       CASE WHEN valid THEN CAST(score AS INTEGER) END AS score,
       CASE WHEN valid THEN file_id + COALESCE(label, 0) * 12500 END AS doc_id
FROM checked
"""

DUPLICATE_DOC_IDS_SQL = common.DOCUMENTS_SQL_CTE + """
, readable AS (
  SELECT DISTINCT path, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split,
         file_id + COALESCE(label, 0) * 12500 AS doc_id
  FROM checked WHERE valid AND text IS NOT NULL
)
SELECT split, doc_id, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM readable GROUP BY split, doc_id HAVING count(*) > 1
"""

ASSIGN_FOLDS_SQL = common.FOLDS_SQL_CTE + """
SELECT doc_id, pos, fold, CAST(label AS INTEGER) AS label FROM folds
"""

KFOLD_MEMBERSHIP_SQL = common.FOLDS_SQL_CTE + """
SELECT CAST(f.f AS INTEGER) AS fold, doc_id, CASE WHEN folds.fold = f.f THEN 'val' ELSE 'train' END AS role
FROM folds CROSS JOIN (SELECT range AS f FROM range(5)) f
"""

NUMBER_ROWS_SQL = common.DOCUMENTS_SQL_CTE + """
SELECT split, doc_id, row_number() OVER (PARTITION BY split ORDER BY doc_id) - 1 AS row_no FROM documents
"""

ASSIGN_BATCHES_SQL = common.FOLDS_SQL_CTE + """
, ranked AS (
  SELECT fold, doc_id, row_number() OVER (PARTITION BY fold ORDER BY pos) - 1 AS i,
         count(*) OVER (PARTITION BY fold) AS nf
  FROM folds
)
SELECT fold, doc_id, CAST(i // 64 AS BIGINT) AS batch_no,
       CAST(least(64, nf - (i // 64) * 64) AS BIGINT) AS batch_rows
FROM ranked
"""

EPOCH_SHARDS_SQL = common.FOLDS_SQL_CTE + """
, draws AS (
  SELECT e.e AS epoch, doc_id,
         CAST(('0x' || substr(md5('42:epoch' || CAST(e.e AS VARCHAR) || ':' || CAST(doc_id AS VARCHAR)), 1, 8)) AS BIGINT)
           / 4294967296.0 AS u
  FROM folds CROSS JOIN (SELECT range AS e FROM range(3)) e
  WHERE fold <> 0
), ranked AS (
  SELECT epoch, doc_id, row_number() OVER (PARTITION BY epoch ORDER BY u, doc_id) - 1 AS pos FROM draws
)
SELECT CAST(epoch AS INTEGER) AS epoch, doc_id, pos, CAST(pos % 4 AS INTEGER) AS shard FROM ranked
"""

HEAD_SAMPLE_SQL = common.FOLDS_SQL_CTE + """
, sizes AS (SELECT fold AS f, count(*) AS nf FROM folds GROUP BY fold)
, ranked AS (
  SELECT s.f, s.nf, d.doc_id, d.pos, row_number() OVER (PARTITION BY s.f ORDER BY d.pos) - 1 AS r
  FROM sizes s JOIN folds d ON d.fold <> s.f
)
SELECT CAST(f AS INTEGER) AS fold, doc_id, pos FROM ranked WHERE r < nf
"""

SOFT_ORDINAL_LABELS_SQL = common.DOCUMENTS_SQL_CTE + """
, ys AS (SELECT doc_id, CAST(score AS INTEGER) AS score, (score - 1) * 5.0 / 9.0 AS y
         FROM documents WHERE split = 'train')
SELECT doc_id, score, CAST(y AS DOUBLE) AS y,
       [greatest(0.0, 1.0 - abs(y - i)) FOR i IN range(6)]::DOUBLE[] AS weights
FROM ys
"""


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected file rows of a corpus load, counted by reason and by the folder they came from."""
    _, rejected = corpus.load_documents(common.review_files(spark, root))
    folder = F.regexp_extract("path", r"^([^/]*(?:/(?:pos|neg|unsup))?)/", 1)
    return (rejected.groupBy("reason", folder.alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("path").alias("n_paths")))

QUARANTINE_REPORT_SQL = common.DOCUMENTS_SQL_CTE + r"""
, rejected AS (
  SELECT path, 'bad_path' AS reason FROM checked WHERE NOT valid
  UNION ALL SELECT path, 'unreadable' FROM checked WHERE valid AND text IS NULL
  UNION ALL SELECT path, 'duplicate_id' FROM latest QUALIFY count(*) OVER (PARTITION BY split, doc_id) > 1
)
SELECT reason, regexp_extract(path, '^([^/]*(?:/(?:pos|neg|unsup))?)/', 1) AS folder,
       count(*) AS n_rows, count(DISTINCT path) AS n_paths
FROM rejected GROUP BY ALL
"""


def fold_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: documents, positives, the positive rate and its gap to the corpus rate."""
    from pyspark.sql import Window
    folds = common.folds(spark, root)
    per = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n_docs"),
                                    F.sum(F.col("label").cast("long")).alias("n_positive"))
    everything = Window.partitionBy()
    corpus_rate = F.sum("n_positive").over(everything) / F.sum("n_docs").over(everything)
    rate = F.col("n_positive") / F.col("n_docs")
    return per.select(F.col("fold").cast("int"), "n_docs", "n_positive", rate.alias("positive_rate"),
                      (rate - corpus_rate).alias("rate_gap"))


FOLD_LABEL_BALANCE_SQL = common.FOLDS_SQL_CTE + """
, per AS (SELECT fold, count(*) AS n_docs, CAST(sum(label) AS BIGINT) AS n_positive FROM folds GROUP BY fold)
SELECT fold, n_docs, n_positive, n_positive / n_docs AS positive_rate,
       n_positive / n_docs - (sum(n_positive) OVER () / sum(n_docs) OVER ()) AS rate_gap
FROM per
"""
