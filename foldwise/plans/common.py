"""Shared plan fragments: each named query composes these from the input tables.

Every function takes the session and the folder that holds the input tables
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import corpus, ordering, scores, text
from foldwise.operators.corpus import load_documents
from foldwise.sources.tables import read_table


def review_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_files")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Kept documents: split, doc_id, label, score, text, path, modified."""
    kept, _ = load_documents(review_files(spark, root))
    return kept


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return documents(spark, root).filter(F.col("split") == "train")


def document_keys(spark: SparkSession, root: str) -> DataFrame:
    """split, doc_id, label of the kept documents, without moving any text.

    Which version of a path wins never changes its keys, so the key set only
    needs the distinct readable, valid paths and the id-collision rule.
    """
    return corpus.document_keys(review_files(spark, root))


def folds(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, pos, fold, label for every labelled document."""
    lab = document_keys(spark, root).filter(F.col("split") == "train").select("doc_id", "label")
    return ordering.assign_folds(lab).select("doc_id", "pos", "fold", "label")


def cleaned(spark: SparkSession, root: str, unescape_first: bool = False) -> DataFrame:
    """split, doc_id, text with the corpus markup undone."""
    return text.clean_corpus(documents(spark, root), unescape_first=unescape_first)


def cleaned_with_folds(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned documents with label, fold and pos (null for unlabelled ones)."""
    docs = documents(spark, root).select("split", "doc_id", "label", "text")
    clean = text.clean_corpus(docs).join(docs.select("split", "doc_id", "label"), ["split", "doc_id"])
    f = folds(spark, root).select("doc_id", "fold", "pos").withColumn("split", F.lit("train"))
    return clean.join(f, ["split", "doc_id"], "left")


def token_table(spark: SparkSession, root: str) -> DataFrame:
    return text.token_table(cleaned(spark, root))


def level_one(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "level_one_scores")


def valid_scores(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = scores.validate_scores(level_one(spark, root), document_keys(spark, root))
    return valid


def out_of_fold(spark: SparkSession, root: str) -> DataFrame:
    return scores.out_of_fold(valid_scores(spark, root), document_keys(spark, root))


def level_two(spark: SparkSession, root: str) -> DataFrame:
    return scores.level_two_table(out_of_fold(spark, root))


def test_features(spark: SparkSession, root: str) -> DataFrame:
    return scores.average_test_folds(valid_scores(spark, root))


def labelled_val_scores(spark: SparkSession, root: str) -> DataFrame:
    """Valid validation scores joined to the labels."""
    lab = document_keys(spark, root).filter(F.col("split") == "train").select("doc_id", "label")
    return valid_scores(spark, root).filter(F.col("split") == "val").join(lab, "doc_id")


def distinct_val_logits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exported validation rows of labelled documents with finite logits."""
    lab = document_keys(spark, root).filter(F.col("split") == "train").select("doc_id", "label")
    rows = level_one(spark, root).dropDuplicates().filter(F.col("split") == "val")
    finite = ~F.exists("logits", lambda x: F.isnan(x))
    return rows.filter(finite).join(lab, "doc_id")



# SQL (DuckDB dialect) stating the same shared steps, used to check the jobs.
# Documents kept from the file listing.
DOCUMENTS_SQL_CTE = r"""
WITH parsed AS (
  SELECT path, text, modified,
         regexp_matches(path, '^train/(pos|neg)/([0-9]+)_([0-9]+)\.txt$') AS is_train,
         regexp_matches(path, '^test/([0-9]+)\.txt$') AS is_test
  FROM review_files
), ids AS (
  SELECT *,
    CASE WHEN is_train THEN TRY_CAST(regexp_extract(path, '^train/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 2) AS BIGINT)
         WHEN is_test THEN TRY_CAST(regexp_extract(path, '^test/([0-9]+)\.txt$', 1) AS BIGINT) END AS file_id,
    CASE WHEN is_train THEN TRY_CAST(regexp_extract(path, '^train/(pos|neg)/([0-9]+)_([0-9]+)\.txt$', 3) AS INTEGER) END AS score,
    CASE WHEN is_train THEN CASE WHEN regexp_extract(path, '^train/(pos|neg)/', 1) = 'pos' THEN 1 ELSE 0 END END AS label
  FROM parsed
), checked AS (
  SELECT *, COALESCE((is_train AND file_id IS NOT NULL AND score BETWEEN 1 AND 10)
                     OR (is_test AND file_id IS NOT NULL), false) AS valid
  FROM ids
), cand AS (
  SELECT path, text, modified, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split,
         file_id + COALESCE(label, 0) * 12500 AS doc_id, label, score
  FROM checked WHERE valid AND text IS NOT NULL
), latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, text DESC) = 1
), documents AS (
  SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY split, doc_id) = 1
)
"""

# Folds of the labelled documents (keyed-hash shuffle, five near-equal cuts).
FOLDS_SQL_CTE = DOCUMENTS_SQL_CTE + r"""
, shuffled AS (
  SELECT doc_id, label,
         CAST(('0x' || substr(md5('169169961:shuffle:' || CAST(doc_id AS VARCHAR)), 1, 8)) AS BIGINT)
           / 4294967296.0 AS u
  FROM documents WHERE split = 'train'
), positioned AS (
  SELECT doc_id, label, row_number() OVER (ORDER BY u, doc_id) - 1 AS pos, count(*) OVER () AS n
  FROM shuffled
), folds AS (
  SELECT doc_id, pos, CAST((pos * 5) // n AS INTEGER) AS fold, label FROM positioned
)
"""

# Valid level-one scores (distinct rows, checked, one row per key).  NaN is
# tested through its text form: DuckDB compares some NaN bit patterns as numbers.
VALID_SCORES_SQL_CTE = FOLDS_SQL_CTE + r"""
, dist AS (SELECT DISTINCT * FROM level_one_scores)
, tagged AS (
  SELECT d.*, (x.doc_id IS NOT NULL) AS known
  FROM dist d LEFT JOIN (SELECT split AS dsplit, doc_id FROM documents) x
    ON x.doc_id = d.doc_id
   AND x.dsplit = CASE d.split WHEN 'val' THEN 'train' WHEN 'test' THEN 'test' END
), passed AS (
  SELECT * FROM tagged
  WHERE NOT (CAST(probability AS VARCHAR) ILIKE '%nan%') AND probability >= 0 AND probability <= 1
    AND fold BETWEEN 0 AND 4 AND split IN ('val', 'test')
    AND model IN ('ulmfit', 'gpt', 'bert') AND known
), valid AS (
  SELECT model, fold, split, doc_id, probability,
         CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS category
  FROM passed QUALIFY count(*) OVER (PARTITION BY model, fold, split, doc_id) = 1
), oof AS (
  SELECT v.model, v.doc_id, v.fold, v.probability, d.label
  FROM valid v JOIN documents d ON d.split = 'train' AND d.doc_id = v.doc_id
  WHERE v.split = 'val'
  QUALIFY count(*) OVER (PARTITION BY v.model, v.doc_id) = 1
), level2 AS (
  SELECT doc_id, min(fold) AS fold, min(label) AS label,
         max(CASE WHEN model = 'ulmfit' THEN probability END) AS ulmfit,
         max(CASE WHEN model = 'gpt' THEN probability END) AS gpt,
         max(CASE WHEN model = 'bert' THEN probability END) AS bert
  FROM oof GROUP BY doc_id
  HAVING count(DISTINCT model) = 3 AND count(*) = 3 AND min(fold) = max(fold)
), test_avg AS (
  SELECT doc_id, model, avg(probability) AS p, count(*) AS nf
  FROM valid WHERE split = 'test' GROUP BY doc_id, model
), test_features AS (
  SELECT doc_id,
         max(CASE WHEN model = 'ulmfit' THEN p END) AS ulmfit,
         max(CASE WHEN model = 'gpt' THEN p END) AS gpt,
         max(CASE WHEN model = 'bert' THEN p END) AS bert,
         CAST(min(nf) AS INTEGER) AS n_folds
  FROM test_avg GROUP BY doc_id HAVING count(DISTINCT model) = 3
), val_labelled AS (
  SELECT v.*, d.label FROM valid v JOIN documents d ON d.split = 'train' AND d.doc_id = v.doc_id
  WHERE v.split = 'val'
)
"""
