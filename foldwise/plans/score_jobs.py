"""Level-one score jobs: publishing, coverage, reports, blends and submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.mathfn import argmax_class, threshold_class
from foldwise.operators import calibration, metrics, scores
from foldwise.plans import common


def publish_level_one_scores(spark: SparkSession, root: str) -> DataFrame:
    """Valid exported scores, one row per (model, fold, split, doc_id), with category."""
    return common.valid_scores(spark, root)


def score_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and split: expected, delivered, valid, missing, repeated, NaN and unknown rows."""
    docs = common.document_keys(spark, root)
    raw = common.level_one(spark, root)
    valid, _ = scores.validate_scores(raw, docs)
    return scores.coverage(raw, valid, docs)


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """One validation probability per scorer and labelled document, with the label."""
    return common.out_of_fold(spark, root)


def level_two_table(spark: SparkSession, root: str) -> DataFrame:
    """The stacker's training table: three out-of-fold probabilities and the label."""
    return common.level_two(spark, root)


def average_test_folds(spark: SparkSession, root: str) -> DataFrame:
    """The stacker's test features: each scorer's mean over its fold models."""
    return common.test_features(spark, root)


def logits_to_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities recomputed from raw logits under the sigmoid and softmax links."""
    rows = common.level_one(spark, root).dropDuplicates()
    z = F.element_at("logits", -1)
    l0, l1 = F.element_at("logits", 1), F.element_at("logits", 2)
    p_soft = F.when(F.size("logits") == 2, F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1)))
    return rows.select("model", "fold", "split", "doc_id",
                       (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("p_sigmoid"),
                       p_soft.alias("p_softmax"))


def predict_class(spark: SparkSession, root: str) -> DataFrame:
    """Classes by the strict 0.5 threshold and by the argmax of the logits."""
    rows = common.level_one(spark, root).dropDuplicates()
    arg = F.when(F.size("logits") >= 2, argmax_class(F.col("logits")))
    return rows.select("model", "fold", "split", "doc_id",
                       threshold_class(F.col("probability")).alias("class_threshold"),
                       arg.cast("int").alias("class_argmax"))


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and log loss of each scorer per validation fold."""
    rows = common.labelled_val_scores(spark, root)
    return metrics.accuracy_and_loss(rows, ["model", "fold"]).select(
        "model", F.col("fold").cast("int"), "n", "n_correct", "accuracy", "log_loss")


def level_one_cv_report(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated accuracy, log loss and per-class scores of each scorer."""
    return metrics.cv_report(common.labelled_val_scores(spark, root), ["model"])


def classification_report_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per scorer and fold, with averages."""
    rep = metrics.classification_report(common.labelled_val_scores(spark, root), ["model", "fold"])
    return rep.select("model", F.col("fold").cast("int"), "class_name", "precision", "recall", "f1", "support")


def accuracy_from_logits(spark: SparkSession, root: str) -> DataFrame:
    """Validation accuracy from raw logits, as a count and a percentage."""
    rows = metrics.logit_rows(common.distinct_val_logits(spark, root))
    ok = (F.col("pred") == F.col("label")).cast("long")
    agg = rows.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum(ok).alias("n_correct"))
    return agg.select("model", F.col("fold").cast("int"), "n", "n_correct",
                      (F.lit(100.0) * F.col("n_correct") / F.col("n")).alias("accuracy_pct"))


def loss_from_logits(spark: SparkSession, root: str) -> DataFrame:
    """Validation cross-entropy from raw logits per scorer and fold."""
    rows = metrics.logit_rows(common.distinct_val_logits(spark, root))
    return rows.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss")) \
        .select("model", F.col("fold").cast("int"), "n", "loss")


def multilabel_fbeta(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-row F2 of the thresholded out-of-fold probabilities, per fold and overall."""
    l2 = common.level_two(spark, root)
    per_fold = metrics.multilabel_fbeta(l2, scores.MODELS, ["fold"])
    overall = metrics.multilabel_fbeta(l2, scores.MODELS, []).withColumn("fold", F.lit(None).cast("int"))
    return per_fold.unionByName(overall).select(F.col("fold").cast("int"), "n", "fbeta")


def blend_cv_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and log loss of the mean and weighted blends per fold and overall."""
    rows = scores.blend_cv_rows(common.level_two(spark, root))
    correct = ((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double")
    loss = scores.row_log_loss()
    agg = rows.withColumns({"_ok": correct, "_loss": loss}).rollup("blend", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_ok").alias("accuracy"), F.avg("_loss").alias("log_loss"),
        F.grouping("blend").alias("_g"))
    return agg.filter("_g = 0").select("blend", F.col("fold").cast("int"), "n", "accuracy", "log_loss")


def calibrate_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Test probabilities corrected so that 0.8 means eight positive reviews in ten, and their mean."""
    rows = calibration.calibrate(common.test_features(spark, root), common.out_of_fold(spark, root))
    return scores.blend(rows).select("doc_id", *scores.MODELS, "blend")


def compare_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of scorers and blends: how their accuracy differs, and how likely luck explains it."""
    rows = common.level_two(spark, root)
    rows = scores.blend(rows).withColumnRenamed("blend", "mean")
    rows = scores.blend(rows, scores.BLEND_WEIGHTS).withColumnRenamed("blend", "weighted")
    return calibration.compare_accuracy(rows, [*scores.MODELS, "mean", "weighted"])


def mean_blend_submission(spark: SparkSession, root: str) -> DataFrame:
    """Submission rows: the plain mean of the three scorers' test probabilities."""
    return scores.submission(scores.blend(common.test_features(spark, root)))


def weighted_blend_submission(spark: SparkSession, root: str) -> DataFrame:
    """Submission rows: weights bert 2, ulmfit 3, gpt 2, matched by model name."""
    weights = scores.check_weight_list(list(scores.BLEND_WEIGHTS.items()), scores.MODELS)
    return scores.submission(scores.blend(common.test_features(spark, root), weights))


# SQL (DuckDB dialect) stating what these jobs return, used to check them.
PUBLISH_LEVEL_ONE_SCORES_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT model, fold, split, doc_id, probability, category FROM valid
"""

OUT_OF_FOLD_SCORES_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT model, doc_id, fold, probability, CAST(label AS INTEGER) AS label FROM oof
"""

LEVEL_TWO_TABLE_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT doc_id, fold, CAST(label AS INTEGER) AS label, ulmfit, gpt, bert FROM level2
"""

AVERAGE_TEST_FOLDS_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT doc_id, ulmfit, gpt, bert, n_folds FROM test_features
"""

SCORE_COVERAGE_CHECK_SQL = common.VALID_SCORES_SQL_CTE + """
, frame AS (
  SELECT m.model, s.split FROM (VALUES ('ulmfit'), ('gpt'), ('bert')) m(model)
  CROSS JOIN (VALUES ('val'), ('test')) s(split)
), raw AS (
  SELECT r.*, (x.doc_id IS NOT NULL) AS known
  FROM level_one_scores r LEFT JOIN (SELECT split AS dsplit, doc_id FROM documents) x
    ON x.doc_id = r.doc_id
   AND x.dsplit = CASE r.split WHEN 'val' THEN 'train' WHEN 'test' THEN 'test' END
), raw_stats AS (
  SELECT model, split, count(*) AS n_rows, sum(CASE WHEN (CAST(probability AS VARCHAR) ILIKE '%nan%') THEN 1 ELSE 0 END) AS n_nan,
         sum(CASE WHEN known THEN 0 ELSE 1 END) AS n_unknown
  FROM raw GROUP BY model, split
), rep AS (
  SELECT model, split, count(*) AS n_repeated FROM (
    SELECT model, fold, split, doc_id FROM level_one_scores GROUP BY ALL HAVING count(*) > 1)
  GROUP BY model, split
), nvalid AS (SELECT model, split, count(*) AS n_valid FROM valid GROUP BY model, split)
, expected AS (
  SELECT f.model, f.split,
         CASE WHEN f.split = 'val' THEN (SELECT count(*) FROM documents WHERE split = 'train')
              ELSE 5 * (SELECT count(*) FROM documents WHERE split = 'test') END AS n_expected
  FROM frame f
), miss_val AS (
  SELECT m.model, 'val' AS split, count(*) AS n_missing
  FROM documents d CROSS JOIN (VALUES ('ulmfit'), ('gpt'), ('bert')) m(model)
  WHERE d.split = 'train' AND NOT EXISTS (
    SELECT 1 FROM valid v WHERE v.split = 'val' AND v.model = m.model AND v.doc_id = d.doc_id)
  GROUP BY m.model
), miss_test AS (
  SELECT m.model, 'test' AS split, count(*) AS n_missing
  FROM documents d CROSS JOIN (VALUES ('ulmfit'), ('gpt'), ('bert')) m(model) CROSS JOIN range(5) f(fold)
  WHERE d.split = 'test' AND NOT EXISTS (
    SELECT 1 FROM valid v WHERE v.split = 'test' AND v.model = m.model AND v.doc_id = d.doc_id AND v.fold = f.fold)
  GROUP BY m.model
), missing AS (SELECT * FROM miss_val UNION ALL SELECT * FROM miss_test)
SELECT e.model, e.split, CAST(e.n_expected AS BIGINT) AS n_expected,
       CAST(COALESCE(r.n_rows, 0) AS BIGINT) AS n_rows, CAST(COALESCE(v.n_valid, 0) AS BIGINT) AS n_valid,
       CAST(COALESCE(mi.n_missing, 0) AS BIGINT) AS n_missing, CAST(COALESCE(rp.n_repeated, 0) AS BIGINT) AS n_repeated,
       CAST(COALESCE(r.n_nan, 0) AS BIGINT) AS n_nan, CAST(COALESCE(r.n_unknown, 0) AS BIGINT) AS n_unknown
FROM expected e
LEFT JOIN raw_stats r USING (model, split) LEFT JOIN nvalid v USING (model, split)
LEFT JOIN missing mi USING (model, split) LEFT JOIN rep rp USING (model, split)
"""

_LOG_LOSS_SQL = ("-(label * greatest(ln(probability), -100) + (1 - label) * "
                 "greatest(ln(1 - probability), -100))")

FOLD_METRICS_SQL = common.VALID_SCORES_SQL_CTE + f"""
SELECT model, fold, count(*) AS n, sum(CASE WHEN category = label THEN 1 ELSE 0 END) AS n_correct,
       avg(CASE WHEN category = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN probability = 0 OR probability = 1 THEN
             CASE WHEN probability = label THEN 0.0 ELSE 100.0 END
           ELSE {_LOG_LOSS_SQL} END) AS log_loss
FROM val_labelled GROUP BY model, fold
"""

_CLASS_COUNTS_SQL = """
  SELECT {keys}, c, count(*) AS n, count(*) FILTER (label = c) AS support,
         coalesce(count(*) FILTER (category = c AND label = c) / nullif(count(*) FILTER (category = c), 0), 0) AS precision,
         coalesce(count(*) FILTER (category = c AND label = c) / nullif(count(*) FILTER (label = c), 0), 0) AS recall
  FROM val_labelled, (VALUES (0), (1)) classes(c) GROUP BY {keys}, c
"""
_F1_SQL = "CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END"

LEVEL_ONE_CV_REPORT_SQL = common.VALID_SCORES_SQL_CTE + f"""
, counts AS ({_CLASS_COUNTS_SQL.format(keys="model")}), scored AS (SELECT *, {_F1_SQL} AS f1 FROM counts)
, overall AS (
  SELECT model, avg(CASE WHEN category = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(CASE WHEN probability IN (0, 1) THEN CASE WHEN probability = label THEN 0.0 ELSE 100.0 END
             ELSE {_LOG_LOSS_SQL} END) AS log_loss
  FROM val_labelled GROUP BY model
)
SELECT model, a.n, accuracy, log_loss, a.precision AS precision_0, a.recall AS recall_0, a.f1 AS f1_0,
       b.precision AS precision_1, b.recall AS recall_1, b.f1 AS f1_1, (a.f1 + b.f1) / 2 AS macro_f1
FROM overall JOIN scored a USING (model) JOIN scored b USING (model) WHERE a.c = 0 AND b.c = 1
"""

CLASSIFICATION_REPORT_BY_FOLD_SQL = common.VALID_SCORES_SQL_CTE + f"""
, counts AS ({_CLASS_COUNTS_SQL.format(keys="model, fold")}), scored AS (SELECT *, {_F1_SQL} AS f1 FROM counts)
SELECT model, fold, CAST(c AS VARCHAR) AS class_name, precision, recall, f1, support FROM scored
UNION ALL
SELECT model, fold, 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM scored GROUP BY model, fold
UNION ALL
SELECT model, fold, 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
       sum(f1 * support) / max(n), max(n) FROM scored GROUP BY model, fold
"""

BLEND_CV_REPORT_SQL = common.VALID_SCORES_SQL_CTE + f"""
, blends AS (
  SELECT 'mean' AS blend, fold, label, (ulmfit + gpt + bert) / 3 AS probability FROM level2
  UNION ALL SELECT 'weighted', fold, label, (2 * bert + 3 * ulmfit + 2 * gpt) / 7 FROM level2
)
SELECT blend, fold, count(*) AS n, avg(CASE WHEN (probability > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN probability IN (0, 1) THEN CASE WHEN probability = label THEN 0.0 ELSE 100.0 END
           ELSE {_LOG_LOSS_SQL} END) AS log_loss
FROM blends GROUP BY GROUPING SETS ((blend, fold), (blend))
"""

LOGITS_TO_PROBABILITY_SQL = """
SELECT model, fold, split, doc_id, 1.0 / (1.0 + exp(-logits[len(logits)])) AS p_sigmoid,
       CASE WHEN len(logits) = 2 THEN 1.0 / (1.0 + exp(logits[1] - logits[2])) END AS p_softmax
FROM (SELECT DISTINCT * FROM level_one_scores)
"""

PREDICT_CLASS_SQL = """
SELECT model, fold, split, doc_id,
       CASE WHEN (CAST(probability AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS class_threshold,
       CASE WHEN len(logits) < 2 OR isnan(logits[1]) OR isnan(logits[2]) THEN NULL
            WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS class_argmax
FROM (SELECT DISTINCT * FROM level_one_scores)
"""

_VAL_LOGITS_SQL = common.DOCUMENTS_SQL_CTE + """
, rows AS (
  SELECT s.*, d.label FROM (SELECT DISTINCT * FROM level_one_scores) s
  JOIN documents d ON d.split = 'train' AND d.doc_id = s.doc_id
  WHERE s.split = 'val' AND NOT list_bool_or([isnan(x) for x in s.logits])
)
"""

ACCURACY_FROM_LOGITS_SQL = _VAL_LOGITS_SQL + """
, pred AS (
  SELECT model, fold, label,
         CASE WHEN len(logits) = 1 THEN CASE WHEN logits[1] > 0 THEN 1 ELSE 0 END
              ELSE CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END END AS p
  FROM rows
)
SELECT model, fold, count(*) AS n, sum(CASE WHEN p = label THEN 1 ELSE 0 END) AS n_correct,
       100.0 * sum(CASE WHEN p = label THEN 1 ELSE 0 END) / count(*) AS accuracy_pct
FROM pred GROUP BY model, fold
"""

LOSS_FROM_LOGITS_SQL = _VAL_LOGITS_SQL + """
SELECT model, fold, count(*) AS n, avg(CASE
         WHEN len(logits) = 1 THEN greatest(logits[1], 0) - logits[1] * label + ln(1 + exp(-abs(logits[1])))
         ELSE ln(exp(logits[1]) + exp(logits[2])) - logits[label + 1] END) AS loss
FROM rows GROUP BY model, fold
"""

MEAN_BLEND_SUBMISSION_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT doc_id AS Id, CASE WHEN (ulmfit + gpt + bert) / 3.0 > 0.5 THEN 1 ELSE 0 END AS Category
FROM test_features
"""

WEIGHTED_BLEND_SUBMISSION_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT doc_id AS Id, CASE WHEN (ulmfit * 3.0 + gpt * 2.0 + bert * 2.0) / 7.0 > 0.5 THEN 1 ELSE 0 END AS Category
FROM test_features
"""

MULTILABEL_FBETA_SQL = common.VALID_SCORES_SQL_CTE + """
, rows AS (
  SELECT fold,
         (CASE WHEN ulmfit > 0.2 THEN 1.0 ELSE 0.0 END) AS a, (CASE WHEN gpt > 0.2 THEN 1.0 ELSE 0.0 END) AS b,
         (CASE WHEN bert > 0.2 THEN 1.0 ELSE 0.0 END) AS c, CAST(label AS DOUBLE) AS y
  FROM level2
), scored AS (
  SELECT fold, (a * y + b * y + c * y) AS tp, (a + b + c) AS np, 3 * y AS nt FROM rows
), f AS (
  SELECT fold, tp / (np + 1e-9) AS prec, tp / (nt + 1e-9) AS rec FROM scored
), fb AS (SELECT fold, 5 * prec * rec / (4 * prec + rec + 1e-9) AS f FROM f)
SELECT CAST(fold AS INTEGER) AS fold, count(*) AS n, avg(f) AS fbeta FROM fb GROUP BY fold
UNION ALL
SELECT CAST(NULL AS INTEGER) AS fold, count(*) AS n, avg(f) AS fbeta FROM fb
"""


def blend_weight_search(spark: SparkSession, root: str, grid=(1, 2, 3)) -> DataFrame:
    """Out-of-fold accuracy and log loss of every weighted blend on a small weight grid.

    Each level-two row is expanded once per weight triple (a fixed grid), so
    all candidates are scored in one aggregation; the mean and the fixed
    submission weights are points of the grid.
    """
    l2 = common.level_two(spark, root)
    triples = [(u, g, b) for u in grid for g in grid for b in grid]
    combos = F.array(*[F.struct(F.lit(u).alias("w_ulmfit"), F.lit(g).alias("w_gpt"), F.lit(b).alias("w_bert"))
                       for u, g, b in triples])
    rows = l2.select("fold", "label", "ulmfit", "gpt", "bert", F.explode(combos).alias("w")).select(
        "fold", "label", "w.*", ((F.col("ulmfit") * F.col("w_ulmfit") + F.col("gpt") * F.col("w_gpt")
                                  + F.col("bert") * F.col("w_bert"))
                                 / (F.col("w_ulmfit") + F.col("w_gpt") + F.col("w_bert"))).alias("probability"))
    correct = ((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double")
    return (rows.withColumns({"_ok": correct, "_loss": scores.row_log_loss()})
            .groupBy("w_ulmfit", "w_gpt", "w_bert")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_ok").alias("accuracy"), F.avg("_loss").alias("log_loss")))

BLEND_WEIGHT_SEARCH_SQL = common.VALID_SCORES_SQL_CTE + f"""
, grid AS (
  SELECT u.w AS w_ulmfit, g.w AS w_gpt, b.w AS w_bert
  FROM (VALUES (1), (2), (3)) u(w), (VALUES (1), (2), (3)) g(w), (VALUES (1), (2), (3)) b(w)
), rows AS (
  SELECT label, w_ulmfit, w_gpt, w_bert,
         (ulmfit * w_ulmfit + gpt * w_gpt + bert * w_bert) / (w_ulmfit + w_gpt + w_bert) AS probability
  FROM level2 CROSS JOIN grid
)
SELECT w_ulmfit, w_gpt, w_bert, count(*) AS n,
       avg(CASE WHEN (CASE WHEN probability > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN probability = 0 OR probability = 1 THEN
             CASE WHEN probability = label THEN 0.0 ELSE 100.0 END
           ELSE {_LOG_LOSS_SQL} END) AS log_loss
FROM rows GROUP BY w_ulmfit, w_gpt, w_bert
"""


def fold_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and test document: how many fold models vote positive, and the share
    that agrees with the majority, to flag unstable predictions before submission."""
    test = common.valid_scores(spark, root).filter(F.col("split") == "test")
    agg = test.groupBy("model", "doc_id").agg(F.count(F.lit(1)).alias("n_folds"),
                                             F.sum("category").cast("long").alias("n_positive"))
    majority = F.greatest(F.col("n_positive"), F.col("n_folds") - F.col("n_positive"))
    return agg.select("model", "doc_id", "n_folds", "n_positive",
                      (majority.cast("double") / F.col("n_folds")).alias("agreement"))


FOLD_MODEL_AGREEMENT_SQL = common.VALID_SCORES_SQL_CTE + """
SELECT model, doc_id, count(*) AS n_folds, CAST(sum(category) AS BIGINT) AS n_positive,
       CAST(greatest(sum(category), count(*) - sum(category)) AS DOUBLE) / count(*) AS agreement
FROM valid WHERE split = 'test' GROUP BY model, doc_id
"""

COMPARE_SCORERS_SQL = common.VALID_SCORES_SQL_CTE + """
, contenders AS (
  SELECT doc_id, label, unnest([1, 2, 3, 4, 5]) AS place, unnest(['ulmfit', 'gpt', 'bert', 'mean', 'weighted']) AS name,
         unnest([ulmfit, gpt, bert, (ulmfit + gpt + bert) / 3, (2 * bert + 3 * ulmfit + 2 * gpt) / 7]) AS p
  FROM level2
), judged AS (SELECT doc_id, place, name, (p > 0.5) = (label = 1) AS ok FROM contenders),
pairs AS (
  SELECT a.name AS first, b.name AS second, count(*) AS n_docs, count(*) FILTER (a.ok AND NOT b.ok) AS only_first,
         count(*) FILTER (b.ok AND NOT a.ok) AS only_second
  FROM judged a JOIN judged b ON a.doc_id = b.doc_id AND a.place < b.place GROUP BY a.name, b.name
), tails AS (
  SELECT *, only_first + only_second AS m,
         list_sum([exp(lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1) - m * ln(2))
                   for i in range(0, least(only_first, only_second) + 1)]) AS tail
  FROM pairs
)
SELECT first, second, n_docs, only_first, only_second, (only_second - only_first) / n_docs AS gain,
       CASE WHEN only_first = only_second THEN 1.0 WHEN 2 * tail < 1e-9 THEN 0.0 ELSE least(1.0, 2 * tail) END AS p_value
FROM tails
"""
