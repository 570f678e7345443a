"""Level-one scores: validation, coverage, out-of-fold alignment and blends.

External scorers export one probability (and raw logits) per model, fold,
split and document.  Everything here aligns predictions by ``doc_id`` (never
by row order) and rejects what cannot be trusted instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.mathfn import clipped_log_loss

# The three level-one scorers, in the order their columns are laid out.
MODELS = ["ulmfit", "gpt", "bert"]
SPLITS = ["val", "test"]
N_FOLDS = 5
# Blend weights matched by model name.
BLEND_WEIGHTS = {"bert": 2.0, "ulmfit": 3.0, "gpt": 2.0}

SCORE_KEY = ["model", "fold", "split", "doc_id"]


def document_split(split_col: str = "split"):
    """Corpus split a score split refers to: 'val' needs a labelled document."""
    return (F.when(F.col(split_col) == "val", F.lit("train"))
            .when(F.col(split_col) == "test", F.lit("test")))


def _with_known_doc(scores: DataFrame, docs: DataFrame) -> DataFrame:
    known = docs.select(F.col("split").alias("_dsplit"), "doc_id").withColumn("_known", F.lit(True))
    tagged = scores.withColumn("_dsplit", document_split())
    return (tagged.join(known, ["_dsplit", "doc_id"], "left")
            .withColumn("_known", F.coalesce("_known", F.lit(False))).drop("_dsplit"))


def validate_scores(scores: DataFrame, docs: DataFrame, models=tuple(MODELS),
                    k: int = N_FOLDS) -> tuple[DataFrame, DataFrame]:
    """Valid scores (one row per key, with ``category``) and rejected rows with a reason."""
    distinct = scores.dropDuplicates()
    tagged = _with_known_doc(distinct, docs)
    p = F.col("probability")
    reason = (F.when(F.isnan(p) | (p < 0) | (p > 1) | p.isNull(), F.lit("bad_probability"))
              .when(~F.col("fold").between(0, k - 1) | F.col("fold").isNull(), F.lit("bad_fold"))
              .when(~F.col("split").isin(*SPLITS) | F.col("split").isNull(), F.lit("bad_split"))
              .when(~F.col("model").isin(*models) | F.col("model").isNull(), F.lit("bad_model"))
              .when(~F.col("_known"), F.lit("unknown_document")))
    early = tagged.withColumn("reason", reason).drop("_known")
    passed = early.filter(F.col("reason").isNull()).drop("reason")
    n_key = F.count(F.lit(1)).over(Window.partitionBy(*SCORE_KEY))
    counted = passed.withColumn("_n", n_key)
    valid = (counted.filter(F.col("_n") == 1)
             .select(*SCORE_KEY, "probability",
                     (F.col("probability") > 0.5).cast("int").alias("category")))
    conflict = counted.filter(F.col("_n") > 1).drop("_n").withColumn("reason", F.lit("conflicting_rows"))
    rejected = early.filter(F.col("reason").isNotNull()).unionByName(conflict)
    return valid, rejected


def coverage(scores: DataFrame, valid: DataFrame, docs: DataFrame, models=tuple(MODELS),
             k: int = N_FOLDS) -> DataFrame:
    """Per model and split: how the exports fall short of full coverage."""
    spark = scores.sparkSession
    frame = spark.createDataFrame([(m, s) for m in models for s in SPLITS], "model string, split string")
    n_lab = docs.filter(F.col("split") == "train").count()
    n_unl = docs.filter(F.col("split") == "test").count()
    expected = frame.withColumn(
        "n_expected", F.when(F.col("split") == "val", F.lit(n_lab)).otherwise(F.lit(k * n_unl)).cast("long"))
    raw = _with_known_doc(scores, docs)
    raw_stats = raw.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.isnan("probability").cast("long")).alias("n_nan"),
        F.sum((~F.col("_known")).cast("long")).alias("n_unknown"))
    repeated = (scores.groupBy(*SCORE_KEY).agg(F.count(F.lit(1)).alias("_c"))
                .filter(F.col("_c") > 1).groupBy("model", "split").agg(F.count(F.lit(1)).alias("n_repeated")))
    n_valid = valid.groupBy("model", "split").agg(F.count(F.lit(1)).alias("n_valid"))
    model_arr = F.array(*[F.lit(m) for m in models])
    lab = docs.filter(F.col("split") == "train").select("doc_id", F.explode(model_arr).alias("model"))
    miss_val = (lab.join(valid.filter(F.col("split") == "val").select("model", "doc_id"),
                         ["model", "doc_id"], "left_anti")
                .groupBy("model").agg(F.count(F.lit(1)).alias("_m")).withColumn("split", F.lit("val")))
    unl = (docs.filter(F.col("split") == "test")
           .select("doc_id", F.explode(model_arr).alias("model"))
           .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))))
    miss_test = (unl.join(valid.filter(F.col("split") == "test").select("model", "fold", "doc_id"),
                          ["model", "fold", "doc_id"], "left_anti")
                 .groupBy("model").agg(F.count(F.lit(1)).alias("_m")).withColumn("split", F.lit("test")))
    missing = miss_val.unionByName(miss_test).withColumnRenamed("_m", "n_missing")
    out = expected
    for part in (raw_stats, n_valid, missing, repeated):
        out = out.join(part, ["model", "split"], "left")
    cols = ["n_rows", "n_valid", "n_missing", "n_repeated", "n_nan", "n_unknown"]
    return out.select("model", "split", "n_expected",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def out_of_fold(valid: DataFrame, docs: DataFrame) -> DataFrame:
    """One validation probability per model and labelled document (single-fold only)."""
    val = valid.filter(F.col("split") == "val")
    per = val.groupBy("model", "doc_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("fold").alias("fold"),
        F.first("probability").alias("probability"))
    labels = docs.filter(F.col("split") == "train").select("doc_id", "label")
    return (per.filter(F.col("_n") == 1).drop("_n").join(labels, "doc_id")
            .select("model", "doc_id", F.col("fold").cast("int"), "probability", F.col("label").cast("int")))


def level_two_table(oof: DataFrame, models=tuple(MODELS)) -> DataFrame:
    """Out-of-fold probabilities side by side, for documents with every model in one fold."""
    aggs = [F.max(F.when(F.col("model") == m, F.col("probability"))).alias(m) for m in models]
    wide = oof.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fold").alias("fold"), F.max("fold").alias("_fmax"),
        F.first("label").alias("label"),
        F.countDistinct("model").alias("_nm"), *aggs)
    return (wide.filter((F.col("_nm") == len(models)) & (F.col("_n") == len(models))
                        & (F.col("fold") == F.col("_fmax")))
            .select("doc_id", F.col("fold").cast("int"), F.col("label").cast("int"), *models))


def average_test_folds(valid: DataFrame, models=tuple(MODELS)) -> DataFrame:
    """Mean test probability over each model's valid folds, one row per complete document."""
    test = valid.filter(F.col("split") == "test")
    per = test.groupBy("doc_id", "model").agg(F.avg("probability").alias("p"),
                                              F.count(F.lit(1)).alias("nf"))
    aggs = [F.max(F.when(F.col("model") == m, F.col("p"))).alias(m) for m in models]
    wide = per.groupBy("doc_id").agg(F.countDistinct("model").alias("_nm"),
                                     F.min("nf").cast("int").alias("n_folds"), *aggs)
    return wide.filter(F.col("_nm") == len(models)).select("doc_id", *models, "n_folds")


def check_weights(weights: dict, present: list[str]) -> None:
    """Fail on a model without a weight (a dict cannot repeat a name)."""
    missing = [m for m in present if m not in weights]
    if missing:
        raise ValueError(f"no blend weight for models {missing}")


def check_weight_list(weights: list[tuple[str, float]], present: list[str]) -> dict:
    names = [n for n, _ in weights]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"blend weights name models more than once: {repeated}")
    out = dict(weights)
    check_weights(out, present)
    return out


def blend(wide: DataFrame, weights: dict | None = None, models=tuple(MODELS)) -> DataFrame:
    """Mean (or weighted mean) of the model columns as ``blend``."""
    if weights is None:
        total = sum(F.col(m) for m in models) / F.lit(float(len(models)))
    else:
        check_weights(weights, list(models))
        wsum = float(sum(weights[m] for m in models))
        total = sum(F.col(m) * F.lit(float(weights[m])) for m in models) / F.lit(wsum)
    return wide.withColumn("blend", total)


def submission(blended: DataFrame, col: str = "blend") -> DataFrame:
    """``Id, Category`` with Category 1 when the blend is strictly above 0.5."""
    return blended.select(F.col("doc_id").alias("Id"), (F.col(col) > 0.5).cast("int").alias("Category"))


def left_out_documents(complete: DataFrame, docs: DataFrame) -> DataFrame:
    """Unlabelled documents without every model, for the submission report."""
    return (docs.filter(F.col("split") == "test").select("doc_id")
            .join(complete.select("doc_id"), "doc_id", "left_anti"))


def blend_cv_rows(level2: DataFrame, models=tuple(MODELS), weights: dict | None = None) -> DataFrame:
    """Level-two rows with a ``blend`` name and its probability, both blends."""
    weights = weights or BLEND_WEIGHTS
    mean = blend(level2, None, models).withColumn("blend_name", F.lit("mean"))
    weighted = blend(level2, weights, models).withColumn("blend_name", F.lit("weighted"))
    return mean.unionByName(weighted).select(
        F.col("blend_name").alias("blend"), "fold", "label", F.col("blend").alias("probability"))


def row_log_loss(label: str = "label", prob: str = "probability"):
    return clipped_log_loss(F.col(label).cast("double"), F.col(prob))
