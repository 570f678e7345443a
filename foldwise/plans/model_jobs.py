"""Per-fold model jobs: naive Bayes cross-fit report, MLlib text classifier,
embedding head and the bigram language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import text as tx
from foldwise.functions.hashing import hash_number
from foldwise.operators import models, scores
from foldwise.operators.metrics import area_under_curve
from foldwise.operators.ordering import SHUFFLE_SEED
from foldwise.operators.text import clean_corpus
from foldwise.plans import common
from foldwise.session import materialize, store, work_dir
from foldwise.sources.tables import read_table


def _labelled_tokens(spark: SparkSession, root: str) -> DataFrame:
    docs = common.cleaned_with_folds(spark, root).filter(F.col("split") == "train")
    return docs.select("doc_id", "fold", "label", tx.tokens(F.col("text")).alias("tokens"))


def nb_cross_fit_report(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold accuracy and log loss of three count scorers and their mean blend."""
    docs = store(_labelled_tokens(spark, root))
    folds = docs.select("doc_id", "fold", "label")
    probs = materialize(models.nb_cross_fit(docs, folds))
    return models.fold_report(models.with_blend(probs))


def _training_tokens(spark: SparkSession, root: str) -> DataFrame:
    docs = common.labelled(spark, root).select("doc_id", "label", "text")
    clean = clean_corpus(docs, keys=["doc_id", "label"])
    return clean.select("doc_id", "label", tx.tokens(F.col("text")).alias("tokens"))


def sentiment_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the labelled reviews with its counts by class and its log-odds of a positive one."""
    return models.word_odds(_training_tokens(spark, root))


def save_review_scorer(spark: SparkSession, root: str, path: str) -> None:
    """Train the word scorer on all labelled reviews and store it in the new folder ``path``."""
    models.save_word_scorer(store(_training_tokens(spark, root)), path)


def save_imitation(spark: SparkSession, root: str, path: str) -> None:
    """Train the word scorer to imitate the external scorers' blend, and store it in the new folder ``path``.

    It learns from the unlabelled reviews that all scorers judged; no label or labelled text takes part.
    """
    blend = scores.blend(common.test_features(spark, root)).select("doc_id", F.col("blend").alias("label"))
    clean = common.cleaned(spark, root).filter("split = 'test'").join(blend, "doc_id")
    models.save_word_scorer(store(clean.select("doc_id", "label", tx.tokens(F.col("text")).alias("tokens"))), path)


def distill_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews scored from their words alone, by a stored scorer that imitates the external ones."""
    path = work_dir(spark, "imitation")
    save_imitation(spark, root, path)
    scored = models.score_texts(common.labelled(spark, root).select("doc_id", "text"), path)
    return scored.select("doc_id", "probability", (F.col("probability") > 0.5).cast("int").alias("category"))


def cross_fit_text_classifier(spark: SparkSession, root: str, model_name: str = "counts_nb") -> DataFrame:
    """Long probability table of a word-count naive Bayes classifier fit per fold."""
    docs = common.cleaned_with_folds(spark, root).select(
        "split", "doc_id", "fold", "label", tx.tokens(F.col("text")).alias("tokens"))
    return models.cross_fit_words(docs, model_name)


def embedding_head(spark: SparkSession, root: str) -> DataFrame:
    """Logistic head on frozen 16-number document vectors, fit per fold."""
    vec = read_table(spark, root, "review_vectors").dropDuplicates()
    ok = vec.filter(F.col("vector").isNotNull() & (F.size("vector") == 16))
    # A (split, doc_id) with two different vectors is ambiguous: leave it out.
    single = ok.groupBy("split", "doc_id").agg(F.count(F.lit(1)).alias("_n"), F.first("vector").alias("vector")) \
        .filter("_n = 1").drop("_n")
    # A vector with a NaN element doesn't train the head. It is scored with 0 in that place.
    finite = ~F.exists("vector", lambda x: F.isnan(x))
    filled = single.withColumn("trains", finite).withColumn("vector", F.transform("vector", lambda x: F.nanvl(x, F.lit(0.0).cast("float"))))
    feats = models.with_vector_features(filled)
    folds = common.folds(spark, root).select("doc_id", "fold", "label")
    unl_ids = common.documents(spark, root).filter(F.col("split") == "test").select("doc_id")
    lab = feats.filter(F.col("split") == "train").join(folds, "doc_id")
    unl = feats.filter(F.col("split") == "test").join(unl_ids, "doc_id").select("doc_id", "features")
    out, _ = models.cross_fit(lab.select("doc_id", "fold", "label", "features", "trains"), unl,
                              models.vector_head_pipeline, "vector_head")
    return out


def fold_bigram_lm(spark: SparkSession, root: str) -> DataFrame:
    """Held-out cross-entropy and perplexity of a per-fold add-one bigram model."""
    return models.fold_bigram_lm(_labelled_tokens(spark, root))


def train_test_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, how well word counts tell unlabelled reviews (class 1) from labelled ones.

    Near 0.5 the two read alike, and cross-validated accuracy can be trusted for the unlabelled ones.
    """
    fold = (hash_number(f"{SHUFFLE_SEED}:shift:", F.col("split"), ":", F.col("doc_id")) % 5).cast("int")
    docs = store(common.cleaned(spark, root).select(
        F.concat_ws(":", "split", "doc_id").alias("doc_id"), fold.alias("fold"),
        (F.col("split") == "test").cast("int").alias("label"), tx.tokens(F.col("text")).alias("tokens")))
    folds = docs.select("doc_id", "fold", "label")
    margins = models.nb_margins(docs, folds, scorers=("words",)).withColumnRenamed("margin", "score")
    sizes = folds.groupBy("fold").agg(F.count(F.when(F.col("label") == 0, 1)).alias("n_labelled"),
                                      F.count(F.when(F.col("label") == 1, 1)).alias("n_unlabelled"))
    return sizes.join(area_under_curve(margins, "fold"), "fold", "left").select("fold", "n_labelled", "n_unlabelled", "auc")


def _linear_piece_model(weights, bias: float):
    """Model factory: logits = bias + sum of per-piece weights over unmasked slots."""
    def make_predict_fn():
        import numpy as np
        w = np.asarray(weights, dtype=np.float64)

        def predict(ids, mask):
            ids = np.asarray(ids, dtype=np.int64)
            mask = np.asarray(mask, dtype=np.float64)
            safe = np.clip(ids, 0, len(w) - 1)
            return (bias + (w[safe] * mask).sum(axis=1)).reshape(-1, 1)
        return predict
    return make_predict_fn


def save_piece_model(spark: SparkSession, weights, bias: float, path: str) -> None:
    """Store a per-piece log-odds model as a one-row Parquet table."""
    row = [(float(bias), [float(x) for x in weights])]
    spark.createDataFrame(row, "bias double, weights array<double>").coalesce(1).write.parquet(path)


def load_piece_model(spark: SparkSession, path: str):
    """Factory for ``score_batches`` from a stored per-piece model (a fixed-size row)."""
    row = spark.read.parquet(path).first()
    return _linear_piece_model(row["weights"], row["bias"])


def score_saved_model(spark: SparkSession, root: str, make_predict=None) -> DataFrame:
    """Batch-score every document's word-piece features with a saved model.

    ``make_predict`` is the user's model: a factory that loads it once per worker and returns a
    numpy function from batches of ids and masks to logits. Without one, a per-piece log-odds
    table is fit on fold 0's training documents, saved, and used as the model.
    """
    from foldwise.plans import token_jobs
    feats = materialize(token_jobs.bert_classifier_features(spark, root))
    if make_predict is None:
        vocab_size = int(token_jobs.wordpiece_vocab(spark, root).agg(F.max("token_id")).first()[0]) + 1
        train = feats.filter((F.col("split") == "train") & (F.col("fold") != 0))
        weights, bias = models.piece_log_odds(train, vocab_size)
        path = work_dir(spark, "saved-model")
        save_piece_model(spark, weights, bias, path)
        make_predict = load_piece_model(spark, path)
    scored = models.score_batches(feats, make_predict, batch_size=64)
    z = F.element_at("logits", 1)
    return scored.select("split", "doc_id", "fold", "logits",
                         (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("probability"))


def masked_sequence_loss(spark: SparkSession, root: str, lm_coef: float = 0.5) -> DataFrame:
    """Causal transformer objective per labelled document: classification loss of
    its exported logits plus ``lm_coef`` times the masked mean next-token loss.

    The next-token loss uses an add-one unigram model of byte-pair ids fit on
    the other folds' documents (totals minus the document's own fold). Without exported
    logits, a document's classification loss and total loss are null.
    """
    from foldwise.operators.features import next_token_targets
    from foldwise.operators.metrics import logit_rows
    from foldwise.plans import token_jobs
    feats = token_jobs.gpt_classifier_features(spark, root).filter(F.col("split") == "train")
    # Encoding is the long part and two passes need the targets, so those that count are kept.
    counted = F.array_compact(F.zip_with("target_ids", "target_mask", lambda t, m: F.when(m == 1, t)))
    docs = store(next_token_targets(feats).select("doc_id", "fold", counted.alias("targets")))
    toks = docs.select("doc_id", "fold", F.explode("targets").alias("t"))
    per = toks.groupBy("t").agg(F.count(F.lit(1)).alias("_all"),
                                *[F.sum((F.col("fold") == f).cast("long")).alias(f"_f{f}") for f in range(5)])
    per = materialize(per.select("t", "_all", F.array(*[F.col(f"_f{f}") for f in range(5)]).alias("_by")))
    sizes = per.select(F.sum("_all").alias("_n_all"), F.count(F.lit(1)).alias("_v"),
                       *[F.sum(F.element_at("_by", f + 1)).alias(f"_n{f}") for f in range(5)]).first()
    n_fold = F.element_at(F.array(*[F.lit(int(sizes[f"_n{f}"])) for f in range(5)]), F.col("fold") + 1)
    train_n = F.lit(int(sizes["_n_all"])) - n_fold
    c = F.col("_all") - F.element_at("_by", F.col("fold") + 1)
    loss = -F.ln((c + 1).cast("double") / (train_n + F.lit(int(sizes["_v"]))).cast("double"))
    # The ids are those of a fixed tokenizer table, so every task can have their counts.
    lm = toks.join(F.broadcast(per), "t").withColumn("_l", loss).groupBy("doc_id", "fold").agg(
        F.avg("_l").alias("lm_loss"), F.count(F.lit(1)).alias("n_targets"))
    clf = logit_rows(common.distinct_val_logits(spark, root).filter(F.col("model") == "gpt"))
    clf = clf.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"), F.first("loss").alias("clf_loss")) \
        .filter("_n = 1").drop("_n")
    out = lm.join(clf, "doc_id", "left")
    return out.select(F.col("fold").cast("int"), "doc_id", "n_targets", "lm_loss", "clf_loss",
                      (F.col("clf_loss") + F.lit(lm_coef) * F.col("lm_loss")).alias("loss"))


def fold_token_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: validation tokens and token types never seen in the fold's training text.

    One aggregation per (token, fold of the document); a token is unseen in
    fold f's training text exactly when all its occurrences are in fold f.
    """
    from pyspark.sql import Window
    toks = _labelled_tokens(spark, root).select("fold", F.explode("tokens").alias("token"))
    per = toks.groupBy("token", "fold").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy("token"))
    unseen = per.withColumn("_unseen", total == F.col("c"))
    out = unseen.groupBy("fold").agg(
        F.sum("c").alias("n_tokens"),
        F.sum(F.when(F.col("_unseen"), F.col("c")).otherwise(F.lit(0))).alias("n_unseen"),
        F.count(F.lit(1)).alias("n_types"),
        F.sum(F.col("_unseen").cast("long")).alias("n_unseen_types"))
    return out.select(F.col("fold").cast("int"), "n_tokens", "n_unseen", "n_types", "n_unseen_types",
                      (F.col("n_unseen") / F.col("n_tokens")).alias("unseen_share"))


# SQL (DuckDB dialect) over a table ``tokens`` (doc_id, label, token) of all tokens of the labelled reviews.
SENTIMENT_TERMS_SQL = """
WITH words AS (
  SELECT token, count(DISTINCT doc_id) AS n_docs, count(*) FILTER (label = 1) AS n_positive,
         count(*) FILTER (label = 0) AS n_negative FROM tokens GROUP BY token
), total AS (SELECT sum(n_positive) AS p, sum(n_negative) AS n, count(*) AS v FROM words)
SELECT token, n_docs, n_positive, n_negative,
       ln((n_positive + 1) / (p + v)) - ln((n_negative + 1) / (n + v)) AS log_odds
FROM words, total
"""
