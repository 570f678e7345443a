"""Per-fold text models: count-based naive Bayes, MLlib pipelines, a linear head
on frozen embeddings and a smoothed bigram language model.

Count-based models use one aggregation over all folds: per feature, counts
by class and by the fold of the document, so fold f's training counts are the
totals minus fold f's share.  No fold is ever scored by counts it contributed.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions import text as tx
from foldwise.functions.mathfn import clipped_log_loss, sigmoid
from foldwise.operators.text import clean_corpus
from foldwise.session import materialize, store

NB_SCORERS = ["words", "pairs", "prefixes"]
PREFIX_CHARS = 4
# Features whose weights every task may get.
MOST_COMMON = 200_000


def _pairs(tokens: Column) -> Column:
    idx = F.sequence(F.lit(1), F.size(tokens) - 1)
    pairs = F.transform(idx, lambda i: F.concat(tokens[i - 1], F.lit(" "), tokens[i]))
    return F.when(F.size(tokens) >= 2, pairs).otherwise(F.array().cast("array<string>"))


def nb_features(tokens: Column) -> dict[str, Column]:
    """Feature lists of the three count scorers: tokens, adjacent pairs, prefixes."""
    return {
        "words": tokens,
        "pairs": _pairs(tokens),
        "prefixes": F.transform(tokens, lambda t: F.substring(t, 1, PREFIX_CHARS)),
    }


def nb_cross_fit(docs: DataFrame, folds: DataFrame, k: int = 5, scorers=tuple(NB_SCORERS)) -> DataFrame:
    """Out-of-fold class-1 probabilities of multinomial naive Bayes scorers.

    ``docs``: doc_id, fold, label, tokens (array); ``folds``: doc_id, fold,
    label for every labelled document (documents without tokens included).
    Returns scorer, doc_id, fold, label, probability per document and scorer.
    """
    margins = nb_margins(docs, folds, k, scorers)
    return margins.select("scorer", "doc_id", "fold", "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"))


def nb_margins(docs: DataFrame, folds: DataFrame, k: int = 5, scorers=tuple(NB_SCORERS)) -> DataFrame:
    """As ``nb_cross_fit``, with the score of class 1 minus that of class 0 as ``margin``.

    It is null where the other folds lack one of the classes.
    """
    feats = nb_features(F.col("tokens"))

    def tag(name: str) -> Column:
        return F.transform(feats[name], lambda x: F.struct(F.lit(name).alias("scorer"), x.alias("feature")))

    rows = (docs.select("doc_id", "fold", "label", F.explode(F.concat(*[tag(s) for s in scorers])).alias("_sf"))
            .select("doc_id", "fold", "label", "_sf.scorer", "_sf.feature"))
    # Per feature: occurrences by class and fold of the document. The training count of fold f is the rest.
    in_cell = lambda c, f: F.count(F.when((F.col("label") == c) & (F.col("fold") == f), 1))
    stats = store(rows.groupBy("scorer", "feature").agg(
        *[F.array(*[in_cell(c, f) for f in range(k)]).alias(f"f{c}") for c in (0, 1)]))
    total = lambda c: F.aggregate(f"f{c}", F.lit(0).cast("long"), lambda a, n: a + n)
    own = lambda c, f: F.col(f"t{c}") - F.col(f"f{c}")[f]
    seen = lambda f: own(0, f) + own(1, f) > 0
    stats = stats.withColumns({"t0": total(0), "t1": total(1)})
    # Training totals per fold: N_c plus the number of distinct features V.
    sizes = stats.groupBy("scorer").agg(*[F.array(*[F.sum(own(c, f)) + F.count(F.when(seen(f), 1)) for f in range(k)]).alias(f"N{c}")
                                          for c in (0, 1)])
    share = lambda c, f: (own(c, f) + 1) / F.col(f"N{c}")[f]
    odds = F.array(*[F.when(seen(f), F.ln(share(1, f)) - F.ln(share(0, f))).otherwise(0.0) for f in range(k)])
    weights = stats.join(F.broadcast(sizes), "scorer").select(
        "scorer", "feature", (F.col("t0") + F.col("t1")).alias("n"), odds.alias("odds"))
    sums = sum_weights(rows, weights, ["scorer", "feature"], ["scorer", "doc_id"], {"S": F.col("odds")[F.col("fold")]})
    scorer_arr = F.array(*[F.lit(s) for s in scorers])
    every = folds.select("doc_id", "fold", "label", F.explode(scorer_arr).alias("scorer"))
    priors = folds.groupBy("fold").agg(*[F.sum((F.col("label") == c).cast("long")).alias(f"d{c}") for c in (0, 1)])
    return _with_priors(every.join(sums, ["scorer", "doc_id"], "left"), priors)


def sum_weights(rows: DataFrame, weights: DataFrame, on: list[str], by: list[str], sums: dict[str, Column]) -> DataFrame:
    """Sum ``sums`` over the features of each document (``by``); features without a weight are left out.

    ``rows`` has one row per occurrence of a feature (``on``), ``weights`` one per feature, with its number of
    occurrences ``n``. Most occurrences are those of common features. Every task gets the weights of these
    and adds them up where the document is, so that only the occurrences of rare ones are moved.
    """
    bits = F.length(F.bin("n"))
    least, held, rare = None, 0, False
    for r in weights.groupBy(bits.alias("bits")).count().orderBy(F.desc("bits")).collect():  # at most 64 rows
        held += r["count"]
        if held > MOST_COMMON:
            rare = True
            break
        least = 2 ** (r["bits"] - 1)
    add = lambda joined: joined.groupBy(*by).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    if least is None:
        return add(rows.join(weights, on))
    common = weights.filter(F.col("n") >= least)
    out = add(rows.join(F.broadcast(common), on))
    if rare:
        others = rows.join(F.broadcast(common.select(*on)), on, "left_anti")
        out = out.unionByName(add(others.join(weights.filter(F.col("n") < least), on)))
        out = out.groupBy(*by).agg(*[F.sum(name).alias(name) for name in sums])
    return out


def _with_priors(rows: DataFrame, priors: DataFrame) -> DataFrame:
    # Training documents of fold f per class: all documents of the class
    # minus those of fold f (a k-row table, broadcast).
    everything = Window.partitionBy()
    train = priors.select(
        "fold", (F.sum("d0").over(everything) - F.col("d0")).alias("n0"),
        (F.sum("d1").over(everything) - F.col("d1")).alias("n1"))
    out = rows.join(F.broadcast(train), "fold")
    n = F.nullif(F.col("n0") + F.col("n1"), F.lit(0))
    prior = F.ln(F.col("n1") / n) - F.ln(F.col("n0") / n)
    return out.select("scorer", "doc_id", "fold", "label", (prior + F.coalesce("S", F.lit(0.0))).alias("margin"))


def cross_fit_words(docs: DataFrame, model_name: str, k: int = 5) -> DataFrame:
    """Word-count naive Bayes per fold: (model, fold, split, doc_id, probability).

    ``docs`` has split ('train' or 'test'), doc_id, fold, label and tokens. Fold f's model counts
    all words of the other folds; it scores fold f and every test document. Words it has not
    counted are left out of its sums.
    """
    docs = store(docs)
    key = ["split", "doc_id"]
    rows = docs.select(*key, "fold", "label", F.explode("tokens").alias("word"))
    train = (F.col("split") == "train") & F.col("fold").isNotNull()
    cell = lambda c, f: F.count(F.when((F.col("label") == c) & (F.col("fold") != f), 1)).alias(f"n{c}_{f}")
    words = store(rows.filter(train).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[cell(c, f) for c in (0, 1) for f in range(k)]))
    known = lambda f: F.col(f"n0_{f}") + F.col(f"n1_{f}") > 0
    total = words.agg(*[F.coalesce(F.sum(f"n{c}_{f}"), F.lit(0)).alias(f"n{c}_{f}") for c in (0, 1) for f in range(k)],
                      *[F.count(F.when(known(f), 1)).alias(f"words_{f}") for f in range(k)]).first()
    size = docs.filter(train).agg(*[F.count(F.when((F.col("label") == c) & (F.col("fold") != f), 1)).alias(f"d{c}_{f}")
                                    for c in (0, 1) for f in range(k)]).first()
    share = lambda c, f: (F.col(f"n{c}_{f}") + 1) / F.lit(float(total[f"n{c}_{f}"] + total[f"words_{f}"]))
    odds = words.select("word", "n", *[F.when(known(f), F.ln(share(1, f) / share(0, f))).otherwise(0.0).alias(f"odds_{f}")
                                  for f in range(k)])
    sums = sum_weights(rows.select(*key, "word"), odds, ["word"], key, {f"sum_{f}": F.col(f"odds_{f}") for f in range(k)})
    # The class shares are smoothed too, so that a fold without one class has finite odds.
    prior = lambda f: math.log((size[f"d1_{f}"] + 1) / (size[f"d0_{f}"] + 1))
    fits = F.array(*[F.struct(F.lit(f).alias("fold"), (F.coalesce(f"sum_{f}", F.lit(0.0)) + prior(f)).alias("z")) for f in range(k)])
    scored = docs.select(*key, F.col("fold").alias("own")).join(sums, key, "left").select(*key, "own", F.explode(fits).alias("fit"))
    scored = scored.filter((F.col("split") == "test") | (F.col("own") == F.col("fit.fold")))
    return scored.select(F.lit(model_name).alias("model"), "fit.fold",
                         F.when(F.col("split") == "test", "test").otherwise("val").alias("split"), "doc_id",
                         (1 / (1 + F.exp(-F.col("fit.z")))).alias("probability"))


def word_odds(docs: DataFrame) -> DataFrame:
    """How strongly each word marks a class: token, n_docs, n_positive, n_negative, log_odds.

    ``docs`` has label and tokens, one row per document. Counts include repeats within a document; the odds are those of
    class 1 against class 0 with one added to every count. A label may also be a probability of class 1;
    then the document counts for both classes by its shares.
    """
    # Every token once for its place in the text and once for the document, so that no document is moved.
    tag = lambda tokens, whole: F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(whole).alias("whole")))
    each = docs.select("label", F.explode(F.concat(tag(F.col("tokens"), False), tag(F.array_distinct("tokens"), True))).alias("t"))
    words = store(each.groupBy("t.token").agg(
        F.count(F.when(F.col("t.whole"), 1)).alias("n_docs"), F.sum(F.when(~F.col("t.whole"), F.col("label"))).alias("n_positive"),
        F.sum(F.when(~F.col("t.whole"), 1 - F.col("label"))).alias("n_negative")))
    total = words.agg(F.sum("n_positive"), F.sum("n_negative"), F.count(F.lit(1))).first()
    share = lambda name, n: F.ln((F.col(name) + 1) / F.lit(float((n or 0) + total[2] or 1)))
    return words.withColumn("log_odds", share("n_positive", total[0]) - share("n_negative", total[1]))


def save_word_scorer(docs: DataFrame, path: str) -> None:
    """Fit multinomial naive Bayes on ``docs`` (doc_id, label, tokens) and store it in the new folder ``path``."""
    word_odds(docs).select("token", F.col("n_docs").alias("n"), "log_odds").write.parquet(f"{path}/words")
    n = docs.agg(F.sum(F.col("label").cast("double")).alias("positive"), F.count(F.lit(1)).cast("double").alias("all"))
    n.select((F.ln("positive") - F.ln(F.col("all") - F.col("positive"))).alias("log_odds")).write.parquet(f"{path}/prior")


def score_texts(rows: DataFrame, scorer: str) -> DataFrame:
    """Add the ``probability`` of class 1 to every row by its text, with a scorer that was saved before.

    Each distinct text is scored once. Words that the scorer doesn't know count for nothing; without a
    known word, the share of class 1 that the scorer was trained on remains.
    """
    spark, key = rows.sparkSession, "text_sha256"
    words, prior = (spark.read.parquet(f"{scorer}/{part}") for part in ("words", "prior"))
    start = prior.first()[0] or 0.0  # one class alone has no odds
    if "n" not in words.columns:  # scorers saved without the words' frequencies
        words = words.withColumn("n", F.lit(1).cast("long"))
    rows = store(rows.withColumn(key, F.sha2("text", 256)))
    texts = rows.select(key, "text").dropDuplicates([key])
    tokens = store(clean_corpus(texts, keys=[key]).select(key, tx.tokens(F.col("text")).alias("tokens")))
    sums = sum_weights(tokens.select(key, F.explode("tokens").alias("token")), words, ["token"], [key], {"z": F.col("log_odds")})
    return rows.join(sums, key, "left").withColumn(
        "probability", sigmoid(F.coalesce("z", F.lit(0.0)) + F.lit(start))).drop(key, "z")


def with_blend(probs: DataFrame, name: str = "blend") -> DataFrame:
    """Append the mean probability over scorers as another scorer."""
    mean = probs.groupBy("doc_id", "fold", "label").agg(F.avg("probability").alias("probability"))
    return probs.unionByName(mean.withColumn("scorer", F.lit(name)))


def fold_report(probs: DataFrame, by: str = "scorer") -> DataFrame:
    """n, accuracy and log loss per (scorer, fold) and per scorer over all folds."""
    correct = ((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double")
    loss = clipped_log_loss(F.col("label").cast("double"), F.col("probability"))
    rows = probs.withColumns({"_ok": correct, "_loss": loss})
    agg = rows.rollup(by, "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_ok").alias("accuracy"), F.avg("_loss").alias("log_loss"),
        F.grouping(by).alias("_g"))
    return agg.filter(F.col("_g") == 0).select(by, F.col("fold").cast("int"), "n", "accuracy", "log_loss")


# ----------------------------------------------------------- MLlib per-fold fits

def cross_fit(labelled: DataFrame, unlabelled: DataFrame, make_pipeline, model_name: str,
              k: int = 5) -> tuple[DataFrame, dict]:
    """Fit per fold on the other folds; score that fold and every unlabelled row.

    ``labelled`` has doc_id, fold, label and the feature columns, and may have a boolean
    ``trains``, false for rows that are scored but not learned from;
    ``unlabelled`` has doc_id and the same feature columns.  Returns the long
    probability table (model, fold, split, doc_id, probability) and the
    fitted models by fold.
    """
    # Every fold reads both tables several times (vocabulary, fit, scoring):
    # write them once and continue from the reliable copies.
    labelled = materialize(labelled.withColumn("label", F.col("label").cast("double")))
    unlabelled = materialize(unlabelled)
    outs, fitted = [], {}
    for f in range(k):
        train = labelled.filter(F.col("fold") != f)
        if "trains" in train.columns:
            train = train.filter("trains")
        model = make_pipeline().fit(train)
        fitted[f] = model
        val = model.transform(labelled.filter(F.col("fold") == f))
        test = model.transform(unlabelled)
        for split, scored in (("val", val), ("test", test)):
            outs.append(scored.select(F.lit(model_name).alias("model"), F.lit(f).alias("fold"),
                                      F.lit(split).alias("split"), "doc_id",
                                      vector_to_array("probability")[1].alias("probability")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out, fitted


def vector_head_pipeline(reg: float = 0.01) -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200)
    return Pipeline(stages=[lr])


def with_vector_features(df: DataFrame, col: str = "vector") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(col).cast("array<double>")))


# ---------------------------------------------------------- bigram language model

START = "<s>"


def fold_bigram_lm(docs: DataFrame, k: int = 5) -> DataFrame:
    """Add-one smoothed bigram model per fold, scored on the held-out fold.

    ``docs``: doc_id, fold, tokens.  Returns fold, n_tokens, cross_entropy,
    perplexity.

    Pairs of neighbouring tokens are counted once, by fold of the document; all else follows from
    these counts. A held-out token that the training text lacks needs no stand-in: no training pair
    has it, so it counts zero either way.
    """
    before = F.slice(F.concat(F.array(F.lit(START)), F.col("tokens")), F.lit(1), F.size("tokens"))
    pairs = docs.select("fold", F.explode(F.arrays_zip(before.alias("v"), F.col("tokens").alias("w"))).alias("p"))
    in_fold = [F.count(F.when(F.col("fold") == f, 1)) for f in range(k)]
    counts = materialize(pairs.groupBy("p.v", "p.w").agg(F.array(*in_fold).alias("_pair")))
    total = lambda by_fold: F.aggregate(by_fold, F.lit(0).cast("long"), lambda a, n: a + n)
    of_word = lambda word, out: counts.groupBy(word).agg(F.array(*[F.sum(F.col("_pair")[f]) for f in range(k)]).alias(out))
    # Every token is the second one of a pair. One more word stands for unseen ones.
    known = of_word("w", "_word").withColumn("_all", total(F.col("_word")))
    sizes = known.agg(F.array(*[F.count(F.when(F.col("_all") > F.col("_word")[f], 1)) + 1 for f in range(k)])).first()[0]
    joined = counts.join(of_word("v", "_first"), "v").withColumns({"_pairs": total(F.col("_pair")), "_firsts": total(F.col("_first"))})
    held = joined.select("_pairs", "_firsts", F.posexplode(F.arrays_zip(
        F.col("_pair").alias("n"), F.col("_first").alias("first"), F.array(*map(F.lit, sizes)).alias("size"))).alias("fold", "own"))
    loss = -F.ln((F.col("_pairs") - F.col("own.n") + 1) / (F.col("_firsts") - F.col("own.first") + F.col("own.size")))
    out = held.filter("own.n > 0").groupBy("fold").agg(
        F.sum("own.n").alias("n_tokens"), (F.sum(loss * F.col("own.n")) / F.sum("own.n")).alias("cross_entropy"))
    return out.select("fold", "n_tokens", "cross_entropy", F.exp("cross_entropy").alias("perplexity"))


# ---------------------------------------------------------- batched scoring

def score_batches(df: DataFrame, make_predict_fn, batch_size: int = 64, length: int = 512,
                  inputs=("input_ids", "input_mask"), out: str = "logits") -> DataFrame:
    """Score fixed-length feature arrays in Arrow batches with a user-supplied model.

    ``make_predict_fn`` runs once per Python worker and returns a function of
    numpy arrays ``(batch, length)`` to an array of logits ``(batch, k)``.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=batch_size, input_tensor_shapes=[[length]] * len(inputs))
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def piece_log_odds(features: DataFrame, vocab_size: int, ids_col: str = "input_ids",
                   mask_col: str = "input_mask", skip=(0, 100, 101, 102, 103)):
    """Add-one smoothed per-piece log-odds and the prior log-odds of a labelled set.

    Returns ``(weights, bias)``; the weights have one entry per vocabulary id,
    a fixed-size model that a scorer can load from a file.
    """
    import numpy as np
    pairs = F.arrays_zip(F.col(ids_col).alias("i"), F.col(mask_col).alias("m"))
    pieces = (features.select("label", F.explode(pairs).alias("p"))
              .filter((F.col("p.m") == 1) & ~F.col("p.i").isin(*skip)))
    counts = pieces.groupBy(F.col("p.i").alias("i")).agg(
        *[F.sum((F.col("label") == c).cast("long")).alias(f"c{c}") for c in (0, 1)]).collect()
    priors = features.groupBy("label").count().collect()
    c = np.zeros((2, vocab_size))
    for r in counts:
        if 0 <= r["i"] < vocab_size:
            c[0, r["i"]], c[1, r["i"]] = r["c0"], r["c1"]
    n = {int(r["label"]): r["count"] for r in priors}
    tot = c.sum(axis=1, keepdims=True)
    logp = np.log((c + 1.0) / (tot + vocab_size))
    weights = logp[1] - logp[0]
    for s in skip:
        if s < vocab_size:
            weights[s] = 0.0
    bias = float(np.log(n.get(1, 1) / n.get(0, 1)))
    return weights, bias
