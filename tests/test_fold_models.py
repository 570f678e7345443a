"""Fold models against brute-force fits, and documents that are hard to score."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from foldwise.operators.models import cross_fit_words, fold_bigram_lm
from foldwise.plans import common, model_jobs, token_jobs


def test_word_classifier_equals_a_direct_fit(spark):
    texts = {1: "good film good", 2: "bad film", 3: "good plot", 4: "bad bad plot", 5: "", 6: "fine film"}
    rows = [("train", i, i % 2, i % 2 if i < 5 else i - 5, t.split()) for i, t in texts.items()]
    rows = [(s, i, f, y if i != 2 else 1, t) for (s, i, _, y, t), f in zip(rows, [0, 0, 1, 1, 0, 1])]
    rows += [("test", 7, None, None, ["good", "unseen"])]
    df = spark.createDataFrame(rows, "split string, doc_id long, fold int, label int, tokens array<string>")
    found = {(r.split, r.doc_id, r.fold): r.probability for r in cross_fit_words(df, "m", k=2).collect()}
    want = {}
    for fold in (0, 1):
        train = [r for r in rows if r[0] == "train" and r[2] != fold]
        counts = [Counter(w for r in train if r[3] == c for w in r[4]) for c in (0, 1)]
        words = set(counts[0]) | set(counts[1])
        share = lambda c, w: (counts[c][w] + 1) / (sum(counts[c].values()) + len(words))
        prior = math.log((sum(r[3] == 1 for r in train) + 1) / (sum(r[3] == 0 for r in train) + 1))
        for split, doc, own, _, tokens in rows:
            if split == "test" or own == fold:
                z = prior + sum(math.log(share(1, w) / share(0, w)) for w in tokens if w in words)
                want["test" if split == "test" else "val", doc, fold] = 1 / (1 + math.exp(-z))
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) < 1e-9 for k in want)


def test_embedding_head_scores_every_vector(spark, sf001, scratch):
    """One made-up NaN element; its document is scored all the same."""
    for name in ("review_files", "review_vectors"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "review_vectors":
            first = table.filter("split = 'train' AND size(vector) = 16").agg(F.min("doc_id")).first()[0]
            broken = (F.col("split") == "train") & (F.col("doc_id") == first)
            nan = F.transform("vector", lambda x, i: F.when(i == 3, float("nan")).otherwise(x).cast("float"))
            table = table.withColumn("vector", F.when(broken, nan).otherwise(F.col("vector")))
        table.write.parquet(f"{scratch}/t/{name}.parquet")
    out = model_jobs.embedding_head(spark, f"{scratch}/t").filter("split = 'val'").toPandas()
    assert first in set(out.doc_id) and out.probability.between(0, 1).all()
    labels = common.document_keys(spark, sf001).filter("split = 'train'").select("doc_id", "label").toPandas()
    both = out.merge(labels, on="doc_id")
    assert ((both.probability > 0.5) == (both.label == 1)).mean() > 0.85


def test_scoring_with_a_given_model(spark, sf001):
    def make_predict():
        return lambda ids, mask: np.asarray(mask).sum(axis=1, keepdims=True).astype(float) * 0 + 2.0
    out = model_jobs.score_saved_model(spark, sf001, make_predict)
    assert out.select(F.min("probability"), F.max("probability")).first() == (1 / (1 + math.exp(-2.0)),) * 2


def test_masked_loss_keeps_documents_without_logits(spark, sf001):
    out = model_jobs.masked_sequence_loss(spark, sf001)
    assert out.count() == common.document_keys(spark, sf001).filter("split = 'train'").count()
    assert out.filter("loss IS NULL AND clf_loss IS NOT NULL").count() == 0


def test_masked_loss_encodes_each_text_once(spark, sf001, monkeypatch):
    encoded, inputs = spark.sparkContext.accumulator(0), token_jobs.gpt_classifier_features

    @F.udf("array<int>")
    def counted(ids):
        encoded.add(1)
        return ids

    monkeypatch.setattr(token_jobs, "gpt_classifier_features", lambda *a: inputs(*a).withColumn("input_ids", counted("input_ids")))
    n = model_jobs.masked_sequence_loss(spark, sf001).count()
    assert encoded.value == n


def test_bigram_model_equals_a_direct_count(spark):
    texts = [(1, 0, "a good film . a good plot ."), (2, 0, "unseen words here"), (3, 1, "a bad film ."), (4, 1, ""),
             (5, 2, "good good good"), (6, 2, "a")]
    rows = [(d, f, t.split()) for d, f, t in texts] + [(7, 1, None)]
    df = spark.createDataFrame(rows, "doc_id long, fold int, tokens array<string>")
    found = {r.fold: r for r in fold_bigram_lm(df, k=3).collect()}
    assert found.keys() == {0, 1, 2}
    for fold, row in found.items():
        pairs_of = lambda own: [p for _, f, t in rows if t and (f == fold) == own for p in zip(["<s>", *t], t)]
        train, words = Counter(pairs_of(False)), {w for _, w in pairs_of(False)}
        first, size = Counter(v for v, _ in pairs_of(False)), len(words) + 1
        known = lambda w: w if w in words or w == "<s>" else "<unk>"
        losses = [-math.log((train[known(v), known(w)] + 1) / (first[known(v)] + size)) for v, w in pairs_of(True)]
        assert row.n_tokens == len(losses)
        assert abs(row.cross_entropy - np.mean(losses)) < 1e-9 and abs(row.perplexity - math.exp(np.mean(losses))) < 1e-6


def test_masked_loss_equals_a_direct_sum(spark, sf001):
    folds = {r.doc_id: r.fold for r in common.folds(spark, sf001).collect()}
    targets = {r.doc_id: [t for t, m in zip(r.target_ids, r.target_mask) if m]
               for r in token_jobs.next_token_targets(spark, sf001).filter("split = 'train'").collect()}
    by_fold = [Counter(t for d, ts in targets.items() if folds[d] == f for t in ts) for f in range(5)]
    total = sum(by_fold, Counter())
    logits = {}
    for r in common.distinct_val_logits(spark, sf001).filter("model = 'gpt'").collect():
        logits.setdefault(r.doc_id, []).append((r.logits, r.label))
    found = {r.doc_id: r for r in model_jobs.masked_sequence_loss(spark, sf001).collect()}
    assert found.keys() == {d for d, ts in targets.items() if ts}
    for doc, row in found.items():
        own = by_fold[folds[doc]]
        size = sum(total.values()) - sum(own.values()) + len(total)
        text_loss = np.mean([-math.log((total[t] - own[t] + 1) / size) for t in targets[doc]])
        assert row.n_targets == len(targets[doc]) and abs(row.lm_loss - text_loss) < 1e-9
        if len(logits.get(doc, [])) == 1:
            (z, label), = logits[doc]
            class_loss = math.log(math.exp(z[0]) + math.exp(z[1])) - z[label]
            assert abs(row.clf_loss - class_loss) < 1e-6 and abs(row.loss - class_loss - 0.5 * text_loss) < 1e-6
        else:
            assert row.clf_loss is None and row.loss is None


def test_weights_of_common_and_rare_features_add_up(spark, monkeypatch):
    from pyspark.sql import functions as F
    from foldwise.operators import models
    # Words made up for the test: "a" is common, the others are rare, and "z" has no weight.
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "z"), (3, "a"), (3, "a")], "doc int, word string")
    weights = spark.createDataFrame([("a", 4, 1.0), ("b", 1, 10.0), ("c", 1, 100.0)], "word string, n long, w double")
    for most in (0, 1, 2, 3):  # none, one, one and all of the words go to every task
        monkeypatch.setattr(models, "MOST_COMMON", most)
        sums = models.sum_weights(rows, weights, ["word"], ["doc"], {"s": F.col("w")})
        assert {r.doc: r.s for r in sums.collect()} == {1: 12.0, 2: 100.0, 3: 2.0}
