"""Stackers on the real level-two table: agreement laws and an exact kernel SVM."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import stacking
from foldwise.plans import common, score_jobs, stacking_jobs
from foldwise.session import materialize


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return materialize(common.level_two(spark, sf001)), materialize(common.test_features(spark, sf001))


def exact_rbf_svc(x, y, c=1.0, gamma=1.0, tol=1e-3, max_passes=20, seed=0):
    """Brute-force soft-margin SVM (simplified SMO on the full kernel matrix)."""
    rng = np.random.default_rng(seed)
    n = len(y)
    sq = (x ** 2).sum(1)
    k = np.exp(-gamma * (sq[:, None] + sq[None, :] - 2 * x @ x.T))
    a, b, passes = np.zeros(n), 0.0, 0
    while passes < max_passes:
        changed = 0
        for i in range(n):
            ei = (a * y) @ k[:, i] + b - y[i]
            if (y[i] * ei < -tol and a[i] < c) or (y[i] * ei > tol and a[i] > 0):
                j = int(rng.integers(n - 1))
                j = j + 1 if j >= i else j
                ej = (a * y) @ k[:, j] + b - y[j]
                ai, aj = a[i], a[j]
                lo, hi = (max(0, aj - ai), min(c, c + aj - ai)) if y[i] != y[j] else \
                    (max(0, ai + aj - c), min(c, ai + aj))
                eta = 2 * k[i, j] - k[i, i] - k[j, j]
                if lo == hi or eta >= 0:
                    continue
                a[j] = np.clip(aj - y[j] * (ei - ej) / eta, lo, hi)
                if abs(a[j] - aj) < 1e-7:
                    continue
                a[i] = ai + y[i] * y[j] * (aj - a[j])
                b1 = b - ei - y[i] * (a[i] - ai) * k[i, i] - y[j] * (a[j] - aj) * k[i, j]
                b2 = b - ej - y[i] * (a[i] - ai) * k[i, j] - y[j] * (a[j] - aj) * k[j, j]
                b = b1 if 0 < a[i] < c else b2 if 0 < a[j] < c else (b1 + b2) / 2
                changed += 1
        passes = passes + 1 if changed == 0 else 0

    def decide(z):
        sz = (z ** 2).sum(1)
        kz = np.exp(-gamma * (sz[:, None] + sq[None, :] - 2 * z @ x.T))
        return kz @ (a * y) + b
    return decide


def test_kernel_svm_close_to_exact(spark, tables):
    train, test = tables
    cols = stacking.MODELS
    tr = train.select(*cols, "label").toPandas()
    te = test.select("doc_id", *cols).toPandas().sort_values("doc_id")
    x, y = tr[cols].to_numpy(), np.where(tr["label"].to_numpy() == 1, 1.0, -1.0)
    gamma = 1.0 / (len(cols) * x.var())
    decide = exact_rbf_svc(x, y, gamma=gamma)
    exact = (decide(te[cols].to_numpy()) > 0).astype(int)
    approx = stacking.KernelSVMStacker.fit(train).decision(test, "m").select(
        "doc_id", (F.col("m") > 0).cast("int").alias("c")).toPandas().sort_values("doc_id")["c"].to_numpy()
    assert (exact != approx).mean() <= 0.03


def test_logistic_stackers_reach_the_optimum(tables):
    """The gradient of the penalized loss vanishes for the stacker of all rows and for those of every fold."""
    train, _ = tables
    rows = train.toPandas()
    for fold, found in (stacking.LogisticStacker.fit_folds(train, [None, 0, 3])).items():
        own = rows[rows.fold != fold] if fold is not None else rows
        x, y = np.column_stack([own[stacking.MODELS].to_numpy(), np.ones(len(own))]), own.label.to_numpy()
        w = np.zeros(4)
        for _ in range(100):
            p = 1 / (1 + np.exp(-x @ w))
            penalty = np.array([1.0, 1.0, 1.0, 0.0])
            w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        assert np.abs(np.append(found.weights, found.intercept) - w).max() < 1e-6


def test_fold_stackers_equal_single_fits(tables):
    train, test = tables
    for learner, score in ((stacking.GaussianNBStacker, "probability"), (stacking.KernelSVMStacker, "decision")):
        both = [learner.fit_folds(train, [1])[1], learner.fit(train.filter("fold <> 1"))]
        a, b = (getattr(m, score)(test, "s").orderBy("doc_id").toPandas().s for m in both)
        assert ((a > (score == "probability") / 2) == (b > (score == "probability") / 2)).mean() > 0.98


def test_stacker_laws(spark, sf001, tables):
    train, test = tables
    lr = stacking.LogisticStacker.fit(train).probability(test, "p").select("doc_id", (F.col("p") > 0.5).cast("int").alias("lr"))
    rf = stacking.ForestStacker.fit(train).probability(test, "p").select("doc_id", (F.col("p") > 0.5).cast("int").alias("rf"))
    agree = lr.join(rf, "doc_id").select(F.avg((F.col("lr") == F.col("rf")).cast("double"))).first()[0]
    assert agree >= 0.9
    stacked = stacking_jobs.stacked_submission(spark, sf001)
    mean = score_jobs.mean_blend_submission(spark, sf001).withColumnRenamed("Category", "m")
    same = stacked.join(mean, "Id").select(F.avg((F.col("Category") == F.col("m")).cast("double"))).first()[0]
    assert same >= 0.9 and stacked.count() == test.count()


def test_cross_validation_accuracies(spark, sf001):
    rep = stacking_jobs.cross_validate_stacker(spark, sf001).collect()
    assert len(rep) == 5 * 5 * 2 and min(r["accuracy"] for r in rep) >= 0.85
    summary = stacking_jobs.cv_summary(spark, sf001).collect()
    overall = [r for r in summary if r["fold"] is None and r["learner"] is None][0]["mean_accuracy"]
    folds = [r["mean_accuracy"] for r in summary if r["fold"] is not None and r["learner"] is None]
    assert abs(overall - sum(folds) / len(folds)) < 1e-12


def test_ensemble_save_and_load(spark, tables, scratch):
    train, test = tables
    ens = stacking.StackEnsemble.fit(train)
    ens.save(spark, f"{scratch}/ens")
    back = stacking.StackEnsemble.load(spark, f"{scratch}/ens")
    a = {r["doc_id"]: tuple(r[1:]) for r in ens.classify(test).select("doc_id", *stacking.LEARNERS, "vote").collect()}
    b = {r["doc_id"]: tuple(r[1:]) for r in back.classify(test).select("doc_id", *stacking.LEARNERS, "vote").collect()}
    assert a == b
