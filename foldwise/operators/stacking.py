"""Level-two stackers on out-of-fold probabilities, their vote and cross-validation.

Four learners on the three level-one probabilities: L2 logistic regression,
a small random forest, Gaussian naive Bayes and an approximate radial-kernel
SVM (random Fourier features, Rahimi and Recht 2007, with a least-squares
SVM solved by normal equations; MLlib has no kernel SVM).  All but the forest are fit from sums over the rows of each
fold: one pass serves the models of all folds, and only sums of fixed size reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.mathfn import sigmoid
from foldwise.operators.scores import MODELS

LEARNERS = ["lr", "rf", "nb", "svm"]


def _features(df: DataFrame, cols, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def _p1(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def _fold_sums(table: DataFrame, cols, summarize) -> dict[int, np.ndarray]:
    """``summarize(features, labels)``, an array of sums over rows, for the rows of every fold.

    One pass over the table serves all folds: what a fold's model trains on is the total of the others.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict = {}
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                total[fold] = total.get(fold, 0.0) + summarize(rows[list(cols)].to_numpy(), rows.label.to_numpy())
        for fold, sums in total.items():
            yield pd.DataFrame({"fold": fold, "place": np.arange(len(sums)), "value": sums})

    rows = table.select("fold", "label", *cols).mapInPandas(partial, "fold int, place int, value double")
    found = rows.groupBy("fold", "place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return {int(fold): part.value.to_numpy() for fold, part in found.groupby("fold")}


def _without(sums: dict[int, np.ndarray], fold: int | None) -> np.ndarray:
    """The total over all folds but one (None: over all)."""
    return sum(s for f, s in sums.items() if f != fold)


@dataclass
class LogisticStacker:
    weights: np.ndarray
    intercept: float
    cols: tuple

    @classmethod
    def fit(cls, train: DataFrame, cols=tuple(MODELS), c: float = 1.0) -> "LogisticStacker":
        return cls.fit_folds(train.withColumn("fold", F.lit(0)), [None], cols, c)[None]

    @classmethod
    def fit_folds(cls, table: DataFrame, folds: list, cols=tuple(MODELS), c: float = 1.0, steps: int = 50) -> dict:
        """One stacker for each of ``folds``, fit on the rows of the other folds, by Newton's method.

        Every step is one pass over the table for all of them. A step that raises a stacker's loss is halved.
        """
        n = len(cols) + 1
        penalty = np.append(np.full(n - 1, 1.0 / c), 0.0)
        at = np.zeros((len(folds), n))
        step, least = np.zeros_like(at), np.full(len(folds), np.inf)
        for _ in range(steps):
            tried = at + step

            def summarize(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                x = np.column_stack([x, np.ones(len(x))])
                z = x @ tried.T
                p = 1 / (1 + np.exp(-z))
                loss = np.logaddexp(0, z).sum(axis=0) - y @ z
                return np.concatenate([np.concatenate([[loss[i]], (p[:, i] - y) @ x, ((x.T * (p[:, i] * (1 - p[:, i]))) @ x).ravel()])
                                       for i in range(len(folds))])

            sums = _fold_sums(table, cols, summarize)
            largest = 0.0
            for i, fold in enumerate(folds):
                own = _without(sums, fold).reshape(len(folds), -1)[i]
                loss = own[0] + 0.5 * penalty @ tried[i] ** 2
                if loss > least[i] + 1e-9 * abs(least[i]):
                    step[i] /= 2
                else:
                    at[i], least[i] = tried[i], loss
                    step[i] = -np.linalg.solve(own[1 + n:].reshape(n, n) + np.diag(penalty), own[1:1 + n] + penalty * at[i])
                largest = max(largest, np.abs(step[i]).max())
            if largest < 1e-9:
                break
        return {fold: cls(w[:-1], float(w[-1]), tuple(cols)) for fold, w in zip(folds, at + step)}

    def probability(self, df: DataFrame, out: str = "p_lr") -> DataFrame:
        margin = sum((F.col(c) * F.lit(float(w)) for c, w in zip(self.cols, self.weights)), F.lit(self.intercept))
        return df.withColumn(out, sigmoid(margin))


@dataclass
class ForestStacker:
    model: object
    cols: tuple

    @classmethod
    def fit(cls, train: DataFrame, cols=tuple(MODELS), seed: int = 42, trees: int = 10,
            depth: int = 3) -> "ForestStacker":
        rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=seed, bootstrap=True,
                                    featureSubsetStrategy="sqrt", subsamplingRate=1.0)
        data = _features(train, cols).withColumn("label", F.col("label").cast("double"))
        return cls(rf.fit(data), tuple(cols))

    def probability(self, df: DataFrame, out: str = "p_rf") -> DataFrame:
        keep = df.columns
        scored = self.model.transform(_features(df, self.cols, "features"))
        return scored.withColumn(out, _p1("probability")).select(*keep, out)


@dataclass
class GaussianNBStacker:
    """Per-class priors, means and smoothed population variances."""
    prior: dict
    mean: dict
    var: dict
    cols: tuple

    @classmethod
    def fit(cls, train: DataFrame, cols=tuple(MODELS), smoothing: float = 1e-9) -> "GaussianNBStacker":
        return cls.fit_folds(train.withColumn("fold", F.lit(0)), [None], cols, smoothing)[None]

    @classmethod
    def fit_folds(cls, table: DataFrame, folds: list, cols=tuple(MODELS), smoothing: float = 1e-9) -> dict:
        """One stacker for each of ``folds``, fit on the rows of the other folds, in one pass."""
        middle = 0.5  # of probabilities; sums of squares around it lose no digits

        def summarize(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            x = x - middle
            return np.concatenate([np.concatenate([[(y == c).sum()], x[y == c].sum(axis=0), (x[y == c] ** 2).sum(axis=0)]) for c in (0, 1)])

        sums, fitted = _fold_sums(table, cols, summarize), {}
        for fold in folds:
            by_class = _without(sums, fold).reshape(2, -1)
            moments = lambda s: (s[1:1 + len(cols)] / s[0], s[1 + len(cols):] / s[0] - (s[1:1 + len(cols)] / s[0]) ** 2)
            eps = smoothing * moments(by_class.sum(axis=0))[1].max()
            found = {c: moments(by_class[c]) for c in (0, 1) if by_class[c, 0]}
            fitted[fold] = cls({c: by_class[c, 0] / by_class[:, 0].sum() for c in found},
                               {c: dict(zip(cols, (m + middle).tolist())) for c, (m, _) in found.items()},
                               {c: dict(zip(cols, (v + eps).tolist())) for c, (_, v) in found.items()}, tuple(cols))
        return fitted

    def log_joint(self, label: int) -> Column:
        s = F.lit(math.log(self.prior[label]))
        for c in self.cols:
            m, v = self.mean[label][c], self.var[label][c]
            s = s + F.lit(-0.5 * math.log(2 * math.pi * v)) - (F.col(c) - F.lit(m)) ** 2 / F.lit(2 * v)
        return s

    def probability(self, df: DataFrame, out: str = "p_nb") -> DataFrame:
        if 0 not in self.prior or 1 not in self.prior:
            only = 1.0 if 1 in self.prior else 0.0
            return df.withColumn(out, F.lit(only))
        return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(self.log_joint(0) - self.log_joint(1))))


@dataclass
class KernelSVMStacker:
    """Radial-kernel SVM approximated in random Fourier feature space.

    The features z(x) = sqrt(2/D) cos(Wx + b), W ~ N(0, 2g), approximate the
    kernel exp(-g|x-x'|^2).  The classifier is the least-squares SVM
    (0.5|w|^2 + C/2 * sum of squared margins errors on +-1 targets), whose
    solution is one pass of normal equations over a D x D Gram matrix: a
    fixed-size summary, unlike iterative hinge-loss solvers.
    """
    weights: np.ndarray
    offsets: np.ndarray
    coef: np.ndarray
    intercept: float
    cols: tuple

    @staticmethod
    def gamma(train: DataFrame, cols) -> float:
        stacked = train.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("x"))
        var = stacked.agg(F.var_pop("x")).first()[0] or 1.0
        return 1.0 / (len(cols) * var)

    @classmethod
    def fit(cls, train: DataFrame, cols=tuple(MODELS), c: float = 1.0, n_features: int = 200,
            seed: int = 42) -> "KernelSVMStacker":
        return cls.fit_folds(train.withColumn("fold", F.lit(0)), [None], cols, c, n_features, seed)[None]

    @classmethod
    def fit_folds(cls, table: DataFrame, folds: list, cols=tuple(MODELS), c: float = 1.0, n_features: int = 200,
                  seed: int = 42) -> dict:
        """One stacker for each of ``folds``, fit on the rows of the other folds.

        The kernel's width comes from the whole table, so Gram matrices add up over folds and one pass
        serves all stackers.
        """
        g = cls.gamma(table, cols)
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * g), size=(n_features, len(cols)))
        b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
        upper = np.triu_indices(n_features + 1)

        def summarize(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            z = np.column_stack([math.sqrt(2.0 / n_features) * np.cos(x @ w.T + b), np.ones(len(x))])
            return np.concatenate([(z.T @ z)[upper], z.T @ (2.0 * y - 1)])

        sums, fitted = _fold_sums(table, cols, summarize), {}
        for fold in folds:
            own, gram = _without(sums, fold), np.zeros((n_features + 1, n_features + 1))
            gram[upper] = own[:len(upper[0])]
            gram = gram + np.triu(gram, 1).T + np.diag(np.append(np.full(n_features, 1.0 / c), 0.0))
            coef = np.linalg.solve(gram, own[len(upper[0]):])
            fitted[fold] = cls(w, b, coef[:-1], float(coef[-1]), tuple(cols))
        return fitted

    def decision(self, df: DataFrame, out: str = "svm_margin") -> DataFrame:
        scale, w, b, coef, intercept = math.sqrt(2.0 / len(self.offsets)), self.weights, self.offsets, self.coef, self.intercept

        @F.pandas_udf("double")
        def margin(x: pd.DataFrame) -> pd.Series:
            return pd.Series(scale * np.cos(x.to_numpy() @ w.T + b) @ coef + intercept)

        return df.withColumn(out, margin(F.struct(*self.cols)))


@dataclass
class StackEnsemble:
    lr: LogisticStacker
    rf: ForestStacker
    nb: GaussianNBStacker
    svm: KernelSVMStacker

    @classmethod
    def fit(cls, train: DataFrame, cols=tuple(MODELS), seed: int = 42) -> "StackEnsemble":
        return cls.fit_folds(train.withColumn("fold", F.lit(0)), [None], cols, seed)[None]

    @classmethod
    def fit_folds(cls, table: DataFrame, folds: list, cols=tuple(MODELS), seed: int = 42) -> dict:
        """An ensemble for each of ``folds``, fit on the rows of the other folds.

        Forests are the only learners with a fit of their own for each fold; these run side by side.
        """
        def forest(fold: int | None) -> ForestStacker:
            return ForestStacker.fit(table if fold is None else table.filter(F.col("fold") != fold), cols, seed=seed)

        with ThreadPool(max(1, len(folds))) as pool:
            forests = pool.map(inheritable_thread_target(table.sparkSession)(forest), folds)
        lr, nb = LogisticStacker.fit_folds(table, folds, cols), GaussianNBStacker.fit_folds(table, folds, cols)
        svm = KernelSVMStacker.fit_folds(table, folds, cols, seed=seed)
        return {f: cls(lr[f], rf, nb[f], svm[f]) for f, rf in zip(folds, forests)}

    def save(self, spark, path: str) -> None:
        """Store the four fitted learners below ``path`` (the forest as an MLlib model, JSON parameters)."""
        self.rf.model.save(f"{path}/rf")
        params = {
            "cols": list(self.nb.cols),
            "lr": {"weights": self.lr.weights.tolist(), "intercept": self.lr.intercept},
            "nb": {"prior": self.nb.prior, "mean": self.nb.mean, "var": self.nb.var},
            "svm": {"weights": self.svm.weights.tolist(), "offsets": self.svm.offsets.tolist(),
                    "coef": self.svm.coef.tolist(), "intercept": self.svm.intercept},
        }
        spark.createDataFrame([(json.dumps(params),)], "value string").coalesce(1).write.text(f"{path}/params")

    @classmethod
    def load(cls, spark, path: str) -> "StackEnsemble":
        from pyspark.ml.classification import RandomForestClassificationModel
        params = json.loads(spark.read.text(f"{path}/params", wholetext=True).first()[0])
        cols = tuple(params["cols"])

        def by_label(d):
            return {int(k): v for k, v in d.items()}
        nb = params["nb"]
        svm = params["svm"]
        return cls(LogisticStacker(np.array(params["lr"]["weights"]), params["lr"]["intercept"], cols),
                   ForestStacker(RandomForestClassificationModel.load(f"{path}/rf"), cols),
                   GaussianNBStacker(by_label(nb["prior"]), by_label(nb["mean"]), by_label(nb["var"]), cols),
                   KernelSVMStacker(np.array(svm["weights"]), np.array(svm["offsets"]),
                                    np.array(svm["coef"]), float(svm["intercept"]), cols))

    def classify(self, df: DataFrame) -> DataFrame:
        """Adds p_lr, p_rf, p_nb, svm_margin and the classes lr, rf, nb, svm, vote."""
        out = self.lr.probability(df)
        out = self.rf.probability(out)
        out = self.nb.probability(out)
        out = self.svm.decision(out)
        out = out.withColumns({
            "lr": (F.col("p_lr") > 0.5).cast("int"),
            "rf": (F.col("p_rf") > 0.5).cast("int"),
            "nb": (F.col("p_nb") > 0.5).cast("int"),
            "svm": (F.col("svm_margin") > 0).cast("int"),
        })
        return out.withColumn("vote", hard_vote_expr())


def hard_vote_expr(cols=tuple(LEARNERS)) -> Column:
    """Majority of four binary classes; a two-two tie gives class 0."""
    return (sum(F.col(c) for c in cols) >= 3).cast("int")


def cross_validate(level2: DataFrame, k: int = 5, cols=tuple(MODELS), seed: int = 42):
    """Fit an ensemble per fold on the other folds; accuracy of each learner on both sides.

    Each fold's ensemble classifies the whole level-two table once; rows of
    that fold are its validation side, the rest its training side.
    """
    present = sorted(r[0] for r in level2.select("fold").distinct().collect())
    folds = [f for f in range(k) if f in present and len(present) > 1]
    ensembles, parts = StackEnsemble.fit_folds(level2, folds, cols, seed), []
    for f, ens in ensembles.items():
        side = F.when(F.col("fold") == f, F.lit("val")).otherwise(F.lit("train"))
        parts.append(ens.classify(level2).select(F.lit(f).alias("model_fold"), side.alias("split"), "label",
                                                 *LEARNERS, "vote"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    outcomes = F.array(*[F.struct(F.lit(name).alias("learner"),
                                  (F.col(name) == F.col("label")).cast("double").alias("ok"))
                         for name in LEARNERS + ["vote"]])
    long = rows.select("model_fold", "split", F.explode(outcomes).alias("_o"))
    report = long.groupBy(F.col("model_fold").alias("fold"), F.col("_o.learner").alias("learner"), "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_o.ok").alias("accuracy"))
    return report, ensembles


def stacked_classes(ensembles: dict, test: DataFrame) -> DataFrame:
    """Each fold ensemble's vote per test document, then the majority over folds."""
    rows, votes = test, []
    for f, ens in sorted(ensembles.items()):
        rows = ens.classify(rows).select(*test.columns, *votes, F.col("vote").alias(f"v{f}"))
        votes.append(f"v{f}")
    majority = (sum(F.col(c) for c in votes) * 2 > len(votes)).cast("int")
    return rows.select(F.col("doc_id").alias("Id"), majority.alias("Category"))
