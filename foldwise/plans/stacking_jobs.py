"""Stacked-ensemble jobs: the four stackers, their vote, cross-validation and
the stacked submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import stacking
from foldwise.plans import common
from foldwise.session import materialize


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return materialize(common.level_two(spark, root)), materialize(common.test_features(spark, root))


def stack_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic stacker on all out-of-fold rows; probability per test document."""
    train, test = _tables(spark, root)
    out = stacking.LogisticStacker.fit(train).probability(test, "probability")
    return out.select("doc_id", "probability", (F.col("probability") > 0.5).cast("int").alias("category"))


def stack_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Ten depth-3 bootstrap trees (seed 42); mean leaf share of class 1 per test document."""
    train, test = _tables(spark, root)
    out = stacking.ForestStacker.fit(train).probability(test, "probability")
    return out.select("doc_id", "probability", (F.col("probability") > 0.5).cast("int").alias("category"))


def stack_gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes stacker; class-1 posterior per test document."""
    train, test = _tables(spark, root)
    out = stacking.GaussianNBStacker.fit(train).probability(test, "probability")
    return out.select("doc_id", "probability", (F.col("probability") > 0.5).cast("int").alias("category"))


def stack_kernel_svm(spark: SparkSession, root: str) -> DataFrame:
    """Approximate radial-kernel SVM stacker; class per test document."""
    train, test = _tables(spark, root)
    out = stacking.KernelSVMStacker.fit(train).decision(test, "_m")
    return out.select("doc_id", (F.col("_m") > 0).cast("int").alias("category"))


def hard_vote(spark: SparkSession, root: str) -> DataFrame:
    """The four stackers' test classes and their majority vote (2-2 goes to 0)."""
    train, test = _tables(spark, root)
    ens = stacking.StackEnsemble.fit(train)
    return ens.classify(test).select("doc_id", "lr", "rf", "nb", "svm", "vote")


def cross_validate_stacker(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation accuracy of each stacker and the vote, per level-two fold."""
    report, _ = stacking.cross_validate(materialize(common.level_two(spark, root)))
    return report.select(F.col("fold").cast("int"), "learner", "split", "n", "accuracy")


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean validation accuracy at every margin of the fold-by-learner table."""
    report = cross_validate_stacker(spark, root).filter(F.col("split") == "val")
    return report.cube("fold", "learner").agg(F.avg("accuracy").alias("mean_accuracy")).select(
        F.col("fold").cast("int"), "learner", "mean_accuracy")


def stacked_submission(spark: SparkSession, root: str, ensembles: dict | None = None) -> DataFrame:
    """Majority over the five fold ensembles' votes for every complete test document.

    ``ensembles`` are fitted ones by fold, as cross-validation returns and stores them; without them
    they are fit here.
    """
    if ensembles is None:
        _, ensembles = stacking.cross_validate(materialize(common.level_two(spark, root)))
    return stacking.stacked_classes(ensembles, common.test_features(spark, root))
