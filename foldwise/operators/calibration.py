"""Judge and correct scorers by their out-of-fold record."""

from __future__ import annotations

import math
from itertools import combinations

import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators.scores import MODELS


def calibrate(rows: DataFrame, out_of_fold: DataFrame, models=tuple(MODELS)) -> DataFrame:
    """Replace each scorer's column in ``rows`` by the share of positive documents that it stands for.

    Per scorer a non-decreasing curve with the least squared error is fit to ``out_of_fold`` (model,
    probability, label). It is straight between neighbouring probabilities and level beyond the outermost.
    A scorer without such rows gets null.
    """
    # Equal probabilities are one weighted point, so the fit grows with their number only.
    points = out_of_fold.groupBy("model", "probability").agg(
        F.avg(F.col("label").cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    for model in models:
        own = points.filter(F.col("model") == model)
        if own.isEmpty():
            rows = rows.withColumn(model, F.lit(None).cast("double"))
            continue
        curve = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight").fit(own)
        value = curve.setFeaturesCol(model).setPredictionCol("_calibrated").transform(rows)
        rows = value.withColumn(model, F.col("_calibrated")).drop("_calibrated")
    return rows


def sign_test(first: int, second: int) -> float:
    """The chance that as many tosses of a fair coin as ``first + second`` fall at least as unevenly.

    Values below 1e-9 are given as 0.
    """
    n, k = first + second, min(first, second)
    if first == second:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    tail = 0.0
    while k >= 0 and term > tail * 1e-17:
        tail += term
        term *= k / (n - k + 1)
        k -= 1
    chance = min(1.0, 2 * tail)
    return chance if chance >= 1e-9 else 0.0


@F.pandas_udf(T.DoubleType())
def _sign_test(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([sign_test(int(a), int(b)) for a, b in zip(first, second)], dtype="float64")


def compare_accuracy(rows: DataFrame, contenders: list[str]) -> DataFrame:
    """Every pair of ``contenders`` (columns of class 1 probabilities) with the documents that only one gets right.

    One pass over ``rows`` counts all pairs. ``gain`` is the second one's lead in accuracy, and ``p_value``
    the chance of at least such a difference between equally good scorers.
    """
    right = lambda c: (F.col(c) > 0.5).cast("int") == F.col("label")
    only = lambda a, b: F.count(F.when(right(a) & ~right(b), 1))

    def pair(a: str, b: str) -> Column:
        return F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"), F.count(F.lit(1)).alias("n_docs"),
                        only(a, b).alias("only_first"), only(b, a).alias("only_second"))

    pairs = rows.agg(F.array(*[pair(a, b) for a, b in combinations(contenders, 2)]).alias("pairs")).select(F.inline("pairs"))
    lead = (F.col("only_second") - F.col("only_first")) / F.nullif(F.col("n_docs"), F.lit(0))
    return pairs.withColumns({"gain": lead, "p_value": _sign_test("only_first", "only_second")})
