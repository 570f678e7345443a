"""Numeric column expressions: links, losses and class decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """Logistic link, computed without overflow for large |z|."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z)))


def softmax_last(logits: Column, temperature: float = 1.0) -> Column:
    """Probability of the last class of a logit vector (max subtracted first)."""
    t = F.lit(float(temperature))
    m = F.array_max(logits)
    denom = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp((x - m) / t))
    last = F.element_at(logits, -1)
    return F.exp((last - m) / t) / denom


def threshold_class(p: Column, threshold: float = 0.5) -> Column:
    """1 when p is strictly above the threshold; null for NaN or null p."""
    return (F.when(F.isnan(p) | p.isNull(), F.lit(None))
            .otherwise((p > F.lit(float(threshold))).cast("int")))


def argmax_class(logits: Column) -> Column:
    """0-based index of the first largest element; null for NaN entries."""
    has_nan = F.exists(logits, lambda x: F.isnan(x))
    return (F.when(has_nan | logits.isNull(), F.lit(None))
            .otherwise((F.array_position(logits, F.array_max(logits)) - 1).cast("int")))


def clipped_log_loss(y: Column, p: Column) -> Column:
    """Binary cross-entropy with each log clipped at -100.

    ``ln(0)`` is null in Spark; ``greatest`` skips nulls, so the clip also
    covers probabilities of exactly 0 or 1.
    """
    lp = F.greatest(F.ln(p), F.lit(-100.0))
    lq = F.greatest(F.ln(F.lit(1.0) - p), F.lit(-100.0))
    return -(y * lp + (F.lit(1.0) - y) * lq)


def bce_with_logit(z: Column, y: Column) -> Column:
    """Numerically stable binary cross-entropy on one logit."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
