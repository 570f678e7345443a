"""foldwise: the data work of cross-validated text classification as Spark jobs.

Corpus loading, reproducible folds, tokenization, training-example generation,
per-fold model fitting and scoring, blending and stacking of out-of-fold
predictions, and evaluation metrics, all as DataFrame -> DataFrame operators.
"""

__version__ = "0.1.0"
