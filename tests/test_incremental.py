"""Repeated merges, several streams into one store, and folders with misleading names."""

import datetime as dt
import math
import os
from collections import Counter

import pytest

from foldwise.functions.text import tokens
from foldwise.operators.corpus import load_documents
from foldwise.sources.files import read_labeled_corpus, read_unlabeled_corpus
from foldwise.sources.tables import REVIEW_FILES

DAY = dt.datetime(2025, 1, 6)


def files(spark, *rows):
    return spark.createDataFrame([(path, text, None, DAY) for path, text in rows], REVIEW_FILES)


def probabilities(train: list, texts: dict) -> dict:
    """Multinomial naive Bayes by its definition."""
    counts = [Counter(t for label, tokens in train if label == c for t in tokens) for c in (0, 1)]
    known, n = set(counts[0]) | set(counts[1]), [sum(label == c for label, _ in train) for c in (0, 1)]
    total = [c.total() + len(known) for c in counts]
    score = lambda c, tokens: math.log(n[c] / len(train)) + sum(math.log((counts[c][t] + 1) / total[c]) for t in tokens if t in known)
    return {doc: 1 / (1 + math.exp(min(700, score(0, t) - score(1, t)))) for doc, t in texts.items()}


def test_review_folder_below_latest(spark, scratch):
    root = f"{scratch}/latest/test/imdb"
    for path in ("train/pos/1_9.txt", "train/neg/2_1.txt", "test/3.txt"):
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as out:
            out.write("text")
    assert sorted(r.path for r in read_labeled_corpus(spark, root).collect()) == ["train/neg/2_1.txt", "train/pos/1_9.txt"]
    assert [r.path for r in read_unlabeled_corpus(spark, f"file://{root}/").collect()] == ["test/3.txt"]
