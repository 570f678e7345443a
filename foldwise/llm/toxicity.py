"""Score texts for toxicity with a weighted pattern grammar over clauses.

Small transducers read a clause word by word: one tracks who is addressed, one negation, one
reported speech, and two weigh insults and threats. They are composed into one machine whose
output is the weight of the matched clause, so "you idiot" counts for more than "he said idiot is
not ...". The insult words are a short list plus word stems learned from labelled texts; a
logistic curve over the clause weights gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import near_copies
from foldwise.session import materialize

INSULTS = "idiot moron scum trash loser clown stupid pathetic worthless disgusting".split()
THREATS = "kill hurt destroy beat shoot stab burn".split()
TARGETS = "you your he she they him her them his their du ihr tu vous toi vosotros usted".split()
NEGATIONS = "not never no none neither nor without nicht kein keine pas jamais nunca".split()
REPORTS = "said says told wrote writes quoted called alleged sagte dit dijo".split()
CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"\w+")
# Labelled texts that the stems and the curve are learned from, at most.
LABELLED_ROWS = 20_000
# Lengths of learned stems, and independent toxic texts a stem needs.
STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_TEXTS = 6


@dataclass(frozen=True)
class Transducer:
    """Reads word classes; a step goes from (state, class) to (state, factor). Other classes stay put."""

    steps: dict[tuple[str, str], tuple[str, float]]
    start: str = ""

    def __or__(self, other: Transducer) -> Transducer:
        """The machine that runs both side by side and multiplies their factors."""
        states = lambda t: {t.start} | {s for s, _ in t.steps} | {s for s, _ in t.steps.values()}
        classes = {c for _, c in [*self.steps, *other.steps]}
        steps = {}
        for a, b, c in product(states(self), states(other), classes):
            (to_a, x), (to_b, y) = self.steps.get((a, c), (a, 1.0)), other.steps.get((b, c), (b, 1.0))
            steps[f"{a}|{b}", c] = (f"{to_a}|{to_b}", x * y)
        return Transducer(steps, f"{self.start}|{other.start}")


# Word classes: I insult, H threat, T target, N negation, R report. A class scores if a machine
# gives it a factor; context machines leave words before them as they are.
GRAMMAR = (
    Transducer({("", "T"): ("aimed", 1.0), ("aimed", "I"): ("aimed", 1.5), ("aimed", "H"): ("aimed", 1.0), ("", "H"): ("", 0.1)})
    | Transducer({("", "N"): ("negated", 1.0), ("negated", "I"): ("", 0.5), ("negated", "H"): ("", 0.2)})
    | Transducer({("", "R"): ("reported", 1.0), ("reported", "I"): ("reported", 0.6), ("reported", "H"): ("reported", 0.3)})
)


class Grammar:
    """Weighs the clauses of a text. ``stems`` maps learned insult stems to their weights."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.listed = {w: (c, 1.0) for c, words in (("R", REPORTS), ("N", NEGATIONS), ("T", TARGETS), ("H", THREATS), ("I", INSULTS)) for w in words}
        self.known: dict[str, tuple[str, float] | None] = {}

    def word_class(self, word: str) -> tuple[str, float] | None:
        if word in self.listed:
            return self.listed[word]
        weight = max(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS)
        return ("I", weight) if weight else None

    def clause_weight(self, words: list[str]) -> float:
        state, total = GRAMMAR.start, 0.0
        for word in words:
            if entry := self.word_class(word):
                state, factor = GRAMMAR.steps[state, entry[0]]
                total += factor * entry[1] * (entry[0] in "IH")
        return total

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight of all matched clauses, of the heaviest one, and weight for each hundred words."""
        text = text.lower()
        words = WORD.findall(text)
        known = self.known
        if len(known) > 500_000:
            known.clear()
        scoring = False
        for word in set(words):
            if word not in known:
                entry = self.word_class(word)
                known[word] = entry is not None and entry[0] in "IH"
            scoring |= known[word]
        if not scoring:
            return 0.0, 0.0, 0.0
        weights = [self.clause_weight(WORD.findall(c)) for c in CLAUSE.findall(text)]
        total = sum(weights)
        return float(np.log1p(total)), float(np.log1p(max(weights))), total / (len(words) + 20) * 100


def copy_groups(labelled: DataFrame) -> dict[int, int]:
    """The group of every text in ``labelled`` (doc, text) that has a near copy there, by signatures alone.

    Texts meet in the bands of their signatures, as all near copies do. There are at most as many rows as a
    model learns from, of a few hundred bytes each, so the driver links them.
    """
    signed = near_copies.signed_texts(labelled.select("doc", "text"), 2).filter("n_shingles > 0").select(
        "doc", "set_key", "bands", "signature").toPandas().sort_values("doc")
    group = {}

    def first(doc: int) -> int:
        while (above := group.get(doc, doc)) != doc:
            group[doc] = doc = group.get(above, above)
        return doc

    for _, same in signed.groupby("set_key").doc:
        group.update(dict.fromkeys(same.array[1:], same.array[0]))
    signed = signed.drop_duplicates("set_key")
    banded = signed.explode("bands")
    banded = banded[banded.duplicated("bands", keep=False)]
    for _, met in banded.drop_duplicates(["doc", "bands"]).groupby("bands"):
        for doc, root in zip(met.doc, near_copies.alike_roots(met)):
            one, other = sorted((first(doc), first(root)))
            group[other] = one
    return {int(doc): int(first(doc)) for doc in group}


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts in ``labelled`` (doc, text, toxic), with weights up to 1.

    Copies would make chance words look telling, so a group of near copies counts once for each label.
    """
    groups = labelled.sparkSession.createDataFrame(list(copy_groups(labelled).items()), "doc long, copied long")
    texts = labelled.join(groups, "doc", "left").groupBy(F.coalesce("copied", "doc"), "toxic").agg(F.min("text").alias("text"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    stems = [F.transform(F.filter(words, lambda w: F.char_length(w) >= n), lambda w: F.substring(w, F.lit(1), n))
             for n in map(F.lit, STEM_LENGTHS)]
    counts = texts.select("toxic", F.explode(F.array_distinct(F.concat(*stems))).alias("stem"))
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    share = (F.col("bad") / (F.col("n") + 1)).alias("share")
    told = counts.filter(F.col("bad") >= STEM_TEXTS).select("stem", share).filter("share >= 0.8")
    return {r["stem"]: r["share"] for r in told.collect()}


def fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return beta


@dataclass
class ToxicityModel:
    """What ``fit_toxicity`` learns: insult stems and the coefficients of the curve."""

    stems: dict[str, float]
    curve: np.ndarray

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        grammar = Grammar(self.stems)
        x = np.array([grammar.features(t or "") for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(x @ self.curve[:-1] + self.curve[-1], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, key: str = "doc_id") -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (key, toxic 0 or 1) marks.

    Of more labelled rows than ``rows``, those with the smallest hashes of their keys are taken.
    Without labels, every text gets the same score, below 0.5.
    """
    chosen = labels.filter(F.col("toxic").isNotNull() & F.col(key).isNotNull()).select(key, "toxic")
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(rows)  # keys only: a few hundred kilobytes
    texts = materialize(docs.select(key, F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), key)
                        .select(F.monotonically_increasing_id().alias("doc"), "text", "toxic"))
    stems = learn_stems(texts)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(stems)
        for batch in batches:
            out = pd.DataFrame([grammar.features(t) for t in batch.text], columns=["total", "most", "share"])
            yield out.assign(toxic=batch.toxic.astype(float))

    found = texts.mapInPandas(features, "total double, most double, share double, toxic double").toPandas()
    if found.empty:
        return ToxicityModel({}, np.array([0.0, 0.0, 0.0, -1.0]))
    return ToxicityModel(stems, fit_curve(found[["total", "most", "share"]].to_numpy(), found.toxic.to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out`` (0 to 1, higher for toxic texts) to every row; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(out, score(F.col(text)))


def held_out(key: str = "doc_id"):
    """True for the fifth of the keys that models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, by a model learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
