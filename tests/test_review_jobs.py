"""Repeated texts, sequence lengths and word weights against brute-force computations."""

import random
import time
from itertools import combinations

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same
from foldwise.functions.text import tokens
from foldwise.plans import common, model_jobs, token_jobs


def groups(sets: dict, percent: int) -> dict:
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        common_items = len(sets[a] & sets[b])
        alike = sets[a] == sets[b] or (common_items and 100 * common_items >= percent * len(sets[a] | sets[b]))
        if alike and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    size = pd.Series(list(group.values())).value_counts()
    return {d: g for d, g in group.items() if size[g] > 1}


def test_sequence_length_report(spark, sf001):
    found = {(r.tokenizer, r.max_len): r for r in token_jobs.sequence_length_report(spark, sf001).collect()}
    assert len(found) == 6
    oof = {(r.model, r.doc_id): (r.probability > 0.5) == r.label for r in common.out_of_fold(spark, sf001).collect()}
    for name, model, table, column in (("wordpiece", "bert", token_jobs.wordpiece_encode, "piece_ids"), ("bpe", "gpt", token_jobs.gpt_encoded, "ids")):
        docs = [(r.split, r.doc_id, len(r[column])) for r in table(spark, sf001).collect()]
        for limit in (128, 256, 512):
            right = {cut: [oof[model, d] for s, d, n in docs if s == "train" and (model, d) in oof and (n > limit - 2) == cut] for cut in (True, False)}
            mean = lambda values: sum(values) / len(values) if values else None
            row = found[name, limit]
            assert_same([tuple(row)[2:]], [(len(docs), sum(n > limit - 2 for *_, n in docs), sum(min(n, limit - 2) for *_, n in docs) / sum(n for *_, n in docs),
                                            mean(right[True]), mean(right[False]))])


def test_sentiment_terms_match_sql(spark, sf001):
    docs = common.cleaned(spark, sf001).filter("split = 'train'").join(common.folds(spark, sf001).select("doc_id", "label"), "doc_id")
    tokens_table = docs.select("doc_id", "label", F.explode(tokens(F.col("text"))).alias("token")).toPandas()
    con = duckdb.connect()
    con.register("tokens", tokens_table)
    assert_same(model_jobs.sentiment_terms(spark, sf001).collect(), con.execute(model_jobs.SENTIMENT_TERMS_SQL).fetchall())
