"""Hand-worked cases for the operators, on small frames built here."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.functions import text as tx
from foldwise.functions.mathfn import argmax_class, softmax_last, threshold_class
from foldwise.operators import corpus, ordering, scores, stacking, vocab


def one_col(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_review_paths(spark):
    df = spark.createDataFrame([("train/pos/1001_7.txt",), ("train/neg/1001_2.txt",), ("test/55.txt",),
                                ("train/pos/3_11.txt",), ("train/pos/3_7 (1).txt",), ("train/unsup/4_0.txt",),
                                ("test/1_2.txt",), ("TEST/5.TXT",)], "path string")
    out = {r["path"]: r for r in corpus.derive_document_ids(df).collect()}
    assert (out["train/pos/1001_7.txt"]["doc_id"], out["train/pos/1001_7.txt"]["label"],
            out["train/pos/1001_7.txt"]["score"]) == (13501, 1, 7)
    assert (out["train/neg/1001_2.txt"]["doc_id"], out["train/neg/1001_2.txt"]["label"]) == (1001, 0)
    assert out["test/55.txt"]["doc_id"] == 55 and out["test/55.txt"]["label"] is None
    for bad in ["train/pos/3_11.txt", "train/pos/3_7 (1).txt", "train/unsup/4_0.txt", "test/1_2.txt", "TEST/5.TXT"]:
        assert out[bad]["valid"] is False and out[bad]["doc_id"] is None


def test_load_documents_versions_and_collisions(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 9)
    rows = [("train/pos/1_7.txt", "old", None, t0), ("train/pos/1_7.txt", "new", None, t1),
            ("train/pos/1_7.txt", None, None, dt.datetime(2025, 2, 1)),
            ("train/neg/2_3.txt", "b", None, t0), ("train/neg/2_3.txt", "c", None, t0),
            ("train/neg/5_1.txt", "x", None, t0), ("train/neg/5_2.txt", "y", None, t0),
            ("bad.txt", "z", None, t0), ("test/7.txt", "", None, t0)]
    df = spark.createDataFrame(rows, "path string, text string, url string, modified timestamp")
    kept, rejected = corpus.load_documents(df)
    got = {(r["split"], r["doc_id"]): r["text"] for r in kept.collect()}
    assert got == {("train", 12501): "new", ("train", 2): "c", ("test", 7): ""}
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["bad_path", "duplicate_id", "duplicate_id", "unreadable"]


def test_loading_moves_texts_once(spark):
    files = spark.createDataFrame([("test/1.txt", "a", None, None)], "path string, text string, url string, modified timestamp")
    plan = corpus.load_documents(files)[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_clean_markup_rules(spark):
    out = one_col(spark, ["a &amp; b", "it&#39;s", "&lt;b&gt;", "x<br /><br />y", "1 @.@ 5", "<unk>",
                          "a  \\ b", "tab\there  two"], tx.clean_markup)
    assert out == ["a && b", "it&'s", "<b>", "x\n\ny", "1.5", "u_n", "a \\ b", "tab\there two"]


def test_standardize(spark):
    out = one_col(spark, ["wow!!!(ok)", "a—b…", "  x \n\t y  ", "a!?b"], tx.standardize)
    assert out == ["wow !!! ( ok )", "a - b...", "x \n y", "a ! ? b"]


def test_repair_idempotent(spark):
    # Made-up damaged text for the test: mojibake, curly quotes, CR LF, a control character.
    vals = ["donâ€™t", "“quoted”", "a\r\nb\rc", "bad\x07bell", "é"]
    once = one_col(spark, vals, tx.repair)
    assert once == ["don't", '"quoted"', "a\nb\nc", "badbell", "é"]
    assert one_col(spark, once, tx.repair) == once


def test_tokens_and_sentences(spark):
    assert one_col(spark, ["It's 10/10!"], tx.tokens)[0] == ["it", "'", "s", "10", "/", "10", "!"]
    assert one_col(spark, ["Good. Very good!! 1.5 stars"], tx.sentences)[0] == \
        ["Good.", "Very good!!", "1.5 stars"]
    assert one_col(spark, ["  ", ""], tx.sentences) == [[], []]


def test_bpe_word():
    ranks = {("l", "o"): 0, ("lo", "w</w>"): 1}
    assert vocab.bpe_word("low", ranks) == ["low</w>"]
    assert vocab.bpe_word("lower", ranks) == ["lo", "w", "e", "r</w>"]
    assert vocab.bpe_word("a", ranks) == ["a</w>"]


def test_wordpiece_word():
    voc = {"un": 1, "##aff": 2, "##able": 3, "a": 4}
    assert vocab.wordpiece_word("unaffable", voc) == ["un", "##aff", "##able"]
    assert vocab.wordpiece_word("unx", voc) == ["[UNK]"]
    assert vocab.wordpiece_word("a" * 101, voc) == ["[UNK]"]
    assert vocab.basic_words("Héllo, WORLD!") == ["hello", ",", "world", "!"]


def test_links_and_classes(spark):
    df = spark.createDataFrame([([2.0, 1.0], 0.5)], "logits array<double>, p double")
    r = df.select(softmax_last(F.col("logits")).alias("s"), argmax_class(F.col("logits")).alias("a"),
                  (1 / (1 + F.exp(-F.element_at("logits", -1)))).alias("sig"),
                  threshold_class(F.col("p")).alias("t")).first()
    assert abs(r["s"] - 0.268941) < 1e-6 and r["a"] == 0 and abs(r["sig"] - 0.731059) < 1e-6 and r["t"] == 0


def test_blends(spark):
    df = spark.createDataFrame([(1, 0.1, 0.6, 0.9)], "doc_id long, ulmfit double, gpt double, bert double")
    mean = scores.blend(df).first()["blend"]
    weighted = scores.blend(df, scores.BLEND_WEIGHTS).first()["blend"]
    assert abs(mean - 0.533333) < 1e-6 and abs(weighted - 0.471429) < 1e-6
    assert [r["Category"] for r in scores.submission(scores.blend(df, scores.BLEND_WEIGHTS)).collect()] == [0]
    with pytest.raises(ValueError):
        scores.check_weight_list([("bert", 2.0), ("bert", 3.0), ("gpt", 2.0), ("ulmfit", 1.0)], scores.MODELS)
    with pytest.raises(ValueError):
        scores.check_weight_list([("bert", 2.0), ("gpt", 2.0)], scores.MODELS)


def test_hard_vote(spark):
    df = spark.createDataFrame([(1, 1, 0, 0), (1, 1, 1, 0), (0, 0, 0, 1)], "lr int, rf int, nb int, svm int")
    assert [r[0] for r in df.select(stacking.hard_vote_expr()).collect()] == [0, 1, 0]


def test_batches(spark):
    df = spark.createDataFrame([(i, i, 0) for i in range(10)], "doc_id long, pos long, fold int")
    got = sorted((r["batch_no"], r["batch_rows"]) for r in ordering.assign_batches(df, 4).collect())
    assert sorted(set(got)) == [(0, 4), (1, 4), (2, 2)]
    kept = ordering.assign_batches(df, 4, drop_last=True).select("batch_no").distinct().count()
    assert kept == 2


def test_gaussian_nb_matches_closed_form(spark):
    rows = [(0, 0.1, 0.2, 0.3), (0, 0.2, 0.1, 0.2), (0, 0.15, 0.25, 0.1),
            (1, 0.8, 0.9, 0.7), (1, 0.9, 0.7, 0.8), (1, 0.7, 0.8, 0.95)]
    df = spark.createDataFrame(rows, "label int, ulmfit double, gpt double, bert double")
    nb = stacking.GaussianNBStacker.fit(df)
    x = {"ulmfit": 0.5, "gpt": 0.5, "bert": 0.5}
    p = nb.probability(spark.createDataFrame([x])).first()["p_nb"]

    def joint(c):
        sub = [r for r in rows if r[0] == c]
        s = math.log(len(sub) / len(rows))
        for j, name in enumerate(["ulmfit", "gpt", "bert"], start=1):
            vals = [r[j] for r in sub]
            m = sum(vals) / len(vals)
            eps = 1e-9 * max(sum((r[k] - sum(q[k] for q in rows) / 6) ** 2 for r in rows) / 6 for k in (1, 2, 3))
            v = sum((t - m) ** 2 for t in vals) / len(vals) + eps
            s += -0.5 * math.log(2 * math.pi * v) - (x[name] - m) ** 2 / (2 * v)
        return s
    expect = 1 / (1 + math.exp(joint(0) - joint(1)))
    assert abs(p - expect) < 1e-9


def test_fixed_fold_size(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
    out = ordering.assign_folds(df, k=2, fold_size=3).collect()
    by_pos = {r["pos"]: r["fold"] for r in out}
    assert [by_pos[p] for p in range(10)] == [0, 0, 0, 1, 1, 1, None, None, None, None]
    train, val = ordering.kfold_split(ordering.assign_folds(df, k=5, fold_size=2), 1)
    assert sorted(r["pos"] for r in val.collect()) == [2, 3]
    assert train.count() + val.count() == 10


def test_small_checks(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([(1, " \t "), (2, "ok"), (3, " ")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus.drop_blank_text(df, "text").collect()] == [2]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])
    conformed = corpus.conform_columns(df, schema)
    assert conformed.columns == ["doc_id", "score"] and conformed.filter("score IS NULL").count() == 3
    train = spark.createDataFrame([(1,), (2,)], "doc_id long")
    val = spark.createDataFrame([(2,), (3,)], "doc_id long")
    assert [r[0] for r in corpus.split_overlap(train, val, "doc_id").collect()] == [2]
    assert corpus.duplicate_keys(spark.createDataFrame([(1,), (1,), (2,)], "k int"), "k").collect()[0]["k"] == 1


def test_tokenizer_files(spark, scratch):
    import json
    import os
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/vocab.json", "w") as f:
        json.dump({"a": 0, "b</w>": 1}, f)
    with open(f"{scratch}/merges.txt", "w") as f:
        f.write("#version: 0.2\nl o\nlo w</w>\n")
    from foldwise.sources import files
    voc = {r["token"]: r["token_id"] for r in files.read_vocabulary(spark, f"{scratch}/vocab.json").collect()}
    assert voc == {"a": 0, "b</w>": 1}
    ranked, bad = vocab.ranked_merges(files.read_merges(spark, f"{scratch}/merges.txt"))
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(0, "l", "o"), (1, "lo", "w</w>")]
    assert bad.count() == 0


def test_basic_words_fast_paths_match_specification():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Unassigned code points are left out: the two Unicode databases differ in age.
    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(blacklist_categories=("Cn",)), max_size=80))
    def check(t):
        assert vocab.basic_words(t) == vocab.basic_words_by_char(t)
    check()
    # Made-up odd text for the test: separators, zero-width and replacement characters.
    for t in ["Café naïve x​y—z�!", "a\x0bb\x0cc\x1fd\x7fe", "It's 10/10!!"]:
        assert vocab.basic_words(t) == vocab.basic_words_by_char(t)


def test_numbering_spreads_ties(spark):
    """A third of all rows ties in the first column; no range gets more than a part of them."""
    rows = spark.range(30_000).selectExpr("id % 2 AS g", "IF(id % 3 = 0, 0, id) AS n", "id", "int(0) AS row")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share a task
    try:
        numbered = ordering.number_rows(rows.repartition(5), ["n", "id"], within=["g"], total="all")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = numbered.orderBy("g", "row_no").collect()
    assert [(r.g, r.n, r.id) for r in found] == sorted((i % 2, 0 if i % 3 == 0 else i, i) for i in range(30_000))
    assert [r.row_no for r in found] == [*range(15_000)] * 2 and {r["all"] for r in found} == {15_000}
    parts = numbered.filter("n = 0").groupBy(F.spark_partition_id()).count()
    assert parts.agg(F.max("count")).first()[0] < 5_000


def test_slices_are_handed_on():
    """Results leave in small parts, and no part is made before it is asked for."""
    made = []

    def upper(some):
        made.append(len(some))
        return pa.array([t and t.upper() for t in some.to_pylist()], pa.string())

    parts = tx.map_slices(iter([pa.array(["a", None, "b", "c", "d"]), pa.array([], pa.string()), pa.array(["e"])]), upper, rows=2)
    assert next(parts).to_pylist() == ["A", None] and made == [2]
    assert [p.to_pylist() for p in parts] == [["B", "C"], ["D"], ["E"]]
