"""Laws of the jobs on the real tables: partitions, gaps, lengths, rates, leakage."""

import pytest
from pyspark.sql import functions as F

from foldwise.operators import ordering, vocab
from foldwise.plans import common, corpus_jobs, model_jobs, token_jobs


def test_folds_partition_and_balance(spark, sf001):
    folds = corpus_jobs.assign_folds(spark, sf001)
    n = folds.count()
    assert folds.select("doc_id").distinct().count() == n
    pos = sorted(r[0] for r in folds.select("pos").collect())
    assert pos == list(range(n))
    sizes = [r[1] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_folds_do_not_depend_on_partitioning(spark, sf001):
    lab = common.labelled(spark, sf001).select("doc_id", "label")
    a = {tuple(r) for r in ordering.assign_folds(lab.repartition(1)).select("doc_id", "pos", "fold").collect()}
    b = {tuple(r) for r in ordering.assign_folds(lab.repartition(13)).select("doc_id", "pos", "fold").collect()}
    assert a == b


def test_number_rows_generic(spark):
    df = spark.createDataFrame([(s, i * 7 % 101) for s in ("a", "b") for i in range(101)], "g string, k long")
    out = ordering.number_rows(df, ["k"], within=["g"])
    for g in ("a", "b"):
        rows = sorted((r["k"], r["row_no"]) for r in out.filter(F.col("g") == g).collect())
        assert [r[1] for r in rows] == list(range(101))


def test_feature_lengths(spark, sf001):
    feats = token_jobs.bert_classifier_features(spark, sf001)
    bad = feats.filter((F.size("input_ids") != 512) | (F.size("input_mask") != 512) | (F.size("segment_ids") != 512))
    assert bad.count() == 0
    test_rows = feats.filter(F.col("split") == "test")
    assert test_rows.filter(F.col("fold").isNotNull() | (F.col("label") != -1.0)).count() == 0


def test_word_pieces_join_back(spark, sf001):
    pieces = token_jobs.wordpiece_encode(spark, sf001).limit(50).collect()
    for r in pieces:
        words, cur = [], ""
        for p in r["pieces"]:
            if p.startswith("##"):
                cur += p[2:]
            else:
                if cur:
                    words.append(cur)
                cur = p
        assert "".join(words + [cur]).replace("[UNK]", "") != "" or not r["pieces"]


def test_mask_rates(spark, sf001):
    masked = token_jobs.mask_tokens(spark, sf001)
    pairs = masked.select(F.explode(F.arrays_zip("input_ids", "target_ids")).alias("p"))
    stats = pairs.agg(F.count(F.lit(1)).alias("n"),
                      F.sum((F.col("p.target_ids") != -1).cast("long")).alias("t"),
                      F.sum(((F.col("p.target_ids") != -1) & (F.col("p.input_ids") == 103)).cast("long")).alias("m")).first()
    assert 0.13 < stats["t"] / stats["n"] < 0.17
    assert 0.75 < stats["m"] / stats["t"] < 0.85


def test_no_fold_scores_a_document_it_trained_on(spark, sf001):
    out = model_jobs.cross_fit_text_classifier(spark, sf001)
    folds = common.folds(spark, sf001).select("doc_id", F.col("fold").alias("own"))
    val = out.filter("split = 'val'").join(folds, "doc_id")
    assert val.filter(F.col("fold") != F.col("own")).count() == 0
    lab = common.labelled(spark, sf001).select("doc_id", "label")
    acc = out.filter("split = 'val'").join(lab, "doc_id").select(
        F.avg(((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8
    assert out.filter("split = 'test'").groupBy("doc_id").agg(F.countDistinct("fold").alias("k")) \
        .filter("k != 5").count() == 0


@pytest.mark.parametrize("job", ["nb_cross_fit_report"])
def test_nb_report_accuracy(spark, sf001, job):
    rep = getattr(model_jobs, job)(spark, sf001)
    overall = {r["scorer"]: r for r in rep.filter(F.col("fold").isNull()).collect()}
    assert set(overall) == {"words", "pairs", "prefixes", "blend"}
    assert overall["words"]["accuracy"] > 0.855


def test_fold_overlap_matches_brute_force(spark, sf001):
    got = sorted(tuple(r) for r in corpus_jobs.fold_overlap_check(spark, sf001).collect())
    fold = {r["doc_id"]: r["fold"] for r in common.folds(spark, sf001).collect()}
    text = {r["doc_id"]: r["text"] for r in common.labelled(spark, sf001).select("doc_id", "text").collect()}
    brute = []
    for d, fd in fold.items():
        n = sum(1 for e, fe in fold.items() if fe != fd and text[e] == text[d])
        if n:
            brute.append((fd, d, "text", n))
    assert got == sorted(brute)


def test_fold_token_drift_matches_brute_force(spark, sf001):
    from collections import Counter
    got = {r["fold"]: (r["n_tokens"], r["n_unseen"], r["n_types"], r["n_unseen_types"])
           for r in model_jobs.fold_token_drift(spark, sf001).collect()}
    docs = model_jobs._labelled_tokens(spark, sf001).select("fold", "tokens").collect()
    per_fold = {f: Counter() for f in range(5)}
    for r in docs:
        per_fold[r["fold"]].update(r["tokens"])
    for f in range(5):
        train = Counter()
        for g in range(5):
            if g != f:
                train.update(per_fold[g])
        val = per_fold[f]
        unseen = {t: c for t, c in val.items() if t not in train}
        assert got[f] == (sum(val.values()), sum(unseen.values()), len(val), len(unseen))


def test_lm_blocks_match_brute_force(spark, sf001):
    blocks = {(r["fold"], r["part"], r["block_no"]): (r["input_ids"], r["target_ids"])
              for r in token_jobs.ulmfit_lm_blocks(spark, sf001).filter("fold = 2").collect()}
    vocab = {r["token"]: r["token_id"] for r in token_jobs.build_vocabulary(spark, sf001)
             .filter("fold = 2").collect()}
    folds = {r["doc_id"]: (r["pos"], r["fold"]) for r in common.folds(spark, sf001).collect()}
    toks = token_jobs.labelled_tokens(spark, sf001).collect()
    per_doc = {}
    for r in toks:
        per_doc.setdefault(r["doc_id"], []).append((r["pos"], r["token"]))
    for part, keep in (("train", lambda f: f != 2), ("valid", lambda f: f == 2)):
        stream = []
        for d in sorted((d for d in per_doc if keep(folds[d][1])), key=lambda d: folds[d][0]):
            stream += [vocab.get(t, -1) for _, t in sorted(per_doc[d])]
        n_blocks = (len(stream) + 69) // 70
        assert len([k for k in blocks if k[1] == part]) == n_blocks
        for b in range(n_blocks):
            inp, tgt = blocks[(2, part, b)]
            assert inp == stream[70 * b: 70 * b + 70]
            assert tgt == stream[70 * b + 1: 70 * b + 71]


def _h(text):
    import hashlib
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 2 ** 32


def test_encode_tokens_match_brute_force(spark, sf001):
    vocab = {r["token"]: r["token_id"] for r in token_jobs.build_vocabulary(spark, sf001)
             .filter("fold = 0").collect()}
    toks = {}
    for r in common.token_table(spark, sf001).collect():
        toks.setdefault((r["split"], r["doc_id"]), []).append((r["pos"], r["token"]))
    got = {(r["split"], r["doc_id"]): (r["ids"], r["n_unknown"]) for r in token_jobs.encode_tokens(spark, sf001).collect()}
    for key, (ids, n_unknown) in got.items():
        want = [vocab.get(t, -1) for _, t in sorted(toks.get(key, []))]
        assert ids == want and n_unknown == want.count(-1)
    assert len(got) == common.document_keys(spark, sf001).count()


def test_encoding_moves_only_rare_tokens(spark, monkeypatch):
    """Ids, order and unknown tokens are right whether or not every task gets the whole vocabulary."""
    lists = spark.createDataFrame([("train", 1, ["b", "a", "x", "c", "a"]), ("test", 1, []), ("test", 2, None), ("test", 3, ["c", "d"])],
                                  "split string, doc_id long, tokens array<string>")
    words = spark.createDataFrame([("a", 0, 9), ("b", 1, 7), ("c", 2, 7), ("d", 3, 2)], "token string, token_id int, count long")
    want = {("train", 1): ([1, 0, -1, 2, 0], 1), ("test", 1): ([], 0), ("test", 2): ([], 0), ("test", 3): ([2, 3], 0)}
    for most in (200_000, 2):
        monkeypatch.setattr(vocab, "MOST_COMMON", most)
        assert {(r.split, r.doc_id): (r.ids, r.n_unknown) for r in vocab.encode_tokens(lists, words).collect()} == want


def test_mask_draws_match_brute_force(spark, sf001):
    n_vocab = token_jobs.wordpiece_vocab(spark, sf001).count()
    pieces = {(r["split"], r["doc_id"]): r["piece_ids"] for r in token_jobs.wordpiece_encode(spark, sf001).collect()}
    got = token_jobs.mask_tokens(spark, sf001).collect()
    for r in got[:200]:
        ids = pieces[(r["split"], r["doc_id"])]
        want_in, want_tg = [], []
        for i, x in enumerate(ids):
            u = _h(f"42:mask:{r['doc_id']}:{i}")
            rnd = int(_h(f"42:rand:{r['doc_id']}:{i}") * n_vocab)
            want_in.append(103 if u < 0.12 else rnd if u < 0.135 else x)
            want_tg.append(x if u < 0.15 else -1)
        assert r["input_ids"] == want_in and r["target_ids"] == want_tg


def test_vocabulary_matches_brute_force(spark, sf001):
    from collections import Counter
    folds = {r["doc_id"]: r["fold"] for r in common.folds(spark, sf001).collect()}
    counts = {f: Counter() for f in range(5)}
    for r in token_jobs.labelled_tokens(spark, sf001).collect():
        for f in range(5):
            if folds[r["doc_id"]] != f:
                counts[f][r["token"]] += 1
    got = {}
    for r in token_jobs.build_vocabulary(spark, sf001).collect():
        got.setdefault(r["fold"], []).append((r["token_id"], r["token"], r["count"]))
    for f in range(5):
        kept = sorted(((c, t) for t, c in counts[f].items() if c >= 10), key=lambda x: (-x[0], x[1]))
        assert sorted(got[f]) == [(i, t, c) for i, (c, t) in enumerate(kept)]


def test_nb_report_matches_brute_force(spark, sf001):
    import math
    from collections import Counter
    docs = [(r["doc_id"], r["fold"], r["label"], r["tokens"])
            for r in model_jobs._labelled_tokens(spark, sf001).collect()]

    def feats(tokens, scorer):
        if scorer == "words":
            return tokens
        if scorer == "pairs":
            return [a + " " + b for a, b in zip(tokens, tokens[1:])]
        return [t[:4] for t in tokens]

    probs = {}
    for scorer in ("words", "pairs", "prefixes"):
        for f in range(5):
            train = [d for d in docs if d[1] != f]
            n_c = Counter(d[2] for d in train)
            cnt = {0: Counter(), 1: Counter()}
            for d in train:
                cnt[d[2]].update(feats(d[3], scorer))
            vocab = set(cnt[0]) | set(cnt[1])
            tot = {c: sum(cnt[c].values()) for c in (0, 1)}
            for d in (d for d in docs if d[1] == f):
                s = {c: math.log(n_c[c] / len(train)) for c in (0, 1)}
                for x, k in Counter(feats(d[3], scorer)).items():
                    if x in vocab:
                        for c in (0, 1):
                            s[c] += k * math.log((cnt[c][x] + 1) / (tot[c] + len(vocab)))
                probs[(scorer, d[0])] = 1 / (1 + math.exp(s[0] - s[1]))
    for d in docs:
        probs[("blend", d[0])] = sum(probs[(s, d[0])] for s in ("words", "pairs", "prefixes")) / 3

    def loss(y, p):
        lp = max(math.log(p), -100) if p > 0 else -100
        lq = max(math.log(1 - p), -100) if p < 1 else -100
        return -(y * lp + (1 - y) * lq)

    got = {(r["scorer"], r["fold"]): r for r in model_jobs.nb_cross_fit_report(spark, sf001).collect()}
    for scorer in ("words", "pairs", "prefixes", "blend"):
        for f in list(range(5)) + [None]:
            rows = [d for d in docs if f is None or d[1] == f]
            acc = sum((probs[(scorer, d[0])] > 0.5) == (d[2] == 1) for d in rows) / len(rows)
            ll = sum(loss(d[2], probs[(scorer, d[0])]) for d in rows) / len(rows)
            r = got[(scorer, f)]
            assert r["n"] == len(rows) and abs(r["accuracy"] - acc) < 1e-12 and abs(r["log_loss"] - ll) < 1e-6


def test_classifier_examples_match_documents(spark, sf001):
    labels = {(r["split"], r["doc_id"]): r["label"] for r in corpus_jobs.load_review_corpus(spark, sf001).collect()}
    texts = {(r["split"], r["doc_id"]): r["text"] for r in corpus_jobs.clean_corpus(spark, sf001).collect()}
    rows = corpus_jobs.classifier_examples(spark, sf001).collect()
    assert len(rows) == len(labels)
    for r in rows:
        key = (r["split"], r["doc_id"])
        assert (r["text_a"], r["text_b"]) == (texts[key], None)
        assert r["label"] == (labels[key] if r["split"] == "train" else -1)
