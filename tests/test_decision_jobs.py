"""Jobs that help to choose models, runs and reviews, against brute-force computations."""

import html
import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from foldwise.functions.text import MARKUP_REPLACEMENTS
from foldwise.operators import calibration, neighbours
from foldwise.plans import common, corpus_jobs, log_jobs, model_jobs, score_jobs


def cleaned(text: str, unescape_first: bool) -> str:
    text = html.unescape(text) if unescape_first else text
    for search, replacement in MARKUP_REPLACEMENTS:
        text = text.replace(search, replacement)
    return re.sub(" {2,}", " ", html.unescape(text.replace("\\", " \\ ")))


def count_tokens(text: str) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]", text.lower()))


def write_files(spark, folder: str, rows: list) -> str:
    files = spark.createDataFrame(rows, "path string, text string, modified string")
    files.select("path", "text", F.lit(None).cast("string").alias("url"), F.col("modified").cast("timestamp")).write.parquet(f"{folder}/review_files.parquet")
    return folder


def expected_orders(texts: list) -> set:
    late, early, docs = Counter(), Counter(), Counter()
    for text in texts:
        a, b = count_tokens(cleaned(text, False)), count_tokens(cleaned(text, True))
        late, early = late + a, early + b
        docs.update(t for t in a | b if a[t] != b[t])
    return {(t, late[t], early[t], n) for t, n in docs.items()}


def test_compare_cleaning_orders(spark, sf001, scratch):
    """The texts are made up for the test: references that the markup rules cut apart, and none at all."""
    texts = ["a &amp; b", "it&#39;s &lt;br /&gt; &amp;amp; so", "no sign amp; here", "", "&quot;x&quot; & y", "b & b"]
    folder = write_files(spark, scratch, [(f"test/{i}.txt", t, "2025-01-01") for i, t in enumerate(texts)])
    for root in (folder, sf001):
        stored = [r.text for r in common.documents(spark, root).collect()]
        found = corpus_jobs.compare_cleaning_orders(spark, root).collect()
        assert {tuple(r) for r in found} == expected_orders(stored)
    early = corpus_jobs.clean_corpus(spark, folder, unescape_first=True).collect()
    assert {r.doc_id: r.text for r in early} == {i: cleaned(t, True) for i, t in enumerate(texts)}


def best_curve(points: list) -> list:
    """Least-squares non-decreasing values by the min-max formula over exact fractions."""
    xs = sorted({x for x, _ in points})
    sums = [(sum(y for x, y in points if x == v), sum(1 for x, _ in points if x == v)) for v in xs]
    mean = lambda i, j: Fraction(sum(s for s, _ in sums[i:j + 1]), sum(n for _, n in sums[i:j + 1]))
    return [(x, float(max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)))) for k, x in enumerate(xs)]


def on_curve(curve: list, x: float) -> float:
    if x <= curve[0][0]:
        return curve[0][1]
    for (a, low), (b, high) in zip(curve, curve[1:]):
        if x <= b:
            return low + (high - low) * (x - a) / (b - a)
    return curve[-1][1]


def test_calibrated_values(spark):
    """Few distinct probabilities with many ties, one scorer without rows, and values beyond the outermost."""
    points = [((i * 7 % 23) / 23, int((i * 5 % 11) < (i * 7 % 23) / 2)) for i in range(150)]
    example = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    record = spark.createDataFrame([("ulmfit", x, y) for x, y in points] + [("gpt", x, y) for x, y in example], "model string, probability double, label int")
    at = [0.0, 0.013, 0.25, 0.35, 0.5, 0.9, 1.0]
    rows = spark.createDataFrame([(i, x, x, x) for i, x in enumerate(at)], "doc_id long, ulmfit double, gpt double, bert double")
    found = {r.doc_id: r for r in calibration.calibrate(rows, record).collect()}
    curve = best_curve(points)
    for i, x in enumerate(at):
        assert found[i].ulmfit == pytest.approx(on_curve(curve, x)) and found[i].gpt == pytest.approx(on_curve(best_curve(example), x))
        assert found[i].bert is None
    assert found[3].gpt == pytest.approx(0.75)


def test_calibrate_scorers(spark, sf001):
    record = common.out_of_fold(spark, sf001).collect()
    found = {r.doc_id: r for r in score_jobs.calibrate_scorers(spark, sf001).collect()}
    before = common.test_features(spark, sf001).collect()
    assert before and len(found) == len(before)
    for model in ("ulmfit", "gpt", "bert"):
        curve = best_curve_fast([(r.probability, r.label) for r in record if r.model == model])
        for r in before:
            assert found[r.doc_id][model] == pytest.approx(on_curve(curve, r[model]), abs=1e-9)
    assert all(r.blend == pytest.approx((r.ulmfit + r.gpt + r.bert) / 3) for r in found.values())


def best_curve_fast(points: list) -> list:
    """The same values by pooling neighbours that fall."""
    blocks = []
    for x in sorted({x for x, _ in points}):
        own = [y for v, y in points if v == x]
        blocks.append([sum(own), len(own), [x]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return [(x, total / n) for total, n, xs in blocks for x in xs]


def test_sign_test():
    for a in range(12):
        for b in range(12):
            n = a + b
            want = sum(math.comb(n, i) for i in range(n + 1) if abs(2 * i - n) >= abs(2 * a - n)) / 2 ** n
            assert calibration.sign_test(a, b) == pytest.approx(want)
    assert calibration.sign_test(1, 5) == pytest.approx(0.21875) and calibration.sign_test(0, 4000) == 0


def test_compare_without_documents(spark, sf001):
    none = common.level_two(spark, sf001).limit(0)
    rows = calibration.compare_accuracy(none, ["ulmfit", "gpt", "bert"]).collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 0, 0, None, 1.0)] * 3


def test_stale_runs_with_replaced_files(spark, scratch):
    """Made-up files: edited and restored texts, equal times, and ids that a second path takes over."""
    pos, neg = "train/pos/{}.txt", "train/neg/{}.txt"
    write_files(spark, scratch, [
        (pos.format("1_8"), "a", "2025-01-01 10:00:00"), (pos.format("1_8"), "b", "2025-01-02 10:00:00"), (pos.format("1_8"), "a", "2025-01-03 10:00:00"),
        (neg.format("2_3"), "c", "2025-01-01 10:30:00"), (neg.format("2_4"), "d", "2025-01-02 10:30:00"),
        (neg.format("3_3"), "e", "2025-01-02 10:00:00"), (neg.format("3_4"), "f", "2025-01-02 10:00:00"),
        (neg.format("4_1"), "g", "2025-01-02 10:15:00"), (neg.format("4_1"), "h", "2025-01-02 10:15:00"), (neg.format("4_1"), "g", "2025-01-02 10:45:00"),
        (neg.format("5_1"), None, "2025-01-01 10:00:00"), (neg.format("5_1"), "i", "2025-01-04 10:00:00"), (neg.format("6_11"), "j", "2025-01-01 10:00:00")])
    starts = ["2024-12-31 00:00:00", "2025-01-01 10:00:00", "2025-01-02 10:20:00", "2025-01-02 10:30:00", "2025-01-03 09:00:00", "2025-02-01 00:00:00"]
    seconds = spark.createDataFrame([(i, t) for i, t in enumerate(starts)], "run_id long, at string").select(
        "run_id", F.unix_timestamp("at").cast("double").alias("time"))
    log = seconds.unionByName(seconds.withColumn("time", F.lit(float("nan")))).unionByName(seconds)
    log.withColumns({"model": F.lit("gpt"), "fold": F.lit(0)}).write.parquet(f"{scratch}/run_log.parquet")
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("review_files", "run_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{scratch}/{table}.parquet/*.parquet')")
    found = log_jobs.stale_training_runs(spark, scratch).collect()
    assert_same(found, con.execute(log_jobs.STALE_TRAINING_RUNS_SQL).fetchall())
    assert {r.run_id: r[4:] for r in found}[2] == (3, 2, 1, 1)


def share_won(rows: list) -> float | None:
    pairs = [(a, b) for a, la in rows if la == 1 for b, lb in rows if lb == 0]
    return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) if pairs else None


def test_train_test_shift(spark, sf001):
    docs = common.cleaned(spark, sf001).collect()
    from hashlib import md5
    fold = lambda r: int(md5(f"169169961:shift:{r.split}:{r.doc_id}".encode()).hexdigest()[:8], 16) % 5
    rows = [(fold(r), int(r.split == "test"), count_tokens(r.text)) for r in docs]
    want = []
    for f in range(5):
        counts, n = [Counter(), Counter()], [0, 0]
        for g, label, words in rows:
            if g != f:
                counts[label].update(words)
                n[label] += 1
        total, known = [sum(c.values()) for c in counts], len(counts[0] | counts[1])
        odds = {w: math.log((counts[1][w] + 1) / (total[1] + known)) - math.log((counts[0][w] + 1) / (total[0] + known)) for w in counts[0] | counts[1]}
        own = [(round(math.log(n[1] / n[0]) + sum(c * odds.get(w, 0) for w, c in words.items()), 6), label) for g, label, words in rows if g == f]
        want.append((f, sum(y == 0 for _, y in own), sum(y == 1 for _, y in own), share_won(own)))
    assert_same(model_jobs.train_test_shift(spark, sf001).collect(), want)


def test_distill_ensemble(spark, sf001):
    label = {r.doc_id: r.label for r in common.labelled(spark, sf001).collect()}
    text = {r.doc_id: r.text for r in common.labelled(spark, sf001).collect()}
    found = model_jobs.distill_ensemble(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(label)
    assert all(0 <= r.probability <= 1 and r.category == (r.probability > 0.5) for r in found)
    assert sum(r.category == label[r.doc_id] for r in found) >= 0.9 * len(found)
    assert len({(text[r.doc_id], r.probability) for r in found}) == len(set(text.values()))


def test_nearest_points(spark, monkeypatch):
    """Many equal vectors, small blocks and few points; up to six cells are searched whole, so all is exact."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 4, (40, 3)).astype(float)
    table = lambda rows: spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "id long, vector array<float>")
    points = [(i, base[i % 40] if i % 3 else base[0]) for i in range(300)]
    queries = [(i, rng.integers(0, 4, 3)) for i in range(50)]
    for some in (points, points[:3], []):
        want = [(q, i, place, d) for q, v in queries
                for place, (d, i) in enumerate(sorted((float(np.linalg.norm(p - v)), i) for i, p in some)[:5], 1)]
        found = neighbours.nearest(table(queries), table(some)).select("query", "near", "place", "distance").collect()
        assert_same(found, want)


def test_nearest_points_in_clumps(spark):
    """Where neighbours share a cell, points are copied to few cells; the neighbours are found all the same."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 8)) * 100
    values = (centres[np.arange(4000) % 60] + rng.normal(size=(4000, 8)) / 100).astype(np.float32).astype(float)
    table = lambda ids: spark.createDataFrame([(i, values[i].tolist()) for i in ids], "id long, vector array<float>")
    points, queries = range(0, 3600), range(3600, 4000)
    pivots = values[:60]
    assert neighbours._reach(table(points), table(queries), pivots, 5) == 1
    found = {}
    for r in neighbours.nearest(table(queries), table(points)).collect():
        found.setdefault(r.query, set()).add(r.near)
    want = {q: set(np.argsort(((values[:3600] - values[q]) ** 2).sum(axis=1))[:5].tolist()) for q in queries}
    assert all(len(found[q]) == 5 for q in queries)
    assert sum(len(found[q] & want[q]) for q in queries) >= 0.95 * 5 * len(queries)
