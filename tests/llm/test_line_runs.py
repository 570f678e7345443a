"""Line-run deletion against a search through all runs."""

import random

from foldwise.llm.line_runs import delete_repeated_lines


def without_repeats(docs: dict, min_words: int) -> dict:
    seen, deleted = set(), {}
    for doc, text in sorted(docs.items()):
        lines = [(i, l) for i, l in enumerate((text or "").split("\n")) if l.replace(" ", "")]
        for i in range(len(lines)):
            words = 0
            for j in range(i, len(lines)):
                words += len(lines[j][1].split())
                run = tuple(l for _, l in lines[i:j + 1])
                if words >= min_words and run in seen:
                    deleted.setdefault(doc, set()).update(range(lines[i][0], lines[j][0] + 1))
                seen.add(run)
    return {d: t if d not in deleted else "\n".join(l for i, l in enumerate(t.split("\n")) if i not in deleted[d])
            for d, t in docs.items()}


def check(spark, docs: dict, min_words: int) -> dict:
    rows = [(d, t, "other", 7, 8, 9) for d, t in docs.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, first string, n int, _doc int, lines_deleted int")
    found = {r.doc_id: r for r in delete_repeated_lines(df, min_words).collect()}
    assert {d: r.text for d, r in found.items()} == without_repeats(docs, min_words)
    assert all(r.first == "other" for r in found.values())
    return found


def test_random_lines(spark):
    rng = random.Random(5)
    line = lambda: rng.choice(["a", "b", "c d", "e f g", "", "x"])
    docs = {i: "\n".join(line() for _ in range(rng.randrange(25))) for i in range(60)}
    check(spark, docs | {70: None, 71: "", 72: "\n\n"}, 6)


def test_copies_keep_the_first(spark):
    page = "one two three\nfour five\n\nsix"
    found = check(spark, {3: page, 1: "new\n" + page, 9: "six\nfour five"}, 5)
    assert found[3].text == "" and found[3].lines_deleted == 4
    assert found[1].lines_deleted == found[9].lines_deleted == 0


def test_empty_table(spark):
    assert delete_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
