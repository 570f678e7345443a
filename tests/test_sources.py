"""Round trips of the file sources and sinks, and the incremental document store."""

import datetime as dt
import os


from foldwise.sources import files
from foldwise.sources.tables import RUN_LOG


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as f:
        f.write(text)


def test_review_folder(spark, scratch):
    # Made-up review files for the test, with a CR LF file, a copy name and a bad score.
    write(f"{scratch}/train/pos/1001_7.txt", "Great film.\r\nLoved it.")
    write(f"{scratch}/train/neg/1001_2.txt", "Dull.")
    write(f"{scratch}/train/neg/1002_2 (1).txt", "copy")
    write(f"{scratch}/train/pos/5_11.txt", "bad score")
    write(f"{scratch}/test/77.txt", "Unlabelled.")
    lab = {r["doc_id"]: r for r in files.read_labeled_corpus(spark, scratch).collect()}
    assert set(lab) == {13501, 1001}
    assert lab[13501]["text"] == "Great film.\nLoved it." and lab[13501]["score"] == 7
    unl = files.read_unlabeled_corpus(spark, scratch).collect()
    assert [(r["doc_id"], r["text"]) for r in unl] == [(77, "Unlabelled.")]


def test_sentence_corpus_round_trip(spark, scratch):
    rows = [(10, 2, 0, "First doc one."), (10, 2, 1, "First doc two."), (11, 0, 0, "Second."),
            (12, 5, 0, "Third a."), (12, 5, 1, "Third b!")]
    df = spark.createDataFrame(rows, "doc_id long, pos long, sent_idx int, sentence string")
    path = f"{scratch}/corpus"
    files.write_sentence_corpus(df, path)
    text = "".join(open(os.path.join(path, p)).read() for p in sorted(os.listdir(path)) if p.endswith(".txt"))
    assert text == "Second.\n\nFirst doc one.\nFirst doc two.\n\nThird a.\nThird b!\n\n"
    back = sorted(tuple(r) for r in files.read_sentence_corpus(spark, path).collect())
    assert back == [(0, 0, "Second."), (1, 0, "First doc one."), (1, 1, "First doc two."),
                    (2, 0, "Third a."), (2, 1, "Third b!")]


def test_predictions_and_submission(spark, scratch):
    rows = [("bert", 0, "val", 1, 0.9), ("bert", 1, "test", 2, 0.2), ("gpt", 0, "val", 1, 0.4)]
    df = spark.createDataFrame(rows, "model string, fold int, split string, doc_id long, probability double")
    files.write_predictions(df, f"{scratch}/preds")
    back = files.read_predictions(spark, f"{scratch}/preds")
    assert sorted((r["model"], r["fold"], r["split"], r["doc_id"]) for r in back.collect()) == \
        sorted((m, f, s, d) for m, f, s, d, _ in rows)
    sub = spark.createDataFrame([(3, 1), (1, 0), (2, 1)], "Id long, Category int")
    files.write_submission(sub, f"{scratch}/sub", single_file=True)
    part = [p for p in os.listdir(f"{scratch}/sub") if p.endswith(".csv")][0]
    assert open(f"{scratch}/sub/{part}").read().splitlines() == ["Id,Category", "1,0", "2,1", "3,1"]


def test_metric_log_round_trip(spark, scratch):
    rows = [(1, "gpt", 0, 1, 1.5, None, 1, 10, float("nan"), 0.5, 80.0, 90.0)]
    df = spark.createDataFrame(rows, RUN_LOG)
    files.write_metric_log(df, f"{scratch}/log")
    files.write_metric_log(df, f"{scratch}/log")
    back = files.read_metric_log(spark, f"{scratch}/log").collect()
    assert len(back) == 2 and back[0]["va_acc"] == 90.0 and back[0]["tr_cost"] != back[0]["tr_cost"]


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string, url string, modified timestamp")
