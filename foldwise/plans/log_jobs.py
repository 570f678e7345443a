"""Training-log and embedding-integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import history, metrics
from foldwise.session import materialize, work_dir
from foldwise.sources import files
from foldwise.sources.tables import read_table

VECTOR_DIMS = 16


def select_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the record with the best validation accuracy and the one with the lowest loss."""
    return metrics.best_checkpoints(read_table(spark, root, "run_log"))


def compare_training_runs(spark: SparkSession, root: str) -> DataFrame:
    """Training runs ranked within their model and fold, with settings and best results."""
    return metrics.compare_runs(read_table(spark, root, "run_log"))


def ingest_metric_log(spark: SparkSession, root: str) -> DataFrame:
    """Training-log records through the JSON-lines metrics store into typed evaluation rows."""
    store = work_dir(spark, "metric-log")
    files.write_metric_log(read_table(spark, root, "run_log"), store)
    log = files.read_metric_log(spark, store)
    return metrics.evaluation_records(log)


def stale_training_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per training run: when it began, its labelled documents then, and how many differ, came or went since."""
    log = read_table(spark, root, "run_log").filter(F.abs("time") < float("inf"))
    began = F.timestamp_micros(F.floor(F.min("time") * F.lit(1000000.0)).cast("long"))
    runs = log.groupBy("run_id", "model", "fold").agg(began.alias("began"))
    changes = materialize(history.corpus_changes(read_table(spark, root, "review_files")))
    today = changes.agg((F.coalesce(F.sum("n_docs"), F.lit(0))).alias("n_today"))
    rows = history.totals_at(runs, changes, "began").crossJoin(F.broadcast(today))  # one row
    return rows.select("run_id", "model", F.col("fold").cast("int"), "began", "n_docs", "n_changed",
                       (F.col("n_today") - F.col("n_docs") + F.col("n_removed")).alias("n_added"), "n_removed")


def write_metrics_tables(spark: SparkSession, root: str, out_dir: str) -> tuple[str, str]:
    """Append evaluation rows to a metrics table and write one settings row per run."""
    log = read_table(spark, root, "run_log")
    evals, settings = f"{out_dir}/evaluations", f"{out_dir}/settings"
    metrics.evaluation_records(log).write.mode("append").parquet(evals)
    metrics.run_settings(log).write.mode("overwrite").parquet(settings)
    return evals, settings


def batch_averaged_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per evaluation: mean of batch means and the row-weighted mean of loss and accuracy."""
    steps = read_table(spark, root, "step_log").dropDuplicates()
    return metrics.batch_averaged(steps)


def running_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Running epoch means of training loss and accuracy at the display interval."""
    steps = read_table(spark, root, "step_log").dropDuplicates()
    return metrics.running(steps)


def invalid_vector_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct embedding rows whose vector is missing or not 16 numbers long."""
    vec = read_table(spark, root, "review_vectors").dropDuplicates()
    bad = vec.filter(F.col("vector").isNull() | (F.size("vector") != VECTOR_DIMS))
    return bad.select("split", "doc_id",
                      F.when(F.col("vector").isNotNull(), F.size("vector")).cast("int").alias("n_dims"))


# SQL (DuckDB dialect) stating what these jobs return, used to check them.
SELECT_CHECKPOINTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_log WHERE record_no >= 1),
acc AS (
  SELECT run_id, record_no AS acc_record_no, n_updates AS acc_n_updates, va_acc AS best_va_acc
  FROM ev WHERE va_acc IS NOT NULL AND NOT isnan(va_acc)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY va_acc DESC, time, record_no) = 1
), cost AS (
  SELECT run_id, record_no AS loss_record_no, n_updates AS loss_n_updates, va_cost AS best_va_cost
  FROM ev WHERE va_cost IS NOT NULL AND NOT isnan(va_cost)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY va_cost ASC, time, record_no) = 1
), runs AS (SELECT run_id, min(model) AS model, min(fold) AS fold FROM ev GROUP BY run_id)
SELECT runs.run_id, model, CAST(fold AS INTEGER) AS fold, acc_record_no, acc_n_updates, best_va_acc,
       loss_record_no, loss_n_updates, best_va_cost
FROM runs LEFT JOIN acc USING (run_id) LEFT JOIN cost USING (run_id)
"""

COMPARE_TRAINING_RUNS_SQL = f"""
WITH best AS ({SELECT_CHECKPOINTS_SQL}),
updates AS (SELECT run_id, max(n_updates) AS n_updates FROM run_log WHERE record_no >= 1 GROUP BY run_id),
settings AS (
  SELECT run_id, CASE WHEN json_valid(settings) THEN settings END AS s FROM run_log WHERE record_no = 0
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY time DESC, settings DESC NULLS LAST) = 1
), numbers AS (
  SELECT run_id, {", ".join(f"CASE WHEN json_type(s, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN "
                            f"CAST(s ->> '$.{name}' AS {kind}) END AS {name}" for name, kind in metrics.RUN_SETTINGS.items())}
  FROM settings
), scaled AS (SELECT * REPLACE (best_va_acc / CASE WHEN model = 'gpt' THEN 100.0 ELSE 1.0 END AS best_va_acc) FROM best)
SELECT run_id, model, fold, CAST(row_number() OVER (PARTITION BY model, fold ORDER BY best_va_acc DESC NULLS LAST,
         best_va_cost ASC NULLS LAST, run_id) AS INTEGER) AS place,
       n_batch, lr, n_ctx, seed, n_updates, acc_n_updates, best_va_acc, best_va_cost
FROM scaled JOIN updates USING (run_id) LEFT JOIN numbers USING (run_id)
"""

STALE_TRAINING_RUNS_SQL = r"""
WITH runs AS (
  SELECT run_id, model, fold, make_timestamp(CAST(floor(min(time) * 1000000.0) AS BIGINT)) AS began
  FROM run_log WHERE isfinite(time) GROUP BY ALL
), moments AS (SELECT DISTINCT began AS moment FROM runs UNION SELECT TIMESTAMP '9999-01-01'),
versions AS (
  SELECT path, text, CAST(modified AS TIMESTAMP) AS modified, TRY_CAST(regexp_extract(path, '([0-9]+)_([0-9]+)', 1) AS BIGINT)
         + CASE WHEN path LIKE 'train/pos/%' THEN 12500 ELSE 0 END AS doc_id
  FROM review_files
  WHERE text IS NOT NULL AND regexp_matches(path, '^train/(pos|neg)/[0-9]+_[0-9]+\.txt$')
    AND TRY_CAST(regexp_extract(path, '([0-9]+)_([0-9]+)', 2) AS INTEGER) BETWEEN 1 AND 10
), latest AS (
  SELECT moment, path, doc_id, text FROM moments JOIN versions ON modified <= moment WHERE doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY moment, path ORDER BY modified DESC, text DESC) = 1
), corpus AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY moment, doc_id) = 1),
today AS (SELECT * FROM corpus WHERE moment = TIMESTAMP '9999-01-01'),
compared AS (
  SELECT c.moment, count(*) AS n_docs, count(*) FILTER (t.text <> c.text) AS n_changed, count(*) FILTER (t.doc_id IS NULL) AS n_removed
  FROM corpus c LEFT JOIN today t ON t.doc_id = c.doc_id GROUP BY c.moment
)
SELECT run_id, model, CAST(fold AS INTEGER) AS fold, began, coalesce(n_docs, 0) AS n_docs, coalesce(n_changed, 0) AS n_changed,
       (SELECT count(*) FROM today) - coalesce(n_docs - n_removed, 0) AS n_added, coalesce(n_removed, 0) AS n_removed
FROM runs LEFT JOIN compared ON moment = began
"""

INGEST_METRIC_LOG_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_log WHERE record_no >= 1),
latest AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY run_id, record_no ORDER BY time DESC) = 1)
SELECT run_id, model, CAST(fold AS INTEGER) AS fold, CAST(record_no AS INTEGER) AS record_no,
       make_timestamp(CAST(floor(time * 1000000.0) AS BIGINT)) AS logged_at,
       CAST(n_epochs AS INTEGER) AS n_epochs, CAST(n_updates AS BIGINT) AS n_updates, tr_cost, va_cost,
       tr_acc / CASE WHEN model = 'gpt' THEN 100.0 ELSE 1.0 END AS tr_acc,
       va_acc / CASE WHEN model = 'gpt' THEN 100.0 ELSE 1.0 END AS va_acc
FROM latest
"""

BATCH_AVERAGED_METRICS_SQL = """
SELECT run_id, eval_no, count(*) AS n_batches, CAST(sum(batch_rows) AS BIGINT) AS n_rows,
       avg(loss) AS batch_mean_loss, avg(CAST(n_correct AS DOUBLE) / batch_rows) AS batch_mean_acc,
       sum(loss * batch_rows) / sum(batch_rows) AS row_mean_loss,
       CAST(sum(n_correct) AS DOUBLE) / sum(batch_rows) AS row_mean_acc
FROM (SELECT DISTINCT * FROM step_log WHERE phase = 'val') GROUP BY run_id, eval_no
"""

RUNNING_METRICS_SQL = """
WITH t AS (SELECT DISTINCT * FROM step_log WHERE phase = 'train'),
sizes AS (
  SELECT run_id, greatest(1, CAST(floor(CAST(0.2 AS DOUBLE) * count(*) / count(DISTINCT epoch)) AS BIGINT)) AS iv
  FROM t GROUP BY run_id
), r AS (
  SELECT run_id, epoch, step, avg(loss) OVER w AS running_loss,
         avg(CAST(n_correct AS DOUBLE) / batch_rows) OVER w AS running_acc
  FROM t WINDOW w AS (PARTITION BY run_id, epoch ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.run_id, r.epoch, r.step, r.running_loss, r.running_acc
FROM r JOIN sizes USING (run_id) WHERE r.step > 1 AND r.step % sizes.iv = 0
"""

INVALID_VECTOR_LENGTHS_SQL = """
SELECT split, doc_id, CASE WHEN vector IS NOT NULL THEN CAST(len(vector) AS INTEGER) END AS n_dims
FROM (SELECT DISTINCT * FROM review_vectors) WHERE vector IS NULL OR len(vector) <> 16
"""
