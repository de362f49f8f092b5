"""Patience-based early stopping over per-round validation logs.

A run's rounds form one small ordered group (at most a few thousand rounds), so the
running best is a window per (run_id, dataset); the number of groups grows with the
data, the size of each does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfold.sources.competition import read_table

_LOWER_IS_BETTER = {"val_logloss": True, "val_auc": False, "train_logloss": True}


def default_patience(metric: str) -> int:
    return 50 if metric == "val_auc" else 10


def stopping_points(round_log: DataFrame, metric: str = "val_logloss", patience: int | None = None) -> DataFrame:
    """run_id, dataset, best_round, best_value, stopped_round, stopped_early."""
    patience = default_patience(metric) if patience is None else patience
    lower = _LOWER_IS_BETTER[metric]
    rounds = round_log.dropDuplicates(["run_id", "dataset", "round"]).select(
        "run_id", "dataset", "round", F.col(metric).alias("value"))
    key = F.col("value") if lower else -F.col("value")
    w_prev = Window.partitionBy("run_id", "dataset").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy("run_id", "dataset").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    prev_best = F.min(key).over(w_prev)
    marked = rounds.withColumn("_new", prev_best.isNull() | (key < prev_best))
    marked = marked.withColumn("_best_round", F.max(F.when(F.col("_new"), F.col("round"))).over(w_upto))
    stops = marked.where(F.col("round") - F.col("_best_round") >= patience).groupBy("run_id", "dataset").agg(
        F.min("round").alias("_stop"))
    last = rounds.groupBy("run_id", "dataset").agg(F.max("round").alias("_last"))
    ends = last.join(stops, ["run_id", "dataset"], "left").select(
        "run_id", "dataset", F.coalesce("_stop", "_last").alias("stopped_round"),
        F.col("_stop").isNotNull().alias("stopped_early"))
    upto = marked.join(ends, ["run_id", "dataset"]).where(F.col("round") <= F.col("stopped_round"))
    best = upto.groupBy("run_id", "dataset", "stopped_round", "stopped_early").agg(
        F.max("_best_round").alias("best_round"))
    vals = rounds.select("run_id", "dataset", F.col("round").alias("best_round"), F.col("value").alias("best_value"))
    return best.join(vals, ["run_id", "dataset", "best_round"]).select(
        "run_id", "dataset", F.col("best_round").cast("int").alias("best_round"), "best_value",
        F.col("stopped_round").cast("int").alias("stopped_round"), "stopped_early")


def early_stopping(spark: SparkSession, folder: str, metric: str = "val_logloss",
                   patience: int | None = None) -> DataFrame:
    return stopping_points(read_table(spark, folder, "round_log"), metric, patience)


def best_round_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and recipe: how often runs stop early and which rounds they keep."""
    stops = stopping_points(read_table(spark, folder, "round_log"))
    runs = read_table(spark, folder, "model_outputs").select("run_id", "model", "recipe").distinct()
    j = stops.join(runs, "run_id")
    return j.groupBy("model", "recipe").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.col("stopped_early").cast("double")).alias("stopped_share"),
        F.avg("best_round").alias("mean_best_round"), F.max("best_round").cast("int").alias("max_best_round"))


STOP_CTE = """
r AS (SELECT DISTINCT run_id, dataset, round, val_logloss AS value FROM round_log),
m AS (
  SELECT *, min(value) OVER (PARTITION BY run_id, dataset ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pb
  FROM r
),
b AS (
  SELECT *, max(CASE WHEN pb IS NULL OR value < pb THEN round END)
              OVER (PARTITION BY run_id, dataset ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS br
  FROM m
),
e AS (
  SELECT run_id, dataset, min(round) FILTER (WHERE round - br >= 10) AS stop, max(round) AS last
  FROM b GROUP BY run_id, dataset
),
s AS (
  SELECT b.run_id, b.dataset, coalesce(e.stop, e.last) AS stopped_round, e.stop IS NOT NULL AS stopped_early,
         max(b.br) AS best_round
  FROM b JOIN e USING (run_id, dataset) WHERE b.round <= coalesce(e.stop, e.last)
  GROUP BY b.run_id, b.dataset, coalesce(e.stop, e.last), e.stop IS NOT NULL
),
st AS (
  SELECT s.run_id, s.dataset, CAST(s.best_round AS INTEGER) AS best_round, r.value AS best_value,
         CAST(s.stopped_round AS INTEGER) AS stopped_round, s.stopped_early
  FROM s JOIN r ON r.run_id = s.run_id AND r.dataset = s.dataset AND r.round = s.best_round
)"""

EARLY_STOPPING_SQL = "WITH" + STOP_CTE + "\nSELECT * FROM st"

BEST_ROUND_REPORT_SQL = "WITH" + STOP_CTE + """,
runs AS (SELECT DISTINCT run_id, model, recipe FROM model_outputs)
SELECT model, recipe, count(*) AS pairs, avg(CAST(stopped_early AS DOUBLE)) AS stopped_share,
       avg(best_round) AS mean_best_round, CAST(max(best_round) AS INTEGER) AS max_best_round
FROM st JOIN runs USING (run_id) GROUP BY model, recipe"""
