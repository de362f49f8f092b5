"""Which run to use untuned on a new dataset: chosen by all other datasets, then checked on the one left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.operators.evaluation import CV_CTE, fold_scores
from manyfold.sources.competition import read_table

RUN = ["model", "recipe", "candidate"]


def choose_by_others(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per dataset, the run with the highest mean score over all other datasets, and how it does on the dataset itself.

    ``scores``: dataset, run_id, mean_auc (may be null); ``runs``: run_id and what describes it. Scores are added as decimals,
    so a dataset's own score leaves no trace in the mean over the others. Means equal to nine decimals tie, and the smaller
    run_id wins. Only runs times datasets are compared, which is as many rows as ``scores`` has when every run covers every dataset.
    """
    exact = scores.withColumn("_s", F.col("mean_auc").cast("decimal(20,18)"))
    totals = exact.groupBy("run_id").agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("_sum"), F.count("_s").alias("_n"))
    every = exact.select("dataset").distinct().crossJoin(F.broadcast(totals)).join(exact, ["dataset", "run_id"], "left")
    others = F.col("_n") - F.col("_s").isNotNull().cast("int")
    outside = F.when(others > 0, (F.col("_sum") - F.coalesce("_s", F.lit(0))).cast("double") / others)
    compared = every.withColumn("outside_auc", outside)
    order = F.struct(F.coalesce(F.round("outside_auc", 9), F.lit(-1.0)), -F.col("run_id"))
    chosen = compared.groupBy("dataset").agg(
        F.max_by(F.struct("run_id", "outside_auc", F.col("mean_auc").alias("auc")), order).alias("_c"),
        F.max("mean_auc").alias("best_auc")).select("dataset", "_c.*", "best_auc")
    return chosen.join(runs, "run_id").select(
        "dataset", "run_id", *RUN, "outside_auc", "auc", "best_auc", (F.col("best_auc") - F.col("auc")).alias("regret"))


def leave_one_dataset_out(spark: SparkSession, folder: str) -> DataFrame:
    """The stored run that each dataset would get by the cross-validated AUC on all others, and what that costs it."""
    runs = read_table(spark, folder, "model_outputs").where(F.col("split") == "oof").select("run_id", *RUN).distinct()
    scores = fold_scores(spark, folder).join(F.broadcast(runs), RUN).select("dataset", "run_id", "mean_auc").persist()
    return choose_by_others(scores, runs)


LEAVE_ONE_DATASET_OUT_SQL = "WITH" + CV_CTE + """,
runs AS (SELECT DISTINCT run_id, model, recipe, candidate FROM mo),
own AS (SELECT cv.dataset, runs.run_id, cv.mean_auc FROM cv JOIN runs USING (model, recipe, candidate)),
others AS (
  SELECT d.dataset, runs.run_id, avg(o.mean_auc) AS outside_auc
  FROM (SELECT DISTINCT dataset FROM mo) d CROSS JOIN runs LEFT JOIN own o ON o.run_id = runs.run_id AND o.dataset <> d.dataset
  GROUP BY d.dataset, runs.run_id
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY round(outside_auc, 9) DESC NULLS LAST, run_id) AS r
                 FROM others) WHERE r = 1
),
top AS (SELECT dataset, max(mean_auc) AS best_auc FROM own GROUP BY dataset)
SELECT c.dataset, c.run_id, model, recipe, candidate, outside_auc, own.mean_auc AS auc, best_auc, best_auc - own.mean_auc AS regret
FROM chosen c JOIN runs USING (run_id) JOIN top USING (dataset)
LEFT JOIN own ON own.dataset = c.dataset AND own.run_id = c.run_id"""
