"""The chosen run of each dataset in one row: its learner, parameters, tree count and cross-validated AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.operators.early_stop import STOP_CTE, stopping_points
from manyfold.operators.evaluation import CV_CTE, fold_scores
from manyfold.sources.competition import read_table

RUN = ["run_id", "dataset"]


def model_card(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the run with the highest mean fold AUC; ties to the smaller run.

    ``trees`` is how many trees early stopping would keep, null for learners that log no rounds.
    """
    kinds = ["dataset", "model", "recipe", "candidate"]
    runs = read_table(spark, folder, "model_outputs").where("split = 'oof'").select("run_id", *kinds).distinct()
    # Means that differ only by the order of summation count as equal.
    rank = F.struct(F.round("mean_auc", 9), -F.col("run_id"))
    chosen = (runs.join(fold_scores(spark, folder), kinds).groupBy("dataset")
              .agg(F.max_by(F.struct("run_id", "model", "recipe", "candidate", "mean_auc"), rank).alias("run"))
              .select("dataset", "run.*"))
    params = read_table(spark, folder, "run_params").groupBy(*RUN).agg(
        F.sort_array(F.collect_set(F.concat("name", F.lit("="), "value"))).alias("parameters"))
    trees = stopping_points(read_table(spark, folder, "round_log")).select(*RUN, (F.col("best_round") + 1).alias("trees"))
    return chosen.join(params, RUN, "left").join(trees, RUN, "left").select(
        "dataset", "run_id", "model", "recipe", "candidate",
        F.coalesce("parameters", F.array().cast("array<string>")).alias("parameters"), "trees", "mean_auc")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

MODEL_CARD_SQL = "WITH" + CV_CTE + "," + STOP_CTE + """,
runs AS (SELECT DISTINCT run_id, dataset, model, recipe, candidate FROM mo),
top AS (
  SELECT * FROM runs JOIN cv USING (dataset, model, recipe, candidate)
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY round(mean_auc, 9) DESC NULLS LAST, run_id) = 1
),
par AS (
  SELECT run_id, dataset, list_sort(list(DISTINCT name || '=' || value)) AS parameters FROM run_params GROUP BY ALL
)
SELECT dataset, run_id, model, recipe, candidate, coalesce(parameters, []) AS parameters, best_round + 1 AS trees, mean_auc
FROM top LEFT JOIN par USING (run_id, dataset) LEFT JOIN st USING (run_id, dataset)"""
