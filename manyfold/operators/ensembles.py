"""Ensemble inputs and soft voting over base-model probabilities.

Both are keyed by (dataset, split, row_no) and built with one grouped aggregation
per key, so they scale with the number of lines and never pair rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.functions.cells import finite
from manyfold.operators.evaluation import distinct_outputs
from manyfold.sources.competition import read_table

# Base models of the stack, in the order the stacking network reads them.
STACK_MODELS = ("mlp", "depthwise", "leafwise", "symmetric")


def stack_table(model_outputs: DataFrame, recipe: str = "none/none", candidate: int = 0) -> DataFrame:
    rows = distinct_outputs(model_outputs).where((F.col("recipe") == recipe) & (F.col("candidate") == candidate))
    return rows.groupBy("dataset", "split", "row_no").agg(
        *[F.max(F.when(F.col("model") == m, F.col("proba"))).alias(f"p_{m}") for m in STACK_MODELS])


def stack_features(spark: SparkSession, folder: str, recipe: str = "none/none", candidate: int = 0) -> DataFrame:
    """Four base models' probabilities side by side per line: mlp, depthwise, leafwise, symmetric."""
    return stack_table(read_table(spark, folder, "model_outputs"), recipe, candidate)


def vote(model_outputs: DataFrame, recipe: str = "standardise/one-hot", candidate: int = 0,
         w_depthwise: float = 1.0, w_symmetric: float = 1.0) -> DataFrame:
    rows = distinct_outputs(model_outputs, "test").where(
        (F.col("recipe") == recipe) & (F.col("candidate") == candidate)
        & F.col("model").isin("depthwise", "symmetric"))
    wide = rows.groupBy("dataset", "row_no").agg(
        F.max(F.when(F.col("model") == "depthwise", F.col("proba"))).alias("pd"),
        F.max(F.when(F.col("model") == "symmetric", F.col("proba"))).alias("ps"))
    proba = F.when(finite("pd") & finite("ps"),
                   (F.lit(w_depthwise) * F.col("pd") + F.lit(w_symmetric) * F.col("ps")) / (w_depthwise + w_symmetric))
    return wide.select("dataset", "row_no", proba.alias("proba"))


def soft_vote(spark: SparkSession, folder: str, recipe: str = "standardise/one-hot", candidate: int = 0,
              w_depthwise: float = 1.0, w_symmetric: float = 1.0) -> DataFrame:
    """Weighted mean of depth-wise and symmetric test probabilities."""
    return vote(read_table(spark, folder, "model_outputs"), recipe, candidate, w_depthwise, w_symmetric)


STACK_FEATURES_SQL = """
WITH mo AS (SELECT DISTINCT * FROM model_outputs WHERE recipe = 'none/none' AND candidate = 0)
SELECT dataset, split, row_no,
       max(proba) FILTER (WHERE model = 'mlp') AS p_mlp, max(proba) FILTER (WHERE model = 'depthwise') AS p_depthwise,
       max(proba) FILTER (WHERE model = 'leafwise') AS p_leafwise, max(proba) FILTER (WHERE model = 'symmetric') AS p_symmetric
FROM mo GROUP BY dataset, split, row_no"""

SOFT_VOTE_SQL = """
WITH mo AS (SELECT DISTINCT * FROM model_outputs WHERE split = 'test' AND recipe = 'standardise/one-hot'
            AND candidate = 0 AND model IN ('depthwise', 'symmetric')),
w AS (SELECT dataset, row_no, max(proba) FILTER (WHERE model = 'depthwise') AS pd,
             max(proba) FILTER (WHERE model = 'symmetric') AS ps FROM mo GROUP BY dataset, row_no)
SELECT dataset, row_no, CASE WHEN pd IS NOT NULL AND NOT isnan(pd) AND ps IS NOT NULL AND NOT isnan(ps)
                             THEN (pd + ps) / 2 END AS proba FROM w"""
