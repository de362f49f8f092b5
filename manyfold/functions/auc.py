"""ROC AUC per group, exact or binned, as distributed aggregations.

The exact AUC is the share of (positive, negative) pairs where the positive scores
higher, ties counting one half (Hanley and McNeil 1982). Rows are first collapsed to
one row per distinct score with its positive and negative counts (a partial
aggregation); the negatives below each score are counted within blocks of scores, and
then over the blocks, so no group's rows are ever held by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manyfold.functions.ranking import double_block


def _finish(per_score: DataFrame, keys: Sequence[str]) -> DataFrame:
    """AUC from one row per distinct score: each block of scores is summed on its own, then the few blocks of a group in order."""
    by_score = Window.partitionBy(*keys, "_block").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_nneg").over(by_score), F.lit(0)).cast("double")
    blocks = (per_score.withColumn("_below", below)
              .groupBy(*keys, "_block").agg(
                  F.sum("_npos").alias("_npos"), F.sum("_nneg").alias("_nneg"),
                  F.sum(F.col("_npos").cast("double") * (F.col("_below") + 0.5 * F.col("_nneg").cast("double"))).alias("_u")))
    by_block = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_nneg").over(by_block), F.lit(0)).cast("double")
    agg = blocks.withColumn("_before", before).groupBy(*keys).agg(
        F.sum("_npos").alias("positives"),
        F.sum("_nneg").alias("negatives"),
        F.sum(F.col("_u") + F.col("_npos").cast("double") * F.col("_before")).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*keys, auc.alias("auc"), "positives", "negatives")


def grouped_auc(df: DataFrame, keys: Sequence[str], score: str = "score",
                label: str = "label", tasks: int | None = None) -> DataFrame:
    """Exact AUC per key group: columns keys, auc, positives, negatives.

    ``df`` holds usable rows only: a non-null, non-NaN score and a 0/1 label.
    ``auc`` is null when a class is absent. With ``tasks``, the rows are dealt to that many tasks
    by blocks of scores, so that the memory of a task need not grow with the rows.
    """
    blocks = df.withColumn("_block", double_block(score))
    if tasks:
        blocks = blocks.repartition(tasks, *keys, "_block")
    per_score = blocks.groupBy(*keys, "_block", F.col(score).alias("score")).agg(
        F.sum(F.col(label)).cast("long").alias("_npos"),
        F.sum(1 - F.col(label)).cast("long").alias("_nneg"))
    return _finish(per_score, keys)


def binned_auc(df: DataFrame, keys: Sequence[str], score: str = "score",
               label: str = "label", steps: int = 11) -> DataFrame:
    """Approximate AUC from 2 ** ``steps`` - 1 quantiles of the scores of each class.

    Every quantile stands for an equal share of its class, so the AUC of the quantiles differs from that of all scores by at
    most one share and the error of the quantiles, whatever the scores are: below 0.001 by default. The class counts are exact.
    The rows are aggregated once and never joined; what follows has a fixed number of rows per group.
    """
    points = (1 << steps) - 1
    middles = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])

    def quantiles(of: int) -> Column:
        found = F.percentile_approx(F.when(F.col(label) == of, F.col(score)), middles, 10 * points)
        return F.transform(F.coalesce(found, F.array().cast("array<double>")), lambda x: F.struct(x.alias("score"), F.lit(of).alias("label")))

    groups = df.groupBy(*keys).agg(F.sum(F.col(label)).cast("long").alias("_p"), F.sum(1 - F.col(label)).cast("long").alias("_n"),
                                   F.concat(quantiles(0), quantiles(1)).alias("_points"))
    auc = grouped_auc(groups.select(*keys, "_p", "_n", F.inline("_points")), [*keys, "_p", "_n"])
    return auc.select(*keys, "auc", F.col("_p").alias("positives"), F.col("_n").alias("negatives"))


def auc_sql(source: str, keys: str, score: str = "score", label: str = "label") -> str:
    """DuckDB SQL for the exact AUC by average ranks: keys, auc, positives, negatives.

    A reference formulation used to test ``grouped_auc``: the positives' rank sum
    minus its minimum, over the pair count, with tied scores sharing their mean rank.
    """
    return f"""
  SELECT {keys}, CASE WHEN sum({label}) > 0 AND sum(1 - {label}) > 0 THEN
           (sum(rk) FILTER (WHERE {label} = 1) - sum({label}) * (sum({label}) + 1) / 2.0)
           / (sum({label}) * sum(1 - {label})) END AS auc,
         sum({label}) AS positives, sum(1 - {label}) AS negatives
  FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score})
                  + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2.0 AS rk
        FROM {source}) ranked
  GROUP BY {keys}"""
