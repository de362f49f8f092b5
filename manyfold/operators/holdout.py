"""Tuned depth-wise trees that are checked on a held-out fifth of the training lines.

Imputation, scaling and vocabularies are fitted on the other four fifths and applied unchanged to the held-out and the test
lines. Everything that a run finishes is kept in its ``store_dir``, as in ``manyfold.operators.search``. The AUC on the
held-out lines goes to a new folder under ``out_dir``/holdout_auc: one row per dataset, with the mean over all of them.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfold.functions.auc import grouped_auc
from manyfold.operators.boosting import DEPTHWISE, Booster, BoostParams, ModelSpec
from manyfold.operators.learners import design_rows, model_folder, predictions, scoring_lines, test_rows
from manyfold.operators.search import WATCHED, best_candidates, depthwise_candidates, fit_winners, score_candidates
from manyfold.operators.splits import stratified_holdout_split
from manyfold.operators.transforms import assemble
from manyfold.sources.competition import Competition
from manyfold.sources.sinks import write_prediction_files

HOLDOUT = "holdout"


def short_candidates(count: int = 50, seed: int = 42) -> list[BoostParams]:
    """Random depth-wise parameters with fewer and more strongly regularised trees, each drawn uniformly from its range."""
    rng = np.random.default_rng(seed)
    return [replace(DEPTHWISE, n_trees=int(rng.integers(50, 300)), max_depth=int(rng.integers(3, 10)),
                    learning_rate=rng.uniform(0.01, 0.31), subsample=rng.uniform(0.6, 1), colsample=rng.uniform(0.6, 1),
                    gamma=rng.uniform(0, 5), reg_alpha=rng.uniform(0, 1), reg_lambda=rng.uniform(1, 3)) for _ in range(count)]


def stopping_candidates(count: int = 50, seed: int = 42, patience: int = 10) -> list[BoostParams]:
    """The candidates of the plain search, each stopping after ``patience`` rounds without a lower loss."""
    return [replace(params, patience=patience) for params in depthwise_candidates(count, seed)]


def split_lines(comp: Competition) -> DataFrame:
    """Lines to fit and score, where a stratified fifth of the training lines has the split 'holdout'."""
    held = stratified_holdout_split(comp.labelled).where("part = 'val'").select(
        "dataset", F.lit("train").alias("split"), "row_no", F.lit(HOLDOUT).alias("_part"))
    return scoring_lines(comp).join(held, ["dataset", "split", "row_no"], "left").withColumn(
        "split", F.coalesce("_part", "split")).drop("_part")


def prepared(comp: Competition, lines: DataFrame, fill: str) -> DataFrame:
    """Standardised numbers and one-hot texts without gaps; all that is fitted comes from the lines of the split 'train'."""
    return assemble(comp, numeric="standardise", fill=fill, impute_categories=True, lines=lines,
                    vocab_lines=lines.where(F.col("split") == "train")).persist()


def held_out_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == HOLDOUT).select("dataset", "row_no", "label", F.col("features").alias("x"))


def report_holdout(features: DataFrame, booster: Booster, out_dir: str) -> None:
    """Write dataset, auc and mean_auc, the unweighted mean over datasets; an AUC is null where a class is missing."""
    rows = held_out_rows(features)
    scored = booster.predict(rows).join(rows.drop("x"), ["dataset", "row_no"]).withColumnRenamed("proba", "score")
    aucs = grouped_auc(scored, ["dataset"]).select("dataset", "auc")
    aucs.withColumn("mean_auc", F.avg("auc").over(Window.partitionBy())).coalesce(1).write.parquet(
        f"{out_dir}/holdout_auc/{uuid.uuid4().hex}")


def winning_models(scores: DataFrame, candidates: list[BoostParams]) -> list[ModelSpec]:
    return [ModelSpec(i, r.dataset, candidates[r.candidate_id]) for i, r in enumerate(sorted(best_candidates(scores).collect()))]


def write_predictions(comp: Competition, features: DataFrame, booster: Booster, out_dir: str) -> DataFrame:
    pred = predictions(comp, features, booster.predict(test_rows(features))).persist()
    write_prediction_files(pred, out_dir)
    return pred


def holdout_depthwise_predict(spark: SparkSession, folder: str, out_dir: str | None = None,
                              candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Tune on four fifths of the training lines with five folds, fit the winner on them and predict the test lines."""
    comp, candidates, store = Competition(spark, folder), candidates or short_candidates(), model_folder(spark, store_dir)
    features, out_dir = prepared(comp, split_lines(comp), "median"), out_dir or f"{store}/predictions"
    scores = score_candidates(comp, features, candidates, k=5, store=store)
    booster = fit_winners(comp, design_rows(features), winning_models(scores, candidates), store)
    report_holdout(features, booster, out_dir)
    return write_predictions(comp, features, booster, out_dir)


def early_stop_depthwise_predict(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Tune with early stopping by the loss on the held-out fifth, and predict the test lines.

    The winner is fitted twice: on four fifths, stopping early, for the AUC on the held-out lines, which is a little too
    high since they chose the round; and with all its trees on all labelled lines, prepared anew, for the predictions.
    """
    comp, candidates, store = Competition(spark, folder), candidates or stopping_candidates(), model_folder(spark, store_dir)
    features, out_dir = prepared(comp, split_lines(comp), "mean"), out_dir or f"{store}/predictions"
    watched = held_out_rows(features)
    scores = score_candidates(comp, features, candidates, store=store, watched=watched)
    winners = winning_models(scores, candidates)
    design = design_rows(features).unionByName(watched.withColumn("fold", F.lit(WATCHED)))
    report_holdout(features, fit_winners(comp, design, [replace(s, watch_fold=WATCHED) for s in winners], store), out_dir)
    whole = prepared(comp, scoring_lines(comp), "mean")
    final = [replace(s, params=replace(s.params, patience=None)) for s in winners]
    return write_predictions(comp, whole, fit_winners(comp, design_rows(whole), final, store), out_dir)
