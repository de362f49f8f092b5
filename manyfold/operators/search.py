"""Tuning of boosted trees: every candidate is scored by cross-validation, and each dataset's winner is refitted.

All datasets, candidates and folds are fitted side by side in one job. Only the winner of each dataset reaches the
driver. The default budgets are those of a full search; pass fewer ``candidates`` for a quick one.

With a ``store_dir``, finished fits are kept there. A search that stopped goes on from them, one with more candidates fits
only the new ones, and after new files arrive only the changed datasets are fitted again.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfold.functions.auc import grouped_auc
from manyfold.operators import boosting
from manyfold.operators.boosting import DEPTHWISE, LEAFWISE, SYMMETRIC, BoostParams, ModelSpec
from manyfold.operators.learners import dataset_names, design_rows, network_roles, one_hot_features, predictions, scoring_lines, test_rows
from manyfold.operators.splits import kfold_assign
from manyfold.operators.transforms import assemble, prepare_per_split
from manyfold.session import checkpoint_dir
from manyfold.sources.competition import Competition
from manyfold.sources.sinks import write_prediction_files


#: Fold of the rows that only decide when training stops.
WATCHED = -1


def depthwise_candidates(count: int = 50, seed: int = 42) -> list[BoostParams]:
    """Random depth-wise parameters, each drawn uniformly from its range."""
    rng = np.random.default_rng(seed)
    return [replace(DEPTHWISE, n_trees=int(rng.integers(300, 700)), max_depth=int(rng.integers(4, 12)),
                    learning_rate=rng.uniform(0.01, 0.30), subsample=rng.uniform(0.6, 1), colsample=rng.uniform(0.6, 1),
                    gamma=rng.uniform(0, 0.5), min_child_weight=int(rng.integers(1, 10)), reg_alpha=rng.uniform(0, 1),
                    reg_lambda=rng.uniform(0, 1)) for _ in range(count)]


def symmetric_candidates(count: int = 100, seed: int = 42) -> list[BoostParams]:
    """Random parameters of symmetric trees, each drawn uniformly from its range."""
    rng = np.random.default_rng(seed)
    return [replace(SYMMETRIC, max_depth=int(rng.integers(3, 10)), learning_rate=rng.uniform(0.01, 0.31),
                    reg_lambda=rng.uniform(1, 11), bagging_temperature=rng.uniform(0, 1), random_strength=rng.uniform(0, 1))
            for _ in range(count)]


def leafwise_grid() -> list[BoostParams]:
    """All 81 settings of L1 and L2 penalty, learning rate and leaf count; the leaf count changes fastest."""
    return [replace(LEAFWISE, reg_alpha=l1, reg_lambda=l2, learning_rate=rate, num_leaves=leaves)
            for l1, l2, rate, leaves in product((0, 1, 2), (0, 1, 2), (0.01, 0.05, 0.1), (15, 30, 50))]


def score_candidates(comp: Competition, features: DataFrame, candidates: list[BoostParams], k: int = 3, shuffle: bool = True,
                     hard: bool = False, store: str | None = None, watched: DataFrame | None = None) -> DataFrame:
    """Mean AUC over stratified folds and rank of every candidate: dataset, candidate_id, mean_auc, rank.

    Folds that lack a class do not count. With ``hard`` the AUC is that of 0/1 predictions. Finished fits are kept in the
    folder ``store``, if given. The loss on the rows ``watched`` (dataset, row_no, label, x), which train nothing, decides when
    candidates with ``patience`` stop.
    """
    labels = features.where(F.col("split") == "train").select("dataset", "row_no", "label").persist()
    specs = [ModelSpec(i, name, params, fold, None if watched is None else WATCHED) for i, (name, params, fold) in
             enumerate(product(dataset_names(comp), candidates, range(k)))]
    design = design_rows(features, kfold_assign(labels, k, shuffle))
    if watched is not None:
        design = design.unionByName(watched.withColumn("fold", F.lit(WATCHED)))
    held = boosting.held_out_predictions(design, specs, store and f"{store}/search", dataset_states(comp))
    score = (F.col("proba") > 0.5).cast("double") if hard else F.col("proba")
    aucs = grouped_auc(held.join(labels, ["dataset", "row_no"]).select("dataset", "model_id", score.alias("score"), "label"),
                       ["dataset", "model_id"])
    candidate = (F.floor(F.col("model_id") / k) % len(candidates)).cast("int").alias("candidate_id")
    # Added in order of size, so that equal candidates tie exactly.
    total = F.aggregate(F.sort_array(F.collect_list("auc")), F.lit(0.0), lambda so_far, auc: so_far + auc)
    means = aucs.groupBy("dataset", candidate).agg(F.try_divide(total, F.count("auc")).alias("mean_auc"))
    every = comp.datasets.select("dataset", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1))).alias("candidate_id"))
    rank = F.rank().over(Window.partitionBy("dataset").orderBy(F.col("mean_auc").desc_nulls_last()))
    return every.join(means, ["dataset", "candidate_id"], "left").withColumn("rank", rank.cast("int"))


def with_values(scores: DataFrame, candidates: list[BoostParams], names: dict[str, str]) -> DataFrame:
    """Scores with the candidates' parameters, renamed from ``BoostParams`` fields by ``names``."""
    values = scores.sparkSession.createDataFrame(
        [(i, *[getattr(params, name) for name in names]) for i, params in enumerate(candidates)], ["candidate_id", *names.values()])
    whole = [name for name, kind in values.dtypes if kind == "bigint"]
    values = values.withColumns({name: F.col(name).cast("int") for name in whole})
    return scores.join(F.broadcast(values), "candidate_id").select(
        "dataset", "candidate_id", *names.values(), "mean_auc", "rank")


def dataset_states(comp: Competition) -> dict[str, str]:
    """When the files of each dataset last changed."""
    return {r.dataset: str(r.changed_at) for r in comp.datasets.select("dataset", "changed_at").collect()}


def fit_winners(comp: Competition, design: DataFrame, specs: list[ModelSpec], store: str | None) -> boosting.Booster:
    """The models of ``specs``, from ``store`` if they were fitted before on files that have not changed since."""
    if store is None:
        return boosting.fit(design, specs)
    name = hashlib.sha256("".join(boosting.fit_names(specs, dataset_states(comp))).encode()).hexdigest()
    return boosting.fit_kept(design, specs, f"{store}/final/{name}")


def best_candidates(scores: DataFrame) -> DataFrame:
    """dataset, candidate_id, mean_auc of each dataset's best candidate; ties go to the smaller one."""
    order = F.struct("mean_auc", -F.col("candidate_id"))
    return scores.groupBy("dataset").agg(F.max_by(F.struct("candidate_id", "mean_auc"), order).alias("best")).select("dataset", "best.*")


def refit_winners(comp: Competition, features: DataFrame, candidates: list[BoostParams], scores: DataFrame,
                  out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Train each dataset's best candidate on all labelled lines, and write the predictions of its test lines.

    Ties go to the smaller candidate. Every dataset gets ``out_dir``/dataset=<name>/y_predict.csv, which replaces an
    earlier one; the winners and their mean AUC go to a new folder under ``out_dir``/winners. Without ``out_dir`` the
    files go to a new folder beside the checkpoints.
    """
    winners = best_candidates(scores)
    rows = sorted(winners.collect())
    specs = [ModelSpec(i, r.dataset, candidates[r.candidate_id]) for i, r in enumerate(rows)]
    booster = fit_winners(comp, design_rows(features), specs, store)
    pred = predictions(comp, features, booster.predict(test_rows(features))).persist()
    out_dir = out_dir or f"{checkpoint_dir(comp.spark).rstrip('/')}/predictions-{uuid.uuid4().hex}"
    write_prediction_files(pred, out_dir)
    comp.spark.createDataFrame(rows, winners.schema).write.parquet(f"{out_dir}/winners/{uuid.uuid4().hex}")
    return pred


def plain_features(comp: Competition) -> DataFrame:
    """Numbers as they are, missing ones kept, and texts as one column per value."""
    return assemble(comp, numeric="raw", roles=network_roles(comp), lines=scoring_lines(comp))


def split_features(comp: Competition) -> DataFrame:
    """Standardised numbers and one-hot texts, fitted on training and test lines separately and aligned by column."""
    return prepare_per_split(comp, "standardise", "one-hot", lines=scoring_lines(comp))


# ---------------------------------------------------------------------------
# Queries


def random_search(spark: SparkSession, folder: str, candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Random depth-wise candidates ranked per dataset by their mean AUC over three shuffled folds."""
    comp, candidates = Competition(spark, folder), candidates or depthwise_candidates()
    return with_values(score_candidates(comp, one_hot_features(comp).persist(), candidates, store=store_dir), candidates, {
        "n_trees": "n_estimators", "max_depth": "max_depth", "learning_rate": "learning_rate", "subsample": "subsample",
        "colsample": "colsample_bytree", "gamma": "gamma", "min_child_weight": "min_child_weight", "reg_alpha": "reg_alpha",
        "reg_lambda": "reg_lambda"})


def refit_best(spark: SparkSession, folder: str, out_dir: str | None = None, candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Test probabilities of the depth-wise candidate that ``random_search`` ranks first in each dataset."""
    comp, candidates = Competition(spark, folder), candidates or depthwise_candidates()
    features = one_hot_features(comp).persist()
    return refit_winners(comp, features, candidates, score_candidates(comp, features, candidates, store=store_dir), out_dir, store_dir)


def depthwise_search_predict(spark: SparkSession, folder: str, out_dir: str | None = None,
                             candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Tune depth-wise trees on columns as they are, refit the winners and predict the test lines."""
    comp, candidates = Competition(spark, folder), candidates or depthwise_candidates()
    features = plain_features(comp).persist()
    return refit_winners(comp, features, candidates, score_candidates(comp, features, candidates, store=store_dir), out_dir, store_dir)


def symmetric_search_predict(spark: SparkSession, folder: str, out_dir: str | None = None,
                             candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Tune symmetric trees on columns as they are, refit the winners and predict the test lines."""
    return depthwise_search_predict(spark, folder, out_dir, candidates or symmetric_candidates(), store_dir)


def grid_search(spark: SparkSession, folder: str, candidates: list[BoostParams] | None = None) -> DataFrame:
    """The leaf-wise settings of the grid ranked per dataset by the AUC of their 0/1 predictions over five ordered folds."""
    comp, candidates = Competition(spark, folder), candidates or leafwise_grid()
    scores = score_candidates(comp, split_features(comp).persist(), candidates, k=5, shuffle=False, hard=True)
    scores = with_values(scores, candidates, {
        "reg_alpha": "lambda_l1", "reg_lambda": "lambda_l2", "learning_rate": "learning_rate", "num_leaves": "num_leaves"})
    return scores.withColumns({name: F.col(name).cast("int") for name in ("lambda_l1", "lambda_l2")})


def leafwise_grid_predict(spark: SparkSession, folder: str, out_dir: str | None = None,
                          candidates: list[BoostParams] | None = None, store_dir: str | None = None) -> DataFrame:
    """Refit the setting that ``grid_search`` ranks first in each dataset and predict the test lines."""
    comp, candidates = Competition(spark, folder), candidates or leafwise_grid()
    features = split_features(comp).persist()
    scores = score_candidates(comp, features, candidates, k=5, shuffle=False, hard=True, store=store_dir)
    return refit_winners(comp, features, candidates, scores, out_dir, store_dir)
