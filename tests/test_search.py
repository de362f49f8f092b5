import glob
from dataclasses import replace

import pytest

from manyfold.operators import  search
from manyfold.sources.competition import Competition


def by_key(df):
    return {(r.dataset, r.row_no, r.model_id): pytest.approx(r.proba) for r in df.collect()}


def test_candidate_ranges():
    drawn = search.depthwise_candidates()
    assert len(drawn) == 50 and drawn == search.depthwise_candidates()
    assert all(300 <= p.n_trees <= 699 and 4 <= p.max_depth <= 11 and 1 <= p.min_child_weight <= 9 for p in drawn)
    grid = search.leafwise_grid()
    assert len(set(grid)) == 81 and (grid[1].reg_alpha, grid[1].learning_rate, grid[1].num_leaves) == (0, 0.01, 30)


def test_leafwise_grid_scores_and_predicts(spark, folder, tmp_path):
    small = folder.replace("sf0.01", "sf0.001")
    quick = [replace(p, n_trees=3) for p in search.leafwise_grid()[40:42]]
    scores = search.grid_search(spark, small, quick).collect()
    assert {(r.candidate_id, r.lambda_l1, r.lambda_l2, r.num_leaves) for r in scores} == {(0, 1, 1, 30), (1, 1, 1, 50)}
    pred = search.leafwise_grid_predict(spark, small, str(tmp_path), quick)
    assert pred.count() == Competition(spark, small).test_lines.count()
    assert pred.where("y_predict_proba between 0 and 1").count() == pred.count()
