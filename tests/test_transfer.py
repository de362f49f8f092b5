import pytest

from manyfold.operators import transfer
from tests.oracle import assert_same


@pytest.mark.parametrize("data", ["folder", "odd_folder"])
def test_matches_sql(spark, request, data):
    where = request.getfixturevalue(data)
    assert_same(transfer.leave_one_dataset_out(spark, where), where, transfer.LEAVE_ONE_DATASET_OUT_SQL)


def test_own_scores_never_change_the_choice(spark):
    runs = spark.createDataFrame([(1, "m", "r", 0), (2, "m", "r", 1), (3, "m", "r", 2)], "run_id long, model string, recipe string, candidate int")
    for own in (0.1, 0.9, None):
        scores = [("a", 1, own), ("a", 2, 0.5), ("b", 1, 0.7), ("b", 2, 0.7), ("c", 1, 0.7), ("c", 2, None), ("c", 3, None)]
        found = transfer.choose_by_others(spark.createDataFrame(scores, "dataset string, run_id long, mean_auc double"), runs)
        row = next(r for r in found.collect() if r.dataset == "a")
        assert (row.run_id, row.outside_auc, row.auc, row.best_auc) == (1, pytest.approx(0.7), own, max(own or 0, 0.5))
        assert (row.regret is None) == (own is None)
