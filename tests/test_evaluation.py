import random

import pytest

from manyfold.functions.auc import binned_auc, grouped_auc
from manyfold.operators import early_stop as es
from manyfold.operators import ensembles as en
from manyfold.operators import evaluation as ev
from tests.oracle import assert_same

CASES = [
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.hard_label_auc, ev.HARD_LABEL_AUC_SQL),
    (ev.log_loss, ev.LOG_LOSS_SQL),
    (ev.auc_report, ev.AUC_REPORT_SQL),
    (ev.cross_validate, ev.CROSS_VALIDATE_SQL),
    (ev.select_best, ev.SELECT_BEST_SQL),
    (ev.compare_experiments, ev.COMPARE_EXPERIMENTS_SQL),
    (ev.dataset_difficulty, ev.DATASET_DIFFICULTY_SQL),
    (ev.vote_vs_members, ev.VOTE_VS_MEMBERS_SQL),
    (en.stack_features, en.STACK_FEATURES_SQL),
    (en.soft_vote, en.SOFT_VOTE_SQL),
    (es.early_stopping, es.EARLY_STOPPING_SQL),
    (es.best_round_report, es.BEST_ROUND_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["folder", "odd_folder"])
def test_matches_sql(spark, request, data, query, sql):
    where = request.getfixturevalue(data)
    assert_same(query(spark, where), where, sql)


def test_approx_auc_close_to_exact(spark, folder):
    exact = {(r.run_id, r.dataset): r for r in ev.roc_auc(spark, folder).collect()}
    approx = {(r.run_id, r.dataset): r for r in ev.approx_roc_auc(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a.positives, a.negatives) == (e.positives, e.negatives)
        if e.auc is None:
            assert a.auc is None
        else:
            assert abs(a.auc - e.auc) <= 0.005


def test_auc_hand_cases(spark):
    from manyfold.functions.auc import grouped_auc
    rows = ([("a", s, y) for s, y in zip([.1, .4, .35, .8], [0, 0, 1, 1])]
            + [("b", s, y) for s, y in zip([.2, .5, .5, .9], [0, 0, 1, 1])]
            + [("c", .5, y) for y in [0, 1, 1, 0]] + [("d", .3, 1), ("d", .6, 1)])
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in grouped_auc(df, ["g"]).collect()}
    assert got == {"a": 0.75, "b": 0.875, "c": 0.5, "d": None}


def test_early_stopping_hand_case(spark):
    losses = [.6, .5, .55, .52, .4]
    df = spark.createDataFrame([(1, "d", i, 0.0, v, 0.5) for i, v in enumerate(losses)],
                               "run_id long, dataset string, round int, train_logloss double, "
                               "val_logloss double, val_auc double")
    r = es.stopping_points(df, patience=2).collect()[0]
    assert (r.best_round, r.stopped_round, r.stopped_early) == (1, 3, True)


def test_binned_auc_keeps_the_order_of_extreme_scores(spark):
    near_zero = [("a", 1e-7 * i, int(i > 50)) for i in range(1, 101)]
    near_one = [("b", 1 - 1e-7 * i, int(i > 50)) for i in range(1, 101)]
    rows = spark.createDataFrame(near_zero + near_one, "k string, score double, label int")
    assert {r.k: r.auc for r in binned_auc(rows, ["k"]).collect()} == {"a": 1.0, "b": 0.0}


def test_best_run_has_an_auc(spark, monkeypatch):
    runs = spark.createDataFrame([(1, "d", None), (2, "d", 0.6), (3, "d", 0.7), (4, "e", None)], "run_id long, dataset string, auc double")
    monkeypatch.setattr(ev, "run_auc", lambda *_: runs)
    assert {r.dataset: r.best_run for r in ev.dataset_difficulty(spark, "").collect()} == {"d": 3, "e": None}


def test_binned_auc_is_close_for_any_scores(spark):
    rng = random.Random(5)
    kinds = {"close": lambda y: 0.3 + 1e-9 * (y + rng.random()), "heavy": lambda y: 0.3 if y == 0 and rng.random() < 0.9 else 0.3 - 1e-12 * rng.random(),
             "rare": lambda y: round(rng.random() + y / 3, 2), "same": lambda y: 0.5, None: lambda y: rng.random() ** (9 - 5 * y)}
    rows = [(k, f(y), y) for k, f in kinds.items() for y in [int(rng.random() < (0.01 if k == "rare" else 0.4)) for _ in range(6000)]]
    table = spark.createDataFrame(rows, "k string, score double, label int").persist()
    exact, found = ({r.k: r for r in auc(table, ["k"]).collect()} for auc in (grouped_auc, binned_auc))
    assert len(found) == len(kinds)
    for k, r in exact.items():
        assert abs(found[k].auc - r.auc) < 0.002 and found[k].positives == r.positives and found[k].negatives == r.negatives


@pytest.mark.parametrize("query", [ev.auc_report, ev.approx_roc_auc, ev.hard_label_auc, ev.compare_experiments], ids=lambda q: q.__name__)
def test_labels_are_not_sent_to_every_task(spark, tmp_path, query):
    outputs = [(1, "mlp", "none/none", 0, "d", i, "oof", i % 2, i / 8) for i in range(8)]
    spark.createDataFrame(outputs, "run_id long, model string, recipe string, candidate int, dataset string, row_no long, split string, "
                          "fold int, proba double").write.parquet(f"{tmp_path}/model_outputs.parquet")
    spark.createDataFrame([("d", i, str(i // 4)) for i in range(8)], "dataset string, row_no long, y string").write.parquet(
        f"{tmp_path}/train_labels.parquet")
    plan = query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "row_no" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_approximate_auc_joins_no_rows(spark):
    rows = spark.createDataFrame([("a", i / 9, i % 2) for i in range(9)], "k string, score double, label int")
    plan = binned_auc(rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan


def test_outputs_are_dealt_out_before_copies_are_dropped(spark, folder, monkeypatch):
    monkeypatch.setattr(ev, "TASK_ROWS", 1000)
    rows = ev.oof_rows(spark, folder)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
    assert rows.rdd.getNumPartitions() > 40


def test_compare_experiments_reads_its_rows_once(spark, folder):
    plan = ev.compare_experiments(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("train_labels.parquet") == 1


def test_auc_report_reads_its_rows_once(spark, folder):
    plan = ev.auc_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("train_labels.parquet") == 1


def test_tasks_of_cross_validation_grow_with_the_run_outputs(spark, folder, monkeypatch):
    want = sorted(ev.cross_validate(spark, folder).collect())
    monkeypatch.setattr(ev, "TASK_ROWS", 500)
    tasks, scores = ev.output_tasks(spark, folder), ev.cross_validate(spark, folder)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert tasks > spark.sparkContext.defaultParallelism
    assert any("_block" in line and f", {tasks})" in line for line in plan.splitlines() if "hashpartitioning" in line)
    found = sorted(scores.collect())
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert [r.mean_auc for r in found] == pytest.approx([r.mean_auc for r in want])
