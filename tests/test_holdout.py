from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from manyfold.operators import holdout
from manyfold.sources.competition import Competition


def no_fit(*args, **kwargs):
    raise AssertionError("nothing is left to fit")


def by_line(df):
    return {(r.dataset, r.row_no): pytest.approx(r.y_predict_proba) for r in df.collect()}


def test_ranges():
    drawn = holdout.short_candidates()
    assert len(set(drawn)) == 50 and all(50 <= p.n_trees <= 299 and 3 <= p.max_depth <= 9 and 1 <= p.reg_lambda <= 3 for p in drawn)
    assert {p.patience for p in holdout.stopping_candidates()} == {10}


def test_held_out_lines_do_not_change_the_preparation_of_others(spark, folder):
    comp = Competition(spark, folder.replace("sf0.01", "sf0.001"))
    lines = holdout.split_lines(comp).persist()
    shares = lines.where("split != 'test'").groupBy("dataset").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("split") == "holdout", 1)).alias("held")).collect()
    assert all(r.held == -(-r.n // 5) for r in shares)
    other = F.transform("cells", lambda c: F.lit("77"))
    changed = lines.withColumn("cells", F.when(F.col("split") == "holdout", other).otherwise(F.col("cells")))
    digest = lambda lines: sorted(map(tuple, holdout.prepared(comp, lines, "median").where("split != 'holdout'").select(
        "dataset", "split", "row_no", F.xxhash64(F.transform("features", lambda x: F.round(x, 9)))).collect()))
    assert digest(lines) == digest(changed)
