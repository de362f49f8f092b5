import numpy as np
import pytest
from pyspark.sql import functions as F

from manyfold.functions.auc import grouped_auc
from manyfold.operators import network
from manyfold.operators.network import NetParams
from manyfold.sources.competition import read_table


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    ws = network.init_weights([3, 5, 4, 1], rng)
    X, y = rng.normal(size=(7, 3)), rng.integers(0, 2, 7).astype(float)
    acts, masks = network.forward(ws, X)
    grads = network.backward(ws, acts, masks, y)
    eps = 1e-6
    for k in range(len(ws)):
        flat = ws[k].reshape(-1)
        for i in range(min(flat.size, 4)):
            old = flat[i]
            flat[i] = old + eps
            up = network.bce(network.forward(ws, X)[0][-1][:, 0], y)
            flat[i] = old - eps
            down = network.bce(network.forward(ws, X)[0][-1][:, 0], y)
            flat[i] = old
            assert abs((up - down) / (2 * eps) - grads[k].reshape(-1)[i]) < 1e-5


def test_training_loss_falls_and_rejects_missing(spark):
    rows = [("d", i, int(i % 3 == 0), [float(i % 3 == 0) + 0.1 * (i % 5), float(i % 7)]) for i in range(120)]
    df = spark.createDataFrame(rows, "dataset string, row_no long, label int, x array<double>")
    model = network.fit(df, NetParams(epochs=8))
    hist = model.history["d"]
    assert hist[-1] < hist[0]
    bad = spark.createDataFrame([("d", 0, 1, [None, 1.0])], "dataset string, row_no long, label int, x array<double>")
    try:
        network.fit(bad, NetParams(epochs=1))
        raised = False
    except Exception as e:
        raised = "missing input" in str(e)
    assert raised


def test_training_depends_on_own_rows_only(spark):
    rng = np.random.default_rng(3)
    rows = [(ds, i, int(x.sum() > 0), x.tolist()) for ds in "ab" for i, x in enumerate(rng.normal(size=(90, 2)))]
    df = spark.createDataFrame(rows, "dataset string, row_no long, label int, x array<double>")
    params = NetParams(epochs=3)
    for shard in (network.SHARD_ROWS, 30):
        both = network.fit(df, params, shard_rows=shard)
        batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        try:
            alone = network.fit(df.where("dataset = 'a'").repartition(5), params, shard_rows=shard)
        finally:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        assert all(np.array_equal(x, y) for x, y in zip(both.weights["a"], alone.weights["a"]))
        assert both.history["a"] == alone.history["a"] and len(both.history["b"]) == 3
    with pytest.raises(Exception, match="missing input"):
        both.predict(spark.createDataFrame([("a", 0, [None, 1.0])], "dataset string, row_no long, x array<double>")).collect()


def test_a_single_shard_trains_in_one_pass(spark, monkeypatch):
    rows = [(ds, i, i % 2, [float(i % 2), float(i % 5)]) for ds, n in (("small", 40), ("large", 90)) for i in range(n)]
    df = spark.createDataFrame(rows, "dataset string, row_no long, label int, x array<double>")
    train, passes = network._train, []
    monkeypatch.setattr(network, "_train", lambda *args: passes.append(sorted(args[-1])) or train(*args))
    model = network.fit(df, NetParams(epochs=3), shard_rows=50)
    assert passes == [["large", "small"], ["large"], ["large"]]
    assert [len(model.history[ds]) for ds in ("small", "large")] == [3, 3]


def _mean_auc(spark, folder, pred):
    truth = read_table(spark, folder, "test_truth").select("dataset", "row_no", F.col("y").alias("label"))
    j = pred.join(truth, ["dataset", "row_no"]).withColumnRenamed("y_predict_proba", "score")
    vals = [r.auc for r in grouped_auc(j, ["dataset"]).collect() if r.auc is not None]
    return sum(vals) / len(vals)
