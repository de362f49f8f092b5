"""Small feed-forward networks trained per dataset as Spark jobs.

Training is seeded, shuffled mini-batch Adam. The rows of every dataset, whatever its size, are
dealt to shards of about ``SHARD_ROWS``, which lie in compact arrays. An epoch is one pass for all
datasets of several shards: every shard trains from the same weights, and Spark adds up what comes
out, weighted by rows (McMahan et al. 2017). A single shard has nothing to wait for, so it runs all
its epochs in the first pass. Only the sums, a few thousand numbers per dataset, reach the Spark driver.
"""

from __future__ import annotations

import math
import pickle
import zlib
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.operators.boosting import MOST_WORK, by_dataset, deal, list_matrix

#: Rows of a dataset that train together.
SHARD_ROWS = 50_000
#: Weights are added up in units of 1 / GRAIN, so that their sum does not depend on the order.
GRAIN = float(1 << 40)
PRED_SCHEMA = "dataset string, row_no long, proba double"


@dataclass(frozen=True)
class NetParams:
    hidden: tuple = (64, 32)
    dropout: float = 0.2
    learning_rate: float = 0.001
    batch_size: int = 32
    epochs: int = 50
    seed: int = 42


def init_weights(sizes, rng) -> list[np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases per layer."""
    out = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / math.sqrt(max(fan_in, 1))
        out.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        out.append(rng.uniform(-bound, bound, fan_out))
    return out


def forward(ws, X, rng=None, dropout=0.0):
    """Activations of every layer: ReLU hidden layers (with dropout when training), sigmoid output."""
    acts, masks = [X], []
    h = X
    n_layers = len(ws) // 2
    for i in range(n_layers):
        z = h @ ws[2 * i] + ws[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(z, 0.0)
            if rng is not None and dropout > 0:
                m = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
        else:
            h = 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
        acts.append(h)
    return acts, masks


def backward(ws, acts, masks, y):
    """Gradients of mean binary cross-entropy with respect to every weight and bias."""
    grads = [None] * len(ws)
    n = len(y)
    delta = (acts[-1][:, 0] - y)[:, None] / n
    n_layers = len(ws) // 2
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(0)
        if i > 0:
            delta = delta @ ws[2 * i].T
            if masks[i - 1] is not None:
                delta = delta * masks[i - 1]
            delta = delta * (acts[i] > 0)
    return grads


def bce(p, y):
    p = np.clip(p, 1e-7, 1 - 1e-7)
    return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def run_epoch(state, X, y, rng, p: NetParams):
    """One shuffled pass of mini-batch Adam; returns the new state and the mean batch loss."""
    ws, m, v, t = state
    order = rng.permutation(len(y))
    losses = []
    b1, b2, eps = 0.9, 0.999, 1e-8
    # All layers lie in one array, so that a step is a few operations, however many layers there are.
    w, m, v = (np.concatenate([layer.ravel() for layer in part]) for part in (ws, m, v))
    ws = _layers(w, ws)
    for start in range(0, len(y), p.batch_size):
        idx = order[start:start + p.batch_size]
        acts, masks = forward(ws, X[idx], rng, p.dropout)
        losses.append(bce(acts[-1][:, 0], y[idx]))
        grad = np.concatenate([g.ravel() for g in backward(ws, acts, masks, y[idx])])
        t += 1
        m = b1 * m + (1 - b1) * grad
        v = b2 * v + (1 - b2) * grad ** 2
        w -= p.learning_rate * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
    return (ws, _layers(m, ws), _layers(v, ws), t), float(np.mean(losses)) if losses else float("nan")


def _layers(values: np.ndarray, like: list) -> list[np.ndarray]:
    """Views of consecutive stretches of ``values``, in the shapes of ``like``."""
    parts = np.split(values, np.cumsum([layer.size for layer in like])[:-1])
    return [x.reshape(layer.shape) for x, layer in zip(parts, like)]


def _inputs(dataset: str, part: pa.RecordBatch) -> np.ndarray:
    x = part.column("x")
    inputs = list_matrix(x, len(x[0])).astype(np.float64)
    if np.isnan(inputs).any():
        raise ValueError(f"dataset {dataset}: missing input values reach the network; impute them first")
    return inputs


def _flat(state: tuple, loss: float) -> np.ndarray:
    ws, m, v, t = state
    # Second moments are tiny, so their roots are averaged.
    return np.concatenate([[loss, t], *[layer.ravel() for part in (ws, m, map(np.sqrt, v)) for layer in part]])


def _shaped(values: np.ndarray, like: list) -> tuple[tuple, float]:
    """The state and loss that ``_flat`` laid out."""
    layers, n = _layers(values[2:], like * 3), len(like)
    return (layers[:n], layers[n:2 * n], [layer ** 2 for layer in layers[2 * n:]], float(values[1])), float(values[0])


def _shards(batches):
    """One pickled (dataset, shard, inputs, labels) for each shard in a task, in the order of its row numbers."""
    for dataset, parts in groupby(by_dataset(batches), lambda found: found[0]):
        columns = [[_inputs(dataset, part), *[part.column(c).to_numpy(zero_copy_only=False) for c in ("label", "shard", "row_no")]]
                   for _, part in parts]
        X, y, shards, row_no = (np.concatenate(c) for c in zip(*columns))
        for shard in np.unique(shards):
            own = np.flatnonzero(shards == shard)
            own = own[np.argsort(row_no[own], kind="stable")]
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((dataset, int(shard), X[own], y[own]))], pa.binary())], names=["rows"])


def _train(rows: RDD, states: dict, totals: dict, p: NetParams, epochs: dict[str, range]) -> dict:
    """Train every shard of the datasets in ``epochs``: the mean state and the losses by dataset.

    Several epochs can follow each other only where a dataset has a single shard.
    """
    bc = rows.context.broadcast((states, totals, epochs))

    def train(record):
        ds, shard, X, y = record
        states, totals, epochs = bc.value
        if ds not in epochs:
            return []
        (ws, m, v, t), like, losses = states[ds], states[ds][0], []
        for epoch in epochs[ds]:
            rng = np.random.default_rng([p.seed, epoch, shard, zlib.crc32(ds.encode())])
            values = np.rint(_flat(*run_epoch((ws, m, v, t), X, y, rng, p)) * (len(y) / totals[ds]) * GRAIN).astype(np.int64)
            (ws, m, v, t), loss = _shaped(values / GRAIN, like)
            losses.append(values[0])
        return [(ds, (values, np.array(losses)))]

    found = rows.flatMap(train).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collect()
    bc.unpersist()
    return {ds: (_shaped(values / GRAIN, states[ds][0])[0], (losses / GRAIN).tolist()) for ds, (values, losses) in found}


@dataclass
class Network:
    params: NetParams
    weights: dict
    history: dict

    def predict(self, rows: DataFrame) -> DataFrame:
        """P(label = 1) per row (dropout off): dataset, row_no, proba."""
        bc = rows.sparkSession.sparkContext.broadcast(self.weights)

        def fn(batches):
            for ds, part in by_dataset(batches, bc.value):
                acts, _ = forward(bc.value[ds], _inputs(ds, part))
                yield pa.RecordBatch.from_arrays([part.column("dataset"), part.column("row_no"), pa.array(acts[-1][:, 0])],
                                                 names=["dataset", "row_no", "proba"])
        return rows.select("dataset", F.col("row_no").cast("long").alias("row_no"), "x").mapInArrow(fn, PRED_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per dataset: its weights, layer by layer, and the training loss of every epoch."""
        rows = [(ds, [w.ravel().tolist() for w in ws], [list(w.shape) for w in ws], self.history[ds]) for ds, ws in self.weights.items()]
        spark.createDataFrame(rows, MODEL_SCHEMA).write.parquet(path)


MODEL_SCHEMA = "dataset string, weights array<array<double>>, shapes array<array<int>>, losses array<double>"


def load(spark: SparkSession, path: str, params: NetParams = NetParams()) -> Network:
    """The networks that ``Network.save`` wrote, ready for scoring."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    return Network(params, {r.dataset: [np.array(w).reshape(shape) for w, shape in zip(r.weights, r.shapes)] for r in rows},
                   {r.dataset: r.losses for r in rows})


def fit(design: DataFrame, p: NetParams = NetParams(), shard_rows: int = SHARD_ROWS) -> Network:
    """Train one network per dataset on rows: dataset, row_no, label, x (array<double>, no nulls).

    The result depends on a dataset's own rows only, not on other datasets, batches or partitions. ``history`` holds the
    mean training loss of every epoch.
    """
    sizes = {r.dataset: (r.w, r.n) for r in design.groupBy("dataset").agg(
        F.max(F.size("x")).alias("w"), F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return Network(params=p, weights={}, history={})
    shards = {ds: math.ceil(n / shard_rows) for ds, (_, n) in sizes.items()}
    # Every shard is dealt as a whole, so that all tasks get about as many rows.
    cells = {(ds, shard): n * max(w, 1) // shards[ds] for ds, (w, n) in sizes.items() for shard in range(shards[ds])}
    tasks = min(len(cells), max(design.sparkSession.sparkContext.defaultParallelism, sum(cells.values()) // MOST_WORK + 1))
    places = deal({key: sizes[key[0]][1] // shards[key[0]] for key in cells}, dict.fromkeys(cells, 1), tasks)
    own = F.create_map(*[x for ds, n in shards.items() for x in (F.lit(ds), F.array(*[F.lit(places[ds, shard][0]) for shard in range(n)]))])[F.col("dataset")]
    rows = (design.select("dataset", "row_no", F.col("label").cast("double").alias("label"), "x", F.pmod(F.xxhash64("row_no"), F.size(own)).alias("shard"))
            .repartitionById(tasks, F.get(own, F.col("shard").cast("int"))).sortWithinPartitions("dataset")
            .mapInArrow(_shards, "rows binary").rdd.map(lambda row: pickle.loads(row.rows)).persist(StorageLevel.MEMORY_AND_DISK))
    states, history = {}, {ds: [] for ds in sizes}
    for ds, (w, _) in sorted(sizes.items()):
        ws = init_weights([w, *p.hidden, 1], np.random.default_rng([p.seed, zlib.crc32(ds.encode())]))
        states[ds] = (ws, [np.zeros_like(a) for a in ws], [np.zeros_like(a) for a in ws], 0)
    totals = {ds: n for ds, (_, n) in sizes.items()}
    for epoch in range(p.epochs):
        epochs = {ds: range(epoch, epoch + 1) if shards[ds] > 1 else range(p.epochs) for ds in sizes if shards[ds] > 1 or epoch == 0}
        if not epochs:
            break
        for ds, (state, losses) in _train(rows, {ds: states[ds] for ds in epochs}, totals, p, epochs).items():
            states[ds] = state
            history[ds] += losses
    rows.unpersist()
    return Network(params=p, weights={ds: state[0] for ds, state in states.items()}, history=history)
