"""Document quality from lines that a linear-chain conditional random field labels good or bad."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm.text import bounded_sample, remainder, shape_features, sliced

BAD, GOOD = 0, 1


@dataclass
class LineModel:
    """Weights (feature, label), scores of label pairs, feature means and scales, and the line from margin to score."""

    weights: np.ndarray
    pairs: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    offset: float
    slope: float


def line_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line lengths, and the first line of each text (and the end)."""
    lists = pc.split_pattern(text, "\n")
    lines, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    firsts = np.r_[0, np.cumsum(counts)]
    own = shape_features(lines)
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, at, n = np.unique(np.repeat(np.arange(len(text)), counts) << 32 | codes, return_inverse=True, return_counts=True)
    own = np.column_stack([own, np.log1p(n[at] - 1)])
    before, after = np.zeros((2, *own.shape))
    before[1:], after[:-1] = own[:-1], own[1:]
    before[firsts[:-1]], after[firsts[1:] - 1] = 0, 0
    ends = np.zeros((len(own), 2))
    ends[firsts[:-1], 0], ends[firsts[1:] - 1, 1] = 1, 1
    return np.hstack([own, before, after, ends]), pc.binary_length(lines).to_numpy(zero_copy_only=False), firsts


def marginals(scores: np.ndarray, pairs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: label probabilities per line, and expected label pairs.

    ``scores`` (line, label) holds the chains one after the other, each from its entry in ``firsts`` to the next.
    """
    lengths, starts = np.diff(firsts), firsts[:-1]
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], starts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    forward, backward = scores.copy(), np.zeros_like(scores)
    both = lambda x: np.logaddexp(x[..., 0], x[..., 1])
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        forward[at] += both(forward[at - 1][:, None, :] + pairs.T[None])
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        backward[at - 1] = both((scores[at] + backward[at])[:, None, :] + pairs[None])
    joint = forward + backward
    total = both(joint)
    inner = np.ones(len(scores), bool)
    inner[firsts[:-1]] = False
    at = np.flatnonzero(inner)
    pair = np.exp(forward[at - 1][:, :, None] + pairs[None] + (scores[at] + backward[at])[:, None, :] - total[at][:, None, None])
    return np.exp(joint - total[:, None]), pair.sum(axis=0)


def document_margins(share: np.ndarray, lengths: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Log odds of the length-weighted mean probability that a line is good."""
    weight = lengths + 1.0
    good = np.add.reduceat(share[:, GOOD] * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])
    good = np.clip(good, 1e-6, 1 - 1e-6)
    return np.log(good / (1 - good))


def fit_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_rows: int = 6000, rounds: int = 200) -> LineModel | None:
    """Learn from about ``max_rows`` labelled documents, whose lines all take their document's label.

    A text's lines differ, so the document score is fitted to the labels once more on top of the line marginals. Rows with
    a null label are ignored; with no labelled document, or only one kind, there is nothing to learn and the result is None.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen = F.broadcast(bounded_sample(known, "id", max_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id").select("text", "label")

    def features(batches):
        for batch in sliced(batches, "text"):
            x, lengths, firsts = line_features(batch.column("text"))
            cut = lambda a: pa.array([a[s:e].astype(np.float32).tobytes() for s, e in zip(firsts, firsts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label"), cut(x), cut(lengths)], names=["label", "x", "lengths"])

    got = rows.mapInArrow(features, "label int, x binary, lengths binary").toPandas().sort_values(["label", "x"])
    label = got["label"].to_numpy(int)
    if len(np.unique(label)) < 2:
        return None
    lengths = [np.frombuffer(b, np.float32) for b in got["lengths"]]
    firsts, lengths = np.r_[0, np.cumsum([len(n) for n in lengths])], np.concatenate(lengths)
    x = np.concatenate([np.frombuffer(b, np.float32) for b in got["x"]]).reshape(len(lengths), -1).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    gold = np.repeat(label, np.diff(firsts))
    wanted = np.diag(np.bincount(label, np.diff(firsts) - 1, 2))
    theta, first, second = np.zeros(2 * x.shape[1] + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        weights, pairs = theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2)
        share, expected = marginals(x @ weights, pairs, firsts)
        slope = np.r_[(x.T @ (np.eye(2)[gold] - share)).ravel(), (wanted - expected).ravel()] / len(x) - 1e-3 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights, pairs = theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2)
    margin = document_margins(marginals(x @ weights, pairs, firsts)[0], lengths, firsts)
    offset, slope = _fit_line(margin, label)
    return LineModel(weights, pairs, mean, scale, offset, slope)


def _fit_line(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, by Newton's method with a weak pull towards the number itself."""
    x, b = np.column_stack([np.ones(len(margin)), margin]), np.array([0.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - label) + (b - [0.0, 1.0]))
    return float(b[0]), float(b[1])


def score_quality(docs: DataFrame, model: LineModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, n_lines, n_bad_lines) per row, where score is the probability that the text is good.

    Null counts as empty, and an empty text is one empty line. Without a model every score is 0.5. Repeated rows give
    repeated results, an empty table an empty one. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches):
        for batch in sliced(batches, "text"):
            x, lengths, firsts = line_features(batch.column("text"))
            if model is None:
                share, result = np.full((len(x), 2), 0.5), np.full(batch.num_rows, 0.5)
            else:
                x = np.column_stack([(x - model.mean) / model.scale, np.ones(len(x))])
                share = marginals(x @ model.weights, model.pairs, firsts)[0]
                margin = model.offset + model.slope * document_margins(share, lengths, firsts)
                result = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            bad = np.add.reduceat((share[:, BAD] > 0.5).astype(np.int64), firsts[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(result), pa.array(np.diff(firsts).astype(np.int64)),
                                              pa.array(bad)], names=["id", "score", "n_lines", "n_bad_lines"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"id {id_type}, score double, n_lines long, n_bad_lines long").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_line_model(docs, labels.where(remainder("doc_id", 3) != 1))
    return score_quality(docs, model).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_lines", "n_bad_lines")
