"""Document rates that bring a corpus to target domain weights, with soft membership of documents in domains."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from manyfold.llm.text import bounded_sample, plain_words, shape_features, sliced, softmax
from manyfold.session import checkpoint_dir

#: Shares of all tokens that the mixed corpus should have in each domain.
TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}


@dataclass
class DomainModel:
    domains: list[str]
    words: dict[str, int]
    weights: np.ndarray


def _features(text: pa.Array, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Dense shape features, (text, word) places of the known words that each text holds, and words per text."""
    found, owner = plain_words(text)
    coded = found.dictionary_encode()
    ids = np.array([words.get(w, -1) for w in coded.dictionary.to_pylist()] or [-1], np.int64)[coded.indices.to_numpy()]
    known = ids >= 0
    both = np.unique(owner[known].astype(np.int64) << 32 | ids[known])
    shape = np.column_stack([shape_features(text), np.ones(len(text))])
    return shape, both >> 32, both & 0xFFFFFFFF, np.bincount(owner, minlength=len(text))


def fit_domain_model(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     domain_col: str = "domain", max_rows: int = 6000, max_words: int = 1000, rounds: int = 300) -> DomainModel | None:
    """Softmax regression on which words a text holds and on its shape.

    ``labelled`` gives the domain of some documents, of which about ``max_rows`` are read. Words are those whose presence
    differs most between domains. Without a labelled document the result is None.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain")).where("domain is not null")
    chosen = F.broadcast(bounded_sample(known, "id", max_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id")
    rows = rows.select("text", "domain").checkpoint()
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().orderBy("domain").collect()}
    if not sizes:
        return None
    domains = list(sizes)

    def presence(batches):
        for batch in sliced(batches, "text"):
            words, owner = plain_words(batch.column("text"))
            coded = words.dictionary_encode()
            size = max(len(coded.dictionary), 1)
            place = np.array([domains.index(d) for d in batch.column("domain").to_pylist()])
            once = np.unique(owner.astype(np.int64) * size + coded.indices.to_numpy())
            keys, n = np.unique(place[once // size] * size + once % size, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys // size), coded.dictionary.take(pa.array(keys % size)), pa.array(n)],
                                             names=["domain", "word", "n"])

    per_word = rows.mapInArrow(presence, "domain long, word string, n long").groupBy("word").agg(
        *[F.sum(F.when(F.col("domain") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(domains))])
    held, total = sum(F.col(f"n{i}") for i in range(len(domains))), sum(sizes.values())
    # Chi-square of presence against domain
    gap = sum(F.pow(F.col(f"n{i}") - held * (n / total), F.lit(2)) / (held * (n / total)) for i, n in enumerate(sizes.values()))
    top = per_word.where(held >= 10).orderBy(F.desc(gap), "word").limit(max_words).select("word").collect()
    words = {r["word"]: i for i, r in enumerate(top)}

    def features(batches):
        for batch in sliced(batches, "text"):
            shape, text, word, _ = _features(batch.column("text"), words)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("domain"), pa.array([s.tobytes() for s in shape], pa.binary()),
                 pa.array([word[s:e].astype(np.int32).tobytes() for s, e in zip(cuts, cuts[1:])], pa.binary())], names=["domain", "shape", "words"])

    got = rows.mapInArrow(features, "domain string, shape binary, words binary").toPandas().sort_values(["domain", "shape"])
    shape = np.stack([np.frombuffer(b) for b in got["shape"]])
    x = np.zeros((len(got), len(words)), np.float32)
    for i, b in enumerate(got["words"]):
        x[i, np.frombuffer(b, np.int32)] = 1
    x = np.hstack([x, shape]).astype(np.float32)
    gold = np.eye(len(domains))[[domains.index(d) for d in got["domain"]]]
    weights, first, second = np.zeros((3, x.shape[1], len(domains)))
    for step in range(1, rounds + 1):
        slope = x.T @ (gold - softmax(x @ weights)).astype(np.float32) / len(x) - 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights = weights + 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return DomainModel(domains, words, weights)


def domain_posteriors(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, posterior): words of every whole text, and its probability of each domain."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches):
        for batch in sliced(batches, "text"):
            shape, text, word, tokens = _features(batch.column("text"), model.words)
            scores = shape @ model.weights[len(model.words):]
            for j in range(len(model.domains)):
                scores[:, j] += np.bincount(text, model.weights[word, j], batch.num_rows)
            p = softmax(scores)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tokens), pa.FixedSizeListArray.from_arrays(
                p.ravel(), p.shape[1]).cast(pa.list_(pa.float64()))], names=["id", "n_tokens", "posterior"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"id {id_type}, n_tokens long, posterior array<double>")


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-5, rounds: int = 60) -> Column:
    """A non-negative rate for each row of ``members`` (n_tokens, posterior), as an expression on its columns.

    The rates minimise the squared gap between expected tokens per domain and ``targets`` (shares of all tokens), by
    projected gradient from a rate of 1 for all. The gap is measured in the metric of the domains' overlap among documents
    still drawn, or among all when the last step did not narrow it; in the latter no step overshoots. A rate depends only on the row and on the gaps of the steps so far, one number for
    each domain and step, so steps need no stored state. A domain that no document resembles stays below its target.
    """
    k = len(targets)
    weight, p = F.col("n_tokens"), [F.col("posterior")[i] for i in range(k)]
    total, rate = float(members.agg(F.sum(weight)).first()[0] or 0), F.lit(1.0)
    if not total:
        return rate
    overlap, last = None, np.inf
    for _ in range(rounds):
        drawn = F.when(rate > 0, weight).otherwise(0)
        now = members.agg(*[F.sum(weight * p[i] * rate) for i in range(k)],
                          *[F.sum(drawn * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
        gap, active = np.array(now[:k], float) / total - targets, np.array(now[k:], float).reshape(k, k) / total
        if np.abs(gap).max() < tolerance:
            break
        overlap = active if overlap is None else overlap
        step = np.linalg.pinv(active if np.abs(gap).max() < last else overlap, rcond=1e-9) @ gap
        last = np.abs(gap).max()
        rate = F.greatest(F.lit(0.0), rate - sum(p[i] * F.lit(float(step[i])) for i in range(k)))
    return rate


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_tokens, domain, posterior, rate, copies) per row.

    ``rate`` is how often the document should be drawn, and ``copies`` a whole number with that mean, fixed by a hash of the
    id. ``targets`` is brought to a sum of 1, and a domain without a target gets 0. Null and empty texts have no tokens and
    so no say in the fit, but get a rate like others. Without labelled documents every rate is 1. Repeated rows give
    repeated results, an empty table an empty one. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    model = fit_domain_model(docs, labelled, id_col, text_col)
    model = model or DomainModel([next(iter(targets))], {}, np.zeros((8, 1)))
    members = domain_posteriors(docs, model, id_col, text_col).checkpoint()
    wanted = np.array([targets.get(d, 0.0) for d in model.domains], float)
    rate = fit_rates(members, list(wanted / wanted.sum())) if wanted.sum() else F.lit(1.0)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1 << 30)) / float(1 << 30)
    names = F.array(*[F.lit(d) for d in model.domains])
    return members.withColumn("rate", rate).select(
        F.col("id").alias(id_col), "n_tokens", F.element_at(names, F.array_position("posterior", F.array_max("posterior")).cast("int")).alias("domain"),
        "posterior", "rate", F.floor(F.col("rate") + chance).alias("copies"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of labelled documents: toxic, else poor or good by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the documents to the target shares of good, poor and toxic text."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return mix_to_targets(docs, labelled_domains(labels), TARGETS)
