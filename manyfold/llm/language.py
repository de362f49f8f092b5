"""Language identification by known words, backing off to character n-grams for unseen ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm.text import bounded_sample, remainder, sliced, softmax, words_of
from manyfold.session import checkpoint_dir

UNKNOWN = "und"
LONGEST_GRAM = 5


@dataclass
class LanguageModel:
    """``rows`` maps a known word or n-gram to its row in ``scores``, which has one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: list[dict[str, int]]
    scores: np.ndarray

    def pieces(self, word: str) -> list[int]:
        """The rows that score a word: its own if known, else the longest known n-gram at each place in turn."""
        row = self.words.get(word)
        if row is not None:
            return [row]
        rows, at = [], 0
        while at < len(word):
            for n in range(LONGEST_GRAM, 0, -1):
                row = self.grams[n].get(word[at:at + n])
                if row is not None:
                    rows.append(row)
                    at += n
                    break
            else:
                at += 1
        return rows

    def score(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word in each language, for unseen words the mean over their pieces."""
        pieces = [self.pieces(word) for word in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in pieces])
        taken = self.scores[[row for p in pieces for row in p]]
        total = np.stack([np.bincount(owner, column, len(words)) for column in taken.T], axis=1)
        return total / np.maximum(np.bincount(owner, minlength=len(words)), 1)[:, None]


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       rows_per_language: int = 4000, least_share: float = 2e-6) -> LanguageModel:
    """Learn word and n-gram frequencies per language from labelled rows.

    The fit reads at most about ``rows_per_language`` whole texts of each language, and the model keeps words that make up
    over ``least_share`` of them, so at most 1 / ``least_share`` words, however large the corpus. Rows without a label are
    ignored. Without any labelled text the model has no language and predicts ``und``.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    sample = bounded_sample(labelled, "id", rows_per_language, "lang").select("text", "lang")

    def count(batches):
        for batch in sliced(batches, "text"):
            words, owner = words_of(batch.column("text"))
            coded, lang = words.dictionary_encode(), batch.column("lang").dictionary_encode()
            size = max(len(coded.dictionary), 1)
            keys, n = np.unique(lang.indices.to_numpy()[owner].astype(np.int64) * size + coded.indices.to_numpy(),
                                return_counts=True)
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(keys // size)),
                                              coded.dictionary.take(pa.array(keys % size)), pa.array(n)],
                                             names=["lang", "word", "n"])

    checkpoint_dir(docs.sparkSession)
    counts = sample.mapInArrow(count, "lang string, word string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n")).checkpoint()
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    total = counts.agg(F.sum("n")).first()[0] or 0
    by = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    frequent = counts.groupBy("word").agg(F.sum("n").alias("total"), *by).where(F.col("total") > total * least_share)
    top = frequent.drop("total").toPandas().sort_values("word")
    return _model_from_counts(languages, top["word"].tolist(), top.drop(columns="word").to_numpy(float))


def _model_from_counts(languages: list[str], words: list[str], seen: np.ndarray) -> LanguageModel:
    """``seen`` counts each word in each language."""
    tables, scores = [dict(zip(words, range(len(words))))], [_log_shares(seen)]
    for n in range(1, LONGEST_GRAM + 1):
        table: dict[str, int] = {}
        gram = np.fromiter((table.setdefault(word[at:at + n], len(table)) for word in words for at in range(len(word) - n + 1)), np.int64)
        owner = np.repeat(np.arange(len(words)), [max(len(word) - n + 1, 0) for word in words])
        start = sum(map(len, scores))
        tables.append({g: start + i for g, i in table.items()})
        scores.append(_log_shares(np.stack([np.bincount(gram, by[owner], len(table)) for by in seen.T], axis=1)
                                  if languages else np.zeros((0, 0))))
    return LanguageModel(languages, tables[0], tables, np.concatenate(scores).astype(np.float32))


def _log_shares(seen: np.ndarray) -> np.ndarray:
    return np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * max(len(seen), 1)))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every whole text: (id, lang_pred, score).

    ``score`` is the posterior probability of ``lang_pred`` with equal priors. A null or empty text, or one without
    letters, gives ``und`` and 0. Of equally likely languages the first by name is taken. Repeated rows give repeated
    results, and further columns are not read. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches):
        for batch in sliced(batches, "text"):
            words, owner = words_of(batch.column("text"))
            coded, size, k = words.dictionary_encode(), batch.num_rows, len(model.languages)
            names, best = np.full(size, UNKNOWN, object), np.zeros(size)
            if k and len(words):
                each, codes = model.score(coded.dictionary.to_pylist()), coded.indices.to_numpy()
                total = np.stack([np.bincount(owner, each[codes, j], size) for j in range(k)], axis=1)
                share, found = softmax(total), np.bincount(owner, minlength=size) > 0
                first = share.argmax(axis=1)
                names[found] = np.array(model.languages, object)[first[found]]
                best[found] = share[found, first[found]]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(best)],
                                             names=[id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double")


def learnable(docs: DataFrame) -> DataFrame:
    """Documents that language models may learn from; the others are held out for measuring accuracy."""
    return docs.where(remainder("doc_id", 4) != 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(learnable(docs))
    return identify_language(docs, model).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"),
                                                 "lang_pred", "score")
