"""The corpus pipeline: from raw documents to a deduplicated, decontaminated mix with target domain weights.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents. All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm import decontaminate, exact_dedup, language, mixing, simhash
from manyfold.session import checkpoint_dir

#: Probability that the predicted language must have.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language stays uncertain."""
    model = language.fit_language_model(language.learnable(docs))
    found = language.identify_language(docs, model)
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = exact_dedup.mark_duplicates(docs.select("doc_id", "text")).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates by SimHash."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document the rate at which it should be drawn, so that domains reach their target weights."""
    labels = mixing.labelled_domains(spark.read.parquet(f"{folder}/labels.parquet"))
    rates = mixing.mix_to_targets(docs, labels, mixing.TARGETS).select("doc_id", "n_tokens", "domain", "rate", "copies")
    return docs.join(rates.dropDuplicates(["doc_id"]), "doc_id", "left")


STAGES = [
    ("language ID", keep_known_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents table. Each result is kept in a new folder beside the checkpoints."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
