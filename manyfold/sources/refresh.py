"""Incremental ingest: re-ingest only datasets whose files changed since the last load.

The sample table is Parquet partitioned by dataset. A dataset is rewritten when any of
its three files was modified after ``last_load`` or when the table does not hold it
yet; Spark's dynamic partition overwrite replaces exactly those partitions, so a rerun
after a stop gives the same table. Every load appends its time and its list of live
(complete) datasets to a small load log beside the table; reading the table through
``current_samples`` keeps only the datasets live at the latest load, so datasets whose
folders vanished or became incomplete drop out without other partitions being touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.session import path_exists
from manyfold.sources.competition import Competition
from manyfold.sources.sinks import write_partitioned

SAMPLE_COLUMNS = ["dataset", "split", "row_no", "label", "cells"]


def load_log_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_loads"


def live_datasets(spark: SparkSession, table_path: str) -> DataFrame:
    """Datasets with rows in the table as of the latest recorded load."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], "dataset string")
    if not path_exists(spark, load_log_path(table_path)):
        return spark.read.parquet(table_path).select("dataset").distinct()
    log = spark.read.parquet(load_log_path(table_path))
    return log.join(log.agg(F.max("load_id").alias("load_id")), "load_id").where("dataset is not null").select("dataset")


def current_samples(spark: SparkSession, table_path: str) -> DataFrame:
    """The sample table restricted to the datasets live at the latest recorded load."""
    live = live_datasets(spark, table_path)
    return spark.read.parquet(table_path).join(F.broadcast(live), "dataset", "left_semi").select(*SAMPLE_COLUMNS)


def refresh_samples(spark: SparkSession, folder: str, table_path: str, last_load: dt.datetime,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Merge changed datasets into the sample table and return the merged table.

    A changed dataset without any usable line left has no rows afterwards: its old partition is no longer live.
    """
    comp = Competition(spark, folder)
    known = comp.datasets.select("dataset", "changed_at")
    held = live_datasets(spark, table_path).withColumn("_held", F.lit(True))
    changed = (F.col("changed_at") > F.lit(last_load)) | F.col("_held").isNull()
    state = known.join(held, "dataset", "left").select("dataset", changed.alias("changed")).persist()
    fresh = comp.samples.join(F.broadcast(state.where("changed")), "dataset", "left_semi").select(*SAMPLE_COLUMNS)
    live = state.where("not changed").select("dataset").union(fresh.select("dataset").distinct()).collect()
    write_partitioned(fresh, table_path)
    log = load_log_path(table_path)
    prior = spark.read.parquet(log).agg(F.max("load_id")).first()[0] if path_exists(spark, log) else None
    load_id = 0 if prior is None else prior + 1
    stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # A load without any live dataset is noted too.
    spark.createDataFrame([(r.dataset, load_id, stamp) for r in live] or [(None, load_id, stamp)],
                          "dataset string, load_id int, loaded_at timestamp_ntz").coalesce(1).write.mode("append").parquet(log)
    state.unpersist()
    return current_samples(spark, table_path)
