"""Streaming early-stop signals from per-round training logs.

Rounds of a run may arrive in any order. Each batch is stored under its batch id
(idempotent on replay); then, for every (run_id, dataset), the stopping rule is applied
to the rounds received so far, and a stop is signalled once the rounds up to the stopping
round have all arrived. Signals are appended only for pairs not signalled before, so a
restart neither repeats nor loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from manyfold.operators.early_stop import stopping_points


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _complete_prefix(rounds: DataFrame) -> DataFrame:
    """Per (run_id, dataset): the highest round r with every round 0..r received."""
    d = rounds.dropDuplicates(["run_id", "dataset", "round"])
    return d.groupBy("run_id", "dataset").agg(F.count(F.lit(1)).alias("_n"), F.max("round").alias("_max"))


def early_stop_monitor(stream: DataFrame, received_path: str, signals_path: str, checkpoint: str,
                       metric: str = "val_logloss", patience: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(received_path))
        received = spark.read.parquet(received_path).drop("batch_id")
        stops = stopping_points(received, metric, patience)
        prefix = _complete_prefix(received)
        # A stop is certain once rounds 0..stopped_round have all arrived.
        ready = (stops.join(prefix, ["run_id", "dataset"])
                 .where(F.col("stopped_early") & (F.col("_n") == F.col("_max") + 1)).drop("_n", "_max"))
        if path_exists(spark, signals_path):
            # Signals of other batches stay; a replayed batch rewrites only its own.
            done = (spark.read.schema("run_id long, dataset string, batch_id int").parquet(signals_path)
                    .where(F.col("batch_id") != batch_id)
                    .select("run_id", "dataset"))
            ready = ready.join(done, ["run_id", "dataset"], "left_anti")
        (ready.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(signals_path))

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def final_decisions(received: DataFrame, metric: str = "val_logloss", patience: int | None = None) -> DataFrame:
    """Decisions once the log is complete: the stopping rule over every received round."""
    return stopping_points(received, metric, patience)
