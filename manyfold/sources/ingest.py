"""The ingest job: write the clean sample table and its quarantine, partitioned by dataset.

A rerun replaces each dataset's partitions instead of adding to them, so the job can be
restarted after a stop. Lines that cannot be used land in the quarantine table with one
reason each; label lines without a feature line are listed on their own for review.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from manyfold.sources.competition import Competition, orphan_labels, quarantine_table, scan_csv
from manyfold.sources.sinks import write_partitioned


def ingest_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write samples, quarantine and orphan labels under ``out_dir``; return the sample table."""
    comp = Competition(spark, folder)
    samples = os.path.join(out_dir, "samples")
    write_partitioned(comp.samples, samples)
    write_partitioned(quarantine_table(comp), os.path.join(out_dir, "quarantine"))
    write_partitioned(orphan_labels(spark, folder).select("dataset", "row_no", "y", "status"),
                      os.path.join(out_dir, "orphan_labels"))
    return spark.read.parquet(samples)


def write_lines(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write every numbered feature line (as ``scan_csv``) partitioned by dataset and split."""
    path = os.path.join(out_dir, "lines")
    write_partitioned(scan_csv(spark, folder), path, ("dataset", "split"))
    return spark.read.parquet(path)
