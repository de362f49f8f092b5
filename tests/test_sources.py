import pytest
from pyspark.sql import functions as F

from manyfold.sources import competition as c
from tests.oracle import assert_same

CASES = [
    (c.discover_datasets, c.DISCOVER_DATASETS_SQL),
    (c.scan_csv, c.SCAN_CSV_SQL),
    (c.attach_labels, c.ATTACH_LABELS_SQL),
    (c.label_alignment_report, c.LABEL_ALIGNMENT_REPORT_SQL),
    (c.quarantine_bad_rows, c.QUARANTINE_BAD_ROWS_SQL),
    (c.ingest_competition_folder, c.INGEST_COMPETITION_FOLDER_SQL),
    (c.class_balance, c.CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_folder, query, sql):
    assert_same(query(spark, odd_folder), odd_folder, sql)


def test_quarantine_spreads_many_small_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(c, "TASK_LINES", 100)
    files = [(f"competition/d/{name}", ["a"]) for name in c.FEATURE_FILES]
    spark.createDataFrame(files, "path string, header array<string>").withColumn(
        "modified_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/data_files.parquet")
    lines = spark.range(2000).select(F.lit("d").alias("dataset"), F.col("id").alias("row_no"), F.array(F.lit("1")).alias("cells"))
    lines.union(lines.limit(10)).write.parquet(f"{tmp_path}/train_rows.parquet")
    lines.limit(0).write.parquet(f"{tmp_path}/test_rows.parquet")
    lines.where("row_no < 10").select("dataset", "row_no", F.lit("1").alias("y")).write.parquet(f"{tmp_path}/train_labels.parquet")
    found = c.quarantine_bad_rows(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 1990
    assert max(r["count"] for r in found) < 400
