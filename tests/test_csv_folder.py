"""CSV folders: every line and cell comes back, however the files are split."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from manyfold.sources.competition import ingest_competition_folder
from manyfold.sources.csv_folder import import_csv_folder, read_csv_folder, read_csv_lines, write_csv_folder

CELLS = ["", "a", "12", ' b"c', '5" pipe', "x,y", "two\nlines", '"', '",\n"', "\r\n", "é\U0001f600", "\n\n\n", "long " * 30]


@pytest.fixture(params=["40b", "300b", "128m"])
def split_size(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], "1b")
    yield request.param
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def test_lines_come_back_exactly(spark, split_size, tmp_path):
    rng = random.Random(1)
    rows = [(d, f, i, rng.choices(CELLS, k=rng.randint(1, 5))) for d in ("one", "two words", "a+b") for f in ("X.csv", "Y.csv")
            for i in range(-1, rng.choice([0, 1, 60]))]
    write_csv_folder(spark.createDataFrame(rows, "dataset string, file string, line long, cells array<string>").orderBy(F.rand(1)), str(tmp_path))
    found = {(r["dataset"], r["file"], r["line"]): r["cells"] for r in read_csv_folder(spark, str(tmp_path)).collect()}
    assert found == {(d, f, i): [c or None for c in cells] for d, f, i, cells in rows}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_of_another_writer(spark, split_size, tmp_path, end):
    rng = random.Random(2)
    rows = [rng.choices([c for c in CELLS if c != "\r\n"], k=3) for _ in range(50)]
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    (tmp_path / "plain.csv").write_bytes(out.getvalue().encode())
    found = {r["line"]: r["cells"] for r in read_csv_lines(spark, str(tmp_path / "plain.csv")).collect()}
    assert found == {i: [c or None for c in cells] for i, cells in enumerate(rows)}


def test_odd_files(spark, tmp_path):
    # Deliberately corrupted text, made up for the test.
    texts = {"empty": "", "blank": "\n\na", "unclosed": 'a,b\nc,"d\ne,f', "bare": 'say "hi",5" pipe\nnext', "after": '"a"b,"c"\n'}
    want = {"blank": [[None], [None], ["a"]], "unclosed": [["a", "b"], ["c", "d\ne,f"]], "bare": [['say "hi"', '5" pipe'], ["next"]],
            "after": [["ab", "c"]]}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    found = {}
    for r in sorted(read_csv_lines(spark, str(tmp_path)).collect(), key=lambda r: (r["path"], r["line"])):
        found.setdefault(r["path"].split("/")[-1][:-4], []).append(r["cells"])
    assert found == want


def test_imported_folder_feeds_the_jobs(spark, folder, tmp_path):
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    key = F.split("path", "/")
    headers = table("data_files").where(F.size(key) == 3).select(key[1].alias("dataset"), key[2].alias("file"), F.lit(-1).cast("long").alias("line"), F.col("header").alias("cells"))
    data = [table(name).dropDuplicates(["dataset", "row_no"]).select("dataset", F.lit(file).alias("file"), F.col("row_no").alias("line"), cells)
            for name, file, cells in (("train_rows", "X_train.csv", F.col("cells")), ("test_rows", "X_test.csv", F.col("cells")),
                                      ("train_labels", "y_train.csv", F.array("y").alias("cells")))]
    lines = headers.where(F.col("file").isin("X_train.csv", "y_train.csv", "X_test.csv"))
    for rows in data:
        lines = lines.union(rows.join(headers.select("dataset", "file"), ["dataset", "file"], "left_semi").select(lines.columns))
    write_csv_folder(lines, str(tmp_path / "csv"))
    import_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    kept = [sorted(map(repr, ingest_competition_folder(spark, at).select("dataset", "split", "label", "cells").collect()))
            for at in (folder, str(tmp_path / "tables"))]
    assert kept[0] == kept[1] and len(kept[0]) > 1000
