"""Jobs on small tables made for one case each."""

import datetime as dt

from manyfold.operators.transforms import align_columns
from manyfold.sources.refresh import current_samples, refresh_samples


def write_tables(spark, folder, datasets, modified):
    """datasets: name -> (header, training lines, labels, test lines)."""
    files, lines, labels, tests = [], [], [], []
    for name, (header, train, ys, test) in datasets.items():
        files += [(f"competition/{name}/{f}", modified, h) for f, h in (("X_train.csv", header), ("y_train.csv", ["y"]), ("X_test.csv", header))]
        lines += [(name, i, cells) for i, cells in enumerate(train)]
        labels += [(name, i, y) for i, y in enumerate(ys)]
        tests += [(name, i, cells) for i, cells in enumerate(test)]
    for table, rows, schema in (("data_files", files, "path string, modified_at timestamp_ntz, header array<string>"),
                                ("train_rows", lines, "dataset string, row_no long, cells array<string>"),
                                ("train_labels", labels, "dataset string, row_no long, y string"),
                                ("test_rows", tests, "dataset string, row_no long, cells array<string>")):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_columns_of_one_name_become_one(spark, tmp_path):
    train = [["1", "0.5"], ["2.0", "0.7"], ["2e15", "1.5"], ["12345678901234567890", "1.5"]]
    folder = write_tables(spark, tmp_path, {"d": (["a", "a_1"], train, ["0", "1", "1", "0"], train[:2])}, dt.datetime(2026, 9, 1))
    rows = align_columns(spark, folder).collect()
    assert sorted((r["name"], r["in_test"]) for r in rows) == [
        ("a_1", True), ("a_12345678901234567890", False), ("a_2", True), ("a_2000000000000000", False)]


def test_a_dataset_without_usable_lines_leaves_the_table(spark, tmp_path):
    table, kept = str(tmp_path / "samples"), (["a"], [["1"], ["2"]], ["0", "1"], [["3"]])
    first, second, third = (dt.datetime(2026, 9, day) for day in (1, 2, 3))
    folder = write_tables(spark, tmp_path / "first", {"good": kept, "bad": kept}, first)
    assert refresh_samples(spark, folder, table, first, first).count() == 6
    # Deliberately malformed lines, made up for the test.
    folder = write_tables(spark, tmp_path / "second", {"good": kept, "bad": (["a"], [["1", "x"]], ["0"], [["3", "x"]])}, second)
    for _ in range(2):  # also when run again
        assert {r["dataset"] for r in refresh_samples(spark, folder, table, first, second).collect()} == {"good"}
    assert refresh_samples(spark, folder, table, second, third).count() == 3
    folder = write_tables(spark, tmp_path / "third", {"bad": kept}, third)
    assert {r["dataset"] for r in refresh_samples(spark, folder, table, second, third).collect()} == {"bad"}
    assert current_samples(spark, table).count() == 3
