"""The competition folder as Spark tables: datasets, feature lines and label lines.

A dataset is a folder ``competition/<name>/`` holding ``X_train.csv``, ``y_train.csv``
and ``X_test.csv``. The service delivers the folder listing (``data_files``) and the
CSV data lines already split into cells (``train_rows``, ``train_labels``,
``test_rows``). Lines may arrive twice as exact copies, with one cell too many or too
few, or with a missing or invalid label. Everything below keys rows by
``(dataset, row_no)``, which is the line's place in its file.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.functions.cells import clean_cells, label_status, parse_label
from manyfold.functions.ranking import integer_block, row_position

FEATURE_FILES = ("X_train.csv", "y_train.csv", "X_test.csv")
TABLES = ("data_files", "train_rows", "train_labels", "test_rows", "test_truth",
          "submissions", "model_outputs", "round_log", "run_params", "past_files", "past_lines")

# Largest table that may be shipped to every task; the dataset table has one row per
# folder of the listing, so it stays far below this.
BROADCAST_ROW_LIMIT = 200_000
#: Feature and label lines that one task compares.
TASK_LINES = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``limit`` rows.

    The check materialises at most ``limit + 1`` rows once; a small table is then used
    from that local copy, so its upstream plan is not computed again by each join. A
    larger table is returned as it is, for a shuffle join.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def folder_files(data_files: DataFrame, root: str = "competition") -> DataFrame:
    """Files directly inside a dataset folder: dataset, file, header, modified_at."""
    parts = F.split(F.col("path"), "/")
    return (data_files.where((F.size(parts) == 3) & (parts[0] == root))
            .select(parts[1].alias("dataset"), parts[2].alias("file"), "header", "modified_at"))


def dataset_folders(data_files: DataFrame, root: str = "competition") -> DataFrame:
    """One row per folder with at least one of the three files.

    Columns: dataset, complete, n_features, label_name, train_header, test_header,
    changed_at (latest modification of the three files).
    """
    f = folder_files(data_files, root).where(F.col("file").isin(*FEATURE_FILES))

    def header_of(name):
        return F.first(F.when(F.col("file") == name, F.col("header")), ignorenulls=True)

    def has(name):
        return F.max(F.when(F.col("file") == name, F.lit(1)).otherwise(F.lit(0))) == 1

    g = f.groupBy("dataset").agg(
        has("X_train.csv").alias("_xtr"), has("y_train.csv").alias("_ytr"),
        has("X_test.csv").alias("_xte"),
        header_of("X_train.csv").alias("train_header"),
        header_of("y_train.csv").alias("_label_header"),
        header_of("X_test.csv").alias("test_header"),
        F.max("modified_at").alias("changed_at"))
    return g.select(
        "dataset",
        (F.col("_xtr") & F.col("_ytr") & F.col("_xte")).alias("complete"),
        F.when(F.col("_xtr"), F.size("train_header")).cast("int").alias("n_features"),
        F.when(F.col("_ytr"), F.element_at("_label_header", 1)).alias("label_name"),
        "train_header", "test_header", "changed_at")


def complete_datasets(data_files: DataFrame, root: str = "competition") -> DataFrame:
    """Complete datasets with their headers: dataset, train_header, test_header, changed_at."""
    return (dataset_folders(data_files, root).where("complete")
            .select("dataset", "train_header", "test_header", "changed_at"))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (dataset, row_no); repeated lines are exact copies."""
    return rows.dropDuplicates(["dataset", "row_no"])


def feature_lines(rows: DataFrame, datasets: DataFrame, header: str) -> DataFrame:
    """Distinct feature lines of complete datasets with width checks and clean cells.

    Columns: dataset, row_no, n_cells, well_formed, cells, raw_cells.
    """
    hdr = datasets.select("dataset", F.size(header).alias("_width"))
    lines = distinct_lines(rows.select("dataset", "row_no", "cells")).join(hdr, "dataset")
    n = F.size("cells")
    return lines.select(
        "dataset", "row_no", n.cast("int").alias("n_cells"),
        (n == F.col("_width")).alias("well_formed"),
        clean_cells("cells").alias("cells"), F.col("cells").alias("raw_cells"))


def label_statuses(labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct label lines of complete datasets: dataset, row_no, y, status, label."""
    y = distinct_lines(labels.select("dataset", "row_no", "y")).join(datasets.select("dataset"), "dataset")
    return y.select("dataset", "row_no", "y", label_status("y").alias("status"), parse_label("y").alias("label"))


def line_widths(rows: DataFrame, datasets: DataFrame, header: str) -> DataFrame:
    """Distinct feature lines of complete datasets without their cells: dataset, row_no, well_formed."""
    hdr = datasets.select("dataset", F.size(header).alias("_width"))
    return distinct_lines(rows.join(hdr, "dataset").select(
        "dataset", "row_no", (F.size("cells") == F.col("_width")).alias("well_formed")))


def dealt_lines(rows: DataFrame, tasks: int) -> DataFrame:
    """Lines dealt to ``tasks`` tasks by their key. Keys compress so well that Spark would otherwise merge most of them into one task."""
    return rows.repartition(tasks, "dataset", "row_no")


class Competition:
    """The competition tables of one folder and the derived line tables.

    ``folder`` holds one Parquet file per table. Derived tables are built lazily and
    shared by the jobs that use the same instance.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str = "competition"):
        self.spark = spark
        self.folder = folder
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def datasets(self) -> DataFrame:
        """Complete datasets; broadcast, as the table has one row per folder."""
        return broadcast_if_small(complete_datasets(self.table("data_files"), self.root))

    @cached_property
    def train_lines(self) -> DataFrame:
        return feature_lines(self.table("train_rows"), self.datasets, "train_header")

    @cached_property
    def test_lines(self) -> DataFrame:
        return feature_lines(self.table("test_rows"), self.datasets, "test_header")

    @cached_property
    def label_lines(self) -> DataFrame:
        """Distinct label lines of complete datasets: dataset, row_no, y, status, label."""
        return label_statuses(self.table("train_labels"), self.datasets)

    @cached_property
    def lines(self) -> DataFrame:
        """Well-formed distinct lines of both splits: dataset, split, row_no, cells."""
        tr = self.train_lines.where("well_formed").select(
            "dataset", F.lit("train").alias("split"), "row_no", "cells")
        te = self.test_lines.where("well_formed").select(
            "dataset", F.lit("test").alias("split"), "row_no", "cells")
        return tr.unionByName(te)

    @cached_property
    def samples(self) -> DataFrame:
        """The clean sample table: labelled well-formed training lines and test lines.

        Columns: dataset, split, row_no, label, cells.
        """
        labels = self.label_lines.where(F.col("label").isNotNull()).select("dataset", "row_no", "label")
        tr = (self.train_lines.where("well_formed").join(labels, ["dataset", "row_no"])
              .select("dataset", F.lit("train").alias("split"), "row_no", "label", "cells"))
        te = self.test_lines.where("well_formed").select(
            "dataset", F.lit("test").alias("split"), "row_no", F.lit(None).cast("int").alias("label"),
            "cells")
        return tr.unionByName(te)

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled training samples: dataset, row_no, label, cells."""
        return self.samples.where(F.col("split") == "train").drop("split")


# ---------------------------------------------------------------------------
# Queries


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset folders with completeness, feature count and label name."""
    return dataset_folders(read_table(spark, folder, "data_files")).select(
        "dataset", "complete", "n_features", "label_name")


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct feature line numbered by its position in file order."""
    comp = Competition(spark, folder)
    both = (comp.train_lines.withColumn("split", F.lit("train"))
            .unionByName(comp.test_lines.withColumn("split", F.lit("test"))))
    numbered = row_position(both, ["dataset", "split"], ["row_no"], block=integer_block("row_no"),
                            name="line")
    return numbered.select("dataset", "split", "row_no", F.col("line").cast("long").alias("line"),
                           "n_cells", "well_formed", "cells")


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each well-formed training line paired with its label line and a status."""
    comp = Competition(spark, folder)
    lab = comp.label_lines.select("dataset", "row_no", "status", "label")
    out = comp.train_lines.where("well_formed").select("dataset", "row_no").join(
        lab, ["dataset", "row_no"], "left")
    return out.select("dataset", "row_no",
                      F.when(F.col("status") == "ok", F.col("label")).cast("int").alias("label"),
                      F.coalesce(F.col("status"), F.lit("absent")).alias("status"))


def orphan_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label lines without any feature line of the same row_no."""
    comp = Competition(spark, folder)
    return comp.label_lines.join(comp.train_lines.select("dataset", "row_no"),
                                 ["dataset", "row_no"], "left_anti")


def label_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, feature lines against label lines: unpaired, missing and invalid labels."""
    comp = Competition(spark, folder)
    feat = comp.train_lines.select("dataset", "row_no", F.lit(1).alias("_f"))
    lab = comp.label_lines.select("dataset", "row_no", F.lit(1).alias("_l"),
                                  (F.col("status") != "ok").cast("int").alias("_bad"))
    both = feat.join(lab, ["dataset", "row_no"], "full")
    agg = both.groupBy("dataset").agg(
        F.count("_f").alias("feature_lines"), F.count("_l").alias("label_lines"),
        F.count(F.when(F.col("_f").isNotNull() & F.col("_l").isNull(), 1)).alias("unlabeled"),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_f").isNull(), 1)).alias("orphan_labels"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_labels"))
    out = comp.datasets.select("dataset").join(agg, "dataset", "left")
    cols = ["feature_lines", "label_lines", "unlabeled", "orphan_labels", "bad_labels"]
    out = out.select("dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return out.withColumn("same_length", F.col("feature_lines") == F.col("label_lines"))


def quarantine_table(comp: Competition) -> DataFrame:
    """Every unusable feature or label line with one reason.

    Only keys and widths are compared, and each line is dealt out once, to tasks of about ``TASK_LINES`` lines.
    """
    train, test, labels = comp.table("train_rows"), comp.table("test_rows"), comp.table("train_labels")
    # Lines of one key meet in one task, for dropping copies and for the join.
    tasks = max(comp.spark.sparkContext.defaultParallelism, (train.count() + labels.count()) // TASK_LINES + 1)
    lines = line_widths(dealt_lines(train.select("dataset", "row_no", "cells"), tasks), comp.datasets, "train_header")
    label_lines = label_statuses(dealt_lines(labels, tasks), comp.datasets)
    both = lines.withColumn("_line", F.lit(True)).join(
        label_lines.select("dataset", "row_no", "status").hint("merge"), ["dataset", "row_no"], "full")
    line_reason = (F.when(~F.col("well_formed"), F.lit("width"))
                   .when(F.col("well_formed") & F.col("status").isNull(), F.lit("no_label")))
    label_reason = (F.when(F.col("status").isNotNull() & F.col("_line").isNull(), F.lit("no_features"))
                    .when(F.col("status") != "ok", F.col("status")))
    found = F.array(F.struct(F.lit("X_train").alias("source"), line_reason.alias("reason")),
                    F.struct(F.lit("y_train").alias("source"), label_reason.alias("reason")))
    bad = both.select("dataset", "row_no", F.inline(found)).where(F.col("reason").isNotNull())
    width_te = line_widths(test, comp.datasets, "test_header").where(~F.col("well_formed")).select(
        "dataset", F.lit("X_test").alias("source"), "row_no", F.lit("width").alias("reason"))
    return bad.select("dataset", "source", "row_no", "reason").unionByName(width_te)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_table(Competition(spark, folder))


def ingest_competition_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The clean packed sample table: dataset, split, row_no, label, cells."""
    return Competition(spark, folder).samples


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: labelled lines, positives, positive rate, unusable lines, single class."""
    comp = Competition(spark, folder)
    lab = comp.label_lines.select("dataset", "row_no", "label")
    wf = comp.train_lines.where("well_formed").select("dataset", "row_no").join(
        lab, ["dataset", "row_no"], "left")
    agg = wf.groupBy("dataset").agg(
        F.count("label").alias("lines"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("positives"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("unusable"))
    return agg.select(
        "dataset", "lines", "positives",
        F.when(F.col("lines") > 0, F.col("positives") / F.col("lines")).alias("positive_rate"),
        "unusable",
        ((F.col("lines") > 0) & ((F.col("positives") == 0) | (F.col("positives") == F.col("lines"))))
        .alias("single_class"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests.

DATASETS_CTE = r"""
files AS (
  SELECT split_part(path, '/', 2) AS dataset, split_part(path, '/', 3) AS file, header, modified_at
  FROM data_files
  WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) = 'competition'
    AND split_part(path, '/', 3) IN ('X_train.csv', 'y_train.csv', 'X_test.csv')
),
folders AS (
  SELECT dataset,
         count(*) FILTER (WHERE file = 'X_train.csv') > 0 AS has_xtr,
         count(*) FILTER (WHERE file = 'y_train.csv') > 0 AS has_ytr,
         count(*) FILTER (WHERE file = 'X_test.csv') > 0 AS has_xte,
         first(header) FILTER (WHERE file = 'X_train.csv') AS train_header,
         first(header) FILTER (WHERE file = 'y_train.csv') AS label_header,
         first(header) FILTER (WHERE file = 'X_test.csv') AS test_header
  FROM files GROUP BY dataset
),
datasets AS (
  SELECT dataset, train_header, test_header FROM folders WHERE has_xtr AND has_ytr AND has_xte
)"""

LINES_CTE = DATASETS_CTE + r""",
tr AS (
  SELECT DISTINCT r.dataset, r.row_no, r.cells, len(r.cells) = len(d.train_header) AS well_formed
  FROM train_rows r JOIN datasets d USING (dataset)
),
te AS (
  SELECT DISTINCT r.dataset, r.row_no, r.cells, len(r.cells) = len(d.test_header) AS well_formed
  FROM test_rows r JOIN datasets d USING (dataset)
),
lab AS (
  SELECT DISTINCT l.dataset, l.row_no, l.y,
    CASE WHEN l.y IS NULL OR trim(l.y) = '' THEN 'missing'
         WHEN regexp_full_match(trim(l.y), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(trim(l.y) AS DOUBLE) IN (0.0, 1.0) THEN 'ok'
         ELSE 'invalid' END AS status
  FROM train_labels l JOIN datasets d USING (dataset)
),
labv AS (
  SELECT dataset, row_no, status,
         CASE WHEN status = 'ok' THEN CAST(TRY_CAST(trim(y) AS DOUBLE) AS INTEGER) END AS label
  FROM lab
)"""

DISCOVER_DATASETS_SQL = "WITH" + DATASETS_CTE.replace("datasets AS (", "unused AS (", 1) + r"""
SELECT dataset, has_xtr AND has_ytr AND has_xte AS complete,
       CASE WHEN has_xtr THEN CAST(len(train_header) AS INTEGER) END AS n_features,
       CASE WHEN has_ytr THEN label_header[1] END AS label_name
FROM folders"""

SCAN_CSV_SQL = "WITH" + LINES_CTE + r""",
both_splits AS (
  SELECT dataset, 'train' AS split, row_no, cells, well_formed FROM tr
  UNION ALL SELECT dataset, 'test', row_no, cells, well_formed FROM te
)
SELECT dataset, split, row_no,
       row_number() OVER (PARTITION BY dataset, split ORDER BY row_no) - 1 AS line,
       CAST(len(cells) AS INTEGER) AS n_cells, well_formed,
       list_transform(cells, lambda c: CASE WHEN c IS NULL OR c = '' OR lower(c) = 'nan' THEN NULL ELSE c END) AS cells
FROM both_splits"""

ATTACH_LABELS_SQL = "WITH" + LINES_CTE + r"""
SELECT t.dataset, t.row_no, CASE WHEN l.status = 'ok' THEN l.label END AS label,
       coalesce(l.status, 'absent') AS status
FROM tr t LEFT JOIN labv l USING (dataset, row_no)
WHERE t.well_formed"""

LABEL_ALIGNMENT_REPORT_SQL = "WITH" + LINES_CTE + r""",
f AS (SELECT DISTINCT dataset, row_no FROM tr),
j AS (SELECT coalesce(f.dataset, l.dataset) AS dataset, f.row_no AS frow, l.row_no AS lrow, l.status
      FROM f FULL JOIN labv l ON f.dataset = l.dataset AND f.row_no = l.row_no),
agg AS (
  SELECT dataset, count(frow) AS feature_lines, count(lrow) AS label_lines,
         count(*) FILTER (WHERE frow IS NOT NULL AND lrow IS NULL) AS unlabeled,
         count(*) FILTER (WHERE lrow IS NOT NULL AND frow IS NULL) AS orphan_labels,
         count(*) FILTER (WHERE lrow IS NOT NULL AND status <> 'ok') AS bad_labels
  FROM j GROUP BY dataset
)
SELECT d.dataset, coalesce(feature_lines, 0) AS feature_lines, coalesce(label_lines, 0) AS label_lines,
       coalesce(unlabeled, 0) AS unlabeled, coalesce(orphan_labels, 0) AS orphan_labels,
       coalesce(bad_labels, 0) AS bad_labels,
       coalesce(feature_lines, 0) = coalesce(label_lines, 0) AS same_length
FROM datasets d LEFT JOIN agg USING (dataset)"""

QUARANTINE_BAD_ROWS_SQL = "WITH" + LINES_CTE + r"""
SELECT dataset, 'X_train' AS source, row_no, 'width' AS reason FROM tr WHERE NOT well_formed
UNION ALL
SELECT dataset, 'X_test', row_no, 'width' FROM te WHERE NOT well_formed
UNION ALL
SELECT dataset, 'X_train', row_no, 'no_label' FROM tr t
WHERE well_formed AND NOT EXISTS (SELECT 1 FROM labv l WHERE l.dataset = t.dataset AND l.row_no = t.row_no)
UNION ALL
SELECT dataset, 'y_train', row_no,
       CASE WHEN NOT EXISTS (SELECT 1 FROM tr t WHERE t.dataset = l.dataset AND t.row_no = l.row_no)
            THEN 'no_features' ELSE status END
FROM labv l
WHERE status <> 'ok' OR NOT EXISTS (SELECT 1 FROM tr t WHERE t.dataset = l.dataset AND t.row_no = l.row_no)"""

SAMPLES_CTE = LINES_CTE + r""",
samples AS (
  SELECT t.dataset, 'train' AS split, t.row_no, l.label,
         list_transform(t.cells, lambda c: CASE WHEN c IS NULL OR c = '' OR lower(c) = 'nan' THEN NULL ELSE c END) AS cells
  FROM tr t JOIN labv l USING (dataset, row_no)
  WHERE t.well_formed AND l.label IS NOT NULL
  UNION ALL
  SELECT dataset, 'test', row_no, CAST(NULL AS INTEGER),
         list_transform(cells, lambda c: CASE WHEN c IS NULL OR c = '' OR lower(c) = 'nan' THEN NULL ELSE c END)
  FROM te WHERE well_formed
)"""

INGEST_COMPETITION_FOLDER_SQL = "WITH" + SAMPLES_CTE + r"""
SELECT dataset, split, row_no, label, cells FROM samples"""

CLASS_BALANCE_SQL = "WITH" + LINES_CTE + r""",
wf AS (SELECT t.dataset, t.row_no, l.label FROM tr t LEFT JOIN labv l USING (dataset, row_no) WHERE t.well_formed)
SELECT dataset, count(label) AS lines, coalesce(sum(label), 0) AS positives,
       CASE WHEN count(label) > 0 THEN coalesce(sum(label), 0) / count(label) END AS positive_rate,
       count(*) FILTER (WHERE label IS NULL) AS unusable,
       count(label) > 0 AND (coalesce(sum(label), 0) = 0 OR sum(label) = count(label)) AS single_class
FROM wf GROUP BY dataset"""
