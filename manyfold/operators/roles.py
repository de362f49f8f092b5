"""Column roles: which feature columns are numeric, categorical or dropped.

Three rules, all computed per (dataset, column) from well-formed distinct training
lines in long form (one row per cell), with partial aggregation so no dataset's
cells meet in one task:

* by dtype - type the column as a CSV reader would (int64, float64, object);
* by value - look only at the first training line's cell: whole numbers are
  category codes, fractions or missing are numeric, text is categorical;
* all rows - like by value, but over every training cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.functions.cells import is_whole, reads_as_integer, reads_as_number
from manyfold.sources.competition import DATASETS_CTE, Competition, broadcast_if_small


def header_columns(datasets: DataFrame, header: str = "train_header") -> DataFrame:
    """One row per header column: dataset, pos, feature."""
    return datasets.select("dataset", F.posexplode(header).alias("pos", "feature"))


def long_cells(lines: DataFrame) -> DataFrame:
    """Lines in long form: one row per cell with its 0-based position."""
    keep = [c for c in ("dataset", "split", "row_no", "label") if c in lines.columns]
    return lines.select(*keep, F.posexplode("cells").alias("pos", "cell"))


def _train_cells(comp: Competition) -> DataFrame:
    return long_cells(comp.train_lines.where("well_formed").select("dataset", "row_no", "cells"))


def roles_by_dtype(comp: Competition) -> DataFrame:
    """dataset, pos, feature, dtype, role from all training cells."""
    stats = _train_cells(comp).groupBy("dataset", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.count("cell").alias("present"),
        F.count(F.when(reads_as_integer("cell"), 1)).alias("ints"),
        F.count(F.when(reads_as_number("cell"), 1)).alias("numbers"))
    cols = header_columns(comp.datasets).join(stats, ["dataset", "pos"], "left")
    present = F.coalesce(F.col("present"), F.lit(0))
    dtype = (F.when(present == 0, F.lit("float64"))
             .when(F.col("ints") == F.col("n"), F.lit("int64"))
             .when(F.col("numbers") == present, F.lit("float64"))
             .otherwise(F.lit("object")))
    role = (F.when(present == 0, F.lit("dropped"))
            .when(dtype == "object", F.lit("categorical"))
            .otherwise(F.lit("numeric")))
    return cols.select("dataset", F.col("pos").cast("int").alias("pos"), "feature",
                       dtype.alias("dtype"), role.alias("role"))


def roles_by_value(comp: Competition) -> DataFrame:
    """dataset, pos, feature, role from the cell of the smallest-numbered training line."""
    first = (comp.train_lines.where("well_formed").groupBy("dataset")
             .agg(F.min_by("cells", "row_no").alias("cells")))
    cols = header_columns(comp.datasets).join(first, "dataset", "left")
    cell = F.element_at(F.col("cells"), F.col("pos") + 1)
    categorical = is_whole(cell) | (cell.isNotNull() & ~reads_as_number(cell))
    return cols.select("dataset", F.col("pos").cast("int").alias("pos"), "feature",
                       F.when(categorical, F.lit("categorical")).otherwise(F.lit("numeric")).alias("role"))


def roles_all_rows(comp: Competition) -> DataFrame:
    """dataset, pos, feature, role from every training cell."""
    stats = _train_cells(comp).where(F.col("cell").isNotNull()).groupBy("dataset", "pos").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(~reads_as_number("cell"), 1)).alias("texts"),
        F.count(F.when(~is_whole("cell"), 1)).alias("fractions"))
    cols = header_columns(comp.datasets).join(stats, ["dataset", "pos"], "left")
    role = (F.when(F.coalesce(F.col("present"), F.lit(0)) == 0, F.lit("dropped"))
            .when((F.col("texts") > 0) | (F.col("fractions") == 0), F.lit("categorical"))
            .otherwise(F.lit("numeric")))
    return cols.select("dataset", F.col("pos").cast("int").alias("pos"), "feature", role.alias("role"))


def role_positions(roles: DataFrame, role: str) -> DataFrame:
    """Columns of one role, checked small and broadcast: dataset, pos, feature."""
    return broadcast_if_small(roles.where(F.col("role") == role).select("dataset", "pos", "feature"))


# ---------------------------------------------------------------------------
# Queries


def infer_roles_by_dtype(spark: SparkSession, folder: str) -> DataFrame:
    return roles_by_dtype(Competition(spark, folder))


def infer_roles_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return roles_by_value(Competition(spark, folder))


def infer_roles_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    return roles_all_rows(Competition(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

NUM_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
INT_RE = r"'[+-]?[0-9]+'"

TRAIN_CELLS_CTE = DATASETS_CTE + rf""",
tr AS (
  SELECT DISTINCT r.dataset, r.row_no, r.cells
  FROM train_rows r JOIN datasets d USING (dataset)
  WHERE len(r.cells) = len(d.train_header)
),
hdr AS (
  SELECT dataset, CAST(unnest(generate_series(0, len(train_header) - 1)) AS INTEGER) AS pos,
         unnest(train_header) AS feature
  FROM datasets
),
tcell AS (
  SELECT dataset, row_no, CAST(unnest(generate_series(0, len(cells) - 1)) AS INTEGER) AS pos,
         unnest(cells) AS raw
  FROM tr
),
tc AS (
  SELECT dataset, row_no, pos,
         CASE WHEN raw IS NULL OR raw = '' OR lower(raw) = 'nan' THEN NULL ELSE raw END AS cell
  FROM tcell
),
tcv AS (
  SELECT *, coalesce(regexp_full_match(trim(cell), {NUM_RE}), false) AS is_num,
         coalesce(regexp_full_match(trim(cell), {INT_RE}), false) AS is_int,
         CASE WHEN regexp_full_match(trim(cell), {NUM_RE}) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS v
  FROM tc
)"""

ROLES_BY_DTYPE_CTE = TRAIN_CELLS_CTE + r""",
dstats AS (
  SELECT dataset, pos, count(*) AS n, count(cell) AS present,
         count(*) FILTER (WHERE is_int) AS ints, count(*) FILTER (WHERE is_num) AS numbers
  FROM tcv GROUP BY dataset, pos
),
roles_dtype AS (
  SELECT h.dataset, h.pos, h.feature,
    CASE WHEN coalesce(present, 0) = 0 THEN 'float64' WHEN ints = n THEN 'int64'
         WHEN numbers = present THEN 'float64' ELSE 'object' END AS dtype,
    CASE WHEN coalesce(present, 0) = 0 THEN 'dropped'
         WHEN ints = n OR numbers = present THEN 'numeric' ELSE 'categorical' END AS role
  FROM hdr h LEFT JOIN dstats s USING (dataset, pos)
)"""

INFER_ROLES_BY_DTYPE_SQL = "WITH" + ROLES_BY_DTYPE_CTE + """
SELECT dataset, pos, feature, dtype, role FROM roles_dtype"""

ROLES_BY_VALUE_CTE = TRAIN_CELLS_CTE + r""",
firstrow AS (SELECT dataset, min(row_no) AS row_no FROM tr GROUP BY dataset),
fc AS (SELECT t.* FROM tcv t JOIN firstrow f USING (dataset, row_no)),
roles_value AS (
  SELECT h.dataset, h.pos, h.feature,
    CASE WHEN fc.cell IS NOT NULL AND (NOT fc.is_num OR fc.v = floor(fc.v)) THEN 'categorical'
         ELSE 'numeric' END AS role
  FROM hdr h LEFT JOIN fc USING (dataset, pos)
)"""

INFER_ROLES_BY_VALUE_SQL = "WITH" + ROLES_BY_VALUE_CTE + """
SELECT dataset, pos, feature, role FROM roles_value"""

INFER_ROLES_ALL_ROWS_SQL = "WITH" + TRAIN_CELLS_CTE + r""",
s AS (
  SELECT dataset, pos, count(*) AS present, count(*) FILTER (WHERE NOT is_num) AS texts,
         count(*) FILTER (WHERE NOT is_num OR v <> floor(v)) AS fractions
  FROM tcv WHERE cell IS NOT NULL GROUP BY dataset, pos
)
SELECT h.dataset, h.pos, h.feature,
  CASE WHEN coalesce(present, 0) = 0 THEN 'dropped'
       WHEN texts > 0 OR fractions = 0 THEN 'categorical' ELSE 'numeric' END AS role
FROM hdr h LEFT JOIN s USING (dataset, pos)"""
