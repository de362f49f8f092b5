"""Column profiles: missing and distinct counts, ranges, vocabularies and quantiles.

Everything is an aggregation over cells in long form keyed by (dataset, column), so
partial aggregation runs before each shuffle and a large dataset is spread over
all tasks. Approximate variants use sketches whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfold.functions.auc import auc_sql, grouped_auc
from manyfold.functions.cells import reads_as_number, to_double
from manyfold.functions.ranking import row_position
from manyfold.operators.roles import (TRAIN_CELLS_CTE, ROLES_BY_DTYPE_CTE, header_columns, long_cells,
                                      role_positions, roles_by_dtype)
from manyfold.sources.competition import LINES_CTE, SAMPLES_CTE, Competition, broadcast_if_small

# Columns whose sketch estimate is at most this get an exact distinct count.
EXACT_DISTINCT_LIMIT = 200


def _split_headers(comp: Competition) -> DataFrame:
    tr = header_columns(comp.datasets, "train_header").withColumn("split", F.lit("train"))
    te = header_columns(comp.datasets, "test_header").withColumn("split", F.lit("test"))
    return tr.unionByName(te)


def column_profile_table(comp: Competition) -> DataFrame:
    cells = long_cells(comp.lines)
    v = to_double("cell")
    stats = cells.groupBy("dataset", "split", "pos").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("cell").isNull(), 1)).alias("missing"),
        F.countDistinct("cell").alias("distinct_values"),
        F.count(F.when(reads_as_number("cell"), 1)).alias("numbers"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))
    out = _split_headers(comp).join(stats, ["dataset", "split", "pos"], "left")
    counts = ["lines", "missing", "distinct_values", "numbers"]
    return out.select("dataset", "split", F.col("pos").cast("int").alias("pos"), "feature",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                      "min_value", "max_value")


def constant_columns_table(comp: Competition) -> DataFrame:
    cells = long_cells(comp.train_lines.where("well_formed").select("dataset", "row_no", "cells"))
    stats = cells.groupBy("dataset", "pos").agg(F.countDistinct("cell").alias("d"),
                                                F.min("cell").alias("value"))
    out = header_columns(comp.datasets).join(stats, ["dataset", "pos"], "left")
    d = F.coalesce(F.col("d"), F.lit(0))
    return out.where(d <= 1).select(
        "dataset", F.col("pos").cast("int").alias("pos"), "feature",
        F.when(d == 0, F.lit("all_missing")).otherwise(F.lit("constant")).alias("kind"),
        F.when(d == 1, F.col("value")).alias("value"))


def category_vocab_table(comp: Competition, roles: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """dataset, pos, value, idx, lines: each distinct value of each categorical column in the training lines, or in ``lines``."""
    roles = roles if roles is not None else roles_by_dtype(comp)
    cats = role_positions(roles, "categorical").select("dataset", "pos")
    lines = comp.train_lines.where("well_formed") if lines is None else lines
    cells = long_cells(lines.select("dataset", "row_no", "cells"))
    counts = (cells.join(cats, ["dataset", "pos"]).where(F.col("cell").isNotNull())
              .groupBy("dataset", "pos", F.col("cell").alias("value")).agg(F.count(F.lit(1)).alias("lines")))
    ranked = row_position(counts, ["dataset", "pos"], ["value"], block=F.substring("value", 1, 2), name="idx")
    return ranked.select("dataset", F.col("pos").cast("int").alias("pos"), "value",
                         F.col("idx").cast("int").alias("idx"), "lines")


def approx_cardinality_table(comp: Competition, rsd: float = 0.01) -> DataFrame:
    cells = long_cells(comp.lines).where(F.col("cell").isNotNull())
    approx = cells.groupBy("dataset", "split", "pos").agg(
        F.approx_count_distinct("cell", rsd).alias("approx"))
    small = broadcast_if_small(approx.where(F.col("approx") <= EXACT_DISTINCT_LIMIT)
                               .select("dataset", "split", "pos"))
    exact = (cells.join(small, ["dataset", "split", "pos"])
             .groupBy("dataset", "split", "pos").agg(F.countDistinct("cell").alias("exact")))
    est = approx.join(exact, ["dataset", "split", "pos"], "left")
    out = _split_headers(comp).join(est, ["dataset", "split", "pos"], "left")
    return out.select("dataset", "split", F.col("pos").cast("int").alias("pos"),
                      F.coalesce("exact", "approx", F.lit(0)).cast("long").alias("distinct_values"))


def _numeric_train_values(comp: Competition, roles: DataFrame | None = None) -> DataFrame:
    roles = roles if roles is not None else roles_by_dtype(comp)
    nums = role_positions(roles, "numeric")
    cells = long_cells(comp.train_lines.where("well_formed").select("dataset", "row_no", "cells"))
    return (cells.join(nums, ["dataset", "pos"])
            .select("dataset", "pos", "feature", "row_no", to_double("cell").alias("v"))
            .where(F.col("v").isNotNull()))


def approx_quantiles_table(comp: Competition, bins: int = 256, accuracy: int = 10000) -> DataFrame:
    vals = _numeric_train_values(comp)
    probs = F.array(*[F.lit(q / bins) for q in range(1, bins)])
    edges = vals.groupBy("dataset", "pos").agg(F.percentile_approx("v", probs, accuracy).alias("edges"))
    return edges.select("dataset", F.col("pos").cast("int").alias("pos"),
                        F.posexplode("edges").alias("q", "edge")).select(
        "dataset", "pos", (F.col("q") + 1).cast("int").alias("q"), "edge")


def approx_median_table(comp: Competition, accuracy: int = 10000) -> DataFrame:
    vals = _numeric_train_values(comp)
    return vals.groupBy("dataset", "pos", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", 0.5, accuracy).alias("fill")).select(
        "dataset", F.col("pos").cast("int").alias("pos"), "feature", "n", "fill")


def feature_screening_table(comp: Competition) -> DataFrame:
    """Single-feature AUC of every numeric column against the training label."""
    nums = role_positions(roles_by_dtype(comp), "numeric")
    cells = long_cells(comp.labelled.select("dataset", "row_no", "label", "cells"))
    scored = (cells.join(nums, ["dataset", "pos"])
              .select("dataset", "pos", "feature", "label", to_double("cell").alias("score"))
              .where(F.col("score").isNotNull()))
    auc = grouped_auc(scored, ["dataset", "pos", "feature"])
    out = nums.join(auc, ["dataset", "pos", "feature"], "left").select(
        "dataset", "pos", "feature", "auc", F.greatest("auc", 1 - F.col("auc")).alias("strength"))
    w = Window.partitionBy("dataset").orderBy(F.col("strength").desc_nulls_last(), "pos")
    return out.select("dataset", F.col("pos").cast("int").alias("pos"), "feature", "auc", "strength",
                      F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Queries


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile_table(Competition(spark, folder))


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    return constant_columns_table(Competition(spark, folder))


def category_vocab(spark: SparkSession, folder: str) -> DataFrame:
    return category_vocab_table(Competition(spark, folder))


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return approx_cardinality_table(Competition(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles_table(Competition(spark, folder))


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_table(Competition(spark, folder))


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    return feature_screening_table(Competition(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_NUM_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

COLUMN_PROFILE_SQL = "WITH" + LINES_CTE + rf""",
lines AS (
  SELECT dataset, 'train' AS split, row_no, cells FROM tr WHERE well_formed
  UNION ALL SELECT dataset, 'test', row_no, cells FROM te WHERE well_formed
),
c0 AS (
  SELECT dataset, split, row_no, CAST(unnest(generate_series(0, len(cells) - 1)) AS INTEGER) AS pos,
         unnest(cells) AS raw FROM lines
),
c AS (
  SELECT dataset, split, pos,
         CASE WHEN raw IS NULL OR raw = '' OR lower(raw) = 'nan' THEN NULL ELSE raw END AS cell FROM c0
),
s AS (
  SELECT dataset, split, pos, count(*) AS lines, count(*) FILTER (WHERE cell IS NULL) AS missing,
         count(DISTINCT cell) AS distinct_values,
         count(*) FILTER (WHERE regexp_full_match(trim(cell), {_NUM_RE})) AS numbers,
         min(CASE WHEN regexp_full_match(trim(cell), {_NUM_RE}) THEN TRY_CAST(trim(cell) AS DOUBLE) END) AS min_value,
         max(CASE WHEN regexp_full_match(trim(cell), {_NUM_RE}) THEN TRY_CAST(trim(cell) AS DOUBLE) END) AS max_value
  FROM c GROUP BY dataset, split, pos
),
h AS (
  SELECT dataset, 'train' AS split, CAST(unnest(generate_series(0, len(train_header) - 1)) AS INTEGER) AS pos,
         unnest(train_header) AS feature FROM datasets
  UNION ALL
  SELECT dataset, 'test', CAST(unnest(generate_series(0, len(test_header) - 1)) AS INTEGER),
         unnest(test_header) FROM datasets
)
SELECT h.dataset, h.split, h.pos, h.feature, coalesce(lines, 0) AS lines, coalesce(missing, 0) AS missing,
       coalesce(distinct_values, 0) AS distinct_values, coalesce(numbers, 0) AS numbers, min_value, max_value
FROM h LEFT JOIN s USING (dataset, split, pos)"""

CONSTANT_COLUMNS_SQL = "WITH" + TRAIN_CELLS_CTE + r""",
s AS (SELECT dataset, pos, count(DISTINCT cell) AS d, min(cell) AS value FROM tc GROUP BY dataset, pos)
SELECT h.dataset, h.pos, h.feature,
       CASE WHEN coalesce(d, 0) = 0 THEN 'all_missing' ELSE 'constant' END AS kind,
       CASE WHEN d = 1 THEN value END AS value
FROM hdr h LEFT JOIN s USING (dataset, pos)
WHERE coalesce(d, 0) <= 1"""

CATEGORY_VOCAB_SQL = "WITH" + ROLES_BY_DTYPE_CTE + r""",
v AS (
  SELECT t.dataset, t.pos, t.cell AS value, count(*) AS lines
  FROM tc t JOIN roles_dtype r USING (dataset, pos)
  WHERE r.role = 'categorical' AND t.cell IS NOT NULL
  GROUP BY t.dataset, t.pos, t.cell
)
SELECT dataset, pos, value,
       CAST(row_number() OVER (PARTITION BY dataset, pos ORDER BY value COLLATE "C") - 1 AS INTEGER) AS idx, lines
FROM v"""

FEATURE_SCREENING_SQL = "WITH" + ROLES_BY_DTYPE_CTE + rf""",
lab2 AS (SELECT DISTINCT dataset, row_no, y FROM train_labels),
labok AS (
  SELECT dataset, row_no, CAST(TRY_CAST(trim(y) AS DOUBLE) AS INTEGER) AS label FROM lab2
  WHERE regexp_full_match(trim(y), {_NUM_RE}) AND TRY_CAST(trim(y) AS DOUBLE) IN (0.0, 1.0)
),
sc AS (
  SELECT t.dataset, t.pos, r.feature, t.v AS score, l.label
  FROM tcv t JOIN labok l USING (dataset, row_no) JOIN roles_dtype r USING (dataset, pos)
  WHERE r.role = 'numeric' AND t.v IS NOT NULL
),
auc AS ({auc_sql("sc", "dataset, pos")}),
s AS (
  SELECT r.dataset, r.pos, r.feature, a.auc, greatest(a.auc, 1 - a.auc) AS strength
  FROM roles_dtype r LEFT JOIN auc a USING (dataset, pos) WHERE r.role = 'numeric'
)
SELECT dataset, pos, feature, auc, strength,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY strength DESC NULLS LAST, pos) AS INTEGER) AS rank
FROM s"""
