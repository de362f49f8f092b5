"""How far the test values of each feature column stray from its training values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.functions.cells import to_double
from manyfold.functions.ranking import double_block, exclusive_prefix_sums
from manyfold.operators.roles import NUM_RE, ROLES_BY_DTYPE_CTE, long_cells, roles_by_dtype
from manyfold.sources.competition import Competition, broadcast_if_small

COLUMN = ["dataset", "pos"]


def column_shift(comp: Competition) -> DataFrame:
    """Per numeric or categorical column: missing shares, distance of the two splits, and share of unseen test values.

    The distance is the largest gap between the cumulative shares of numbers, and half the summed gaps between the
    shares of texts. Cells are first counted per value, so neither a common value nor a large dataset meets in one task.
    """
    roles = broadcast_if_small(roles_by_dtype(comp).where("role != 'dropped'").select(*COLUMN, "feature", "role"))
    number = F.when(F.col("role") == "numeric", to_double("cell")).alias("number")
    text = F.when(F.col("role") == "categorical", F.col("cell")).alias("text")
    counts = (long_cells(comp.lines).join(roles.select(*COLUMN, "role"), COLUMN)
              .groupBy(*COLUMN, F.col("cell").isNull().alias("missing"), number, text)
              .agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
              .persist())

    usable = F.col("number").isNotNull() | F.col("text").isNotNull()
    unseen = F.col("text").isNotNull() & (F.col("train") == 0)
    totals = counts.groupBy(*COLUMN).agg(
        *[F.sum(F.when(kind, F.col(split)).otherwise(0)).alias(f"{name}_{split}") for split in ("train", "test")
          for name, kind in (("lines", F.lit(True)), ("missing", F.col("missing")), ("cells", usable))],
        F.sum(F.when(unseen, F.col("test")).otherwise(0)).alias("unseen"))
    cells = totals.select(*COLUMN, "cells_train", "cells_test")

    def gap(train, test):
        return F.abs(F.try_divide(train, F.col("cells_train")) - F.try_divide(test, F.col("cells_test")))

    below = exclusive_prefix_sums(counts.where("number is not null"), COLUMN, ["number"],
                                  {"train": F.col("train"), "test": F.col("test")}, double_block("number"))
    numbers = below.join(cells, COLUMN).groupBy(*COLUMN).agg(
        F.max(gap(F.col("before_train") + F.col("train"), F.col("before_test") + F.col("test"))).alias("distance"))
    texts = counts.where("text is not null").join(cells, COLUMN).groupBy(*COLUMN).agg(
        (F.sum(gap(F.col("train"), F.col("test"))) / 2).alias("distance"))

    return (roles.join(totals, COLUMN, "left").join(numbers.unionByName(texts), COLUMN, "left").select(
        "dataset", "pos", "feature", "role",
        F.try_divide("missing_train", "lines_train").alias("missing_train"),
        F.try_divide("missing_test", "lines_test").alias("missing_test"), "distance",
        F.when(F.col("role") == "categorical", F.try_divide("unseen", "cells_test")).alias("unseen_share")))


def train_test_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose test values differ from the training values, and so may mislead a model."""
    return column_shift(Competition(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

TRAIN_TEST_SHIFT_SQL = "WITH" + ROLES_BY_DTYPE_CTE + rf""",
te AS (
  SELECT DISTINCT r.dataset, r.row_no, r.cells FROM test_rows r JOIN datasets d USING (dataset)
  WHERE len(r.cells) = len(d.test_header)
),
tecell AS (SELECT dataset, unnest(generate_series(0, len(cells) - 1)) AS pos, unnest(cells) AS raw FROM te),
allc AS (
  SELECT dataset, pos, 1 AS tr, 0 AS te, cell FROM tcv
  UNION ALL
  SELECT dataset, pos, 0, 1, CASE WHEN raw IS NULL OR raw = '' OR lower(raw) = 'nan' THEN NULL ELSE raw END FROM tecell
),
k AS (
  SELECT a.*, r.feature, r.role,
         CASE WHEN role = 'numeric' AND regexp_full_match(trim(cell), {NUM_RE}) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS v,
         CASE WHEN role = 'categorical' THEN cell END AS t
  FROM allc a JOIN roles_dtype r USING (dataset, pos) WHERE role <> 'dropped'
),
tot AS (
  SELECT dataset, pos, feature, role, sum(tr) AS ltr, sum(te) AS lte,
         sum(tr) FILTER (WHERE cell IS NULL) AS mtr, sum(te) FILTER (WHERE cell IS NULL) AS mte,
         sum(tr) FILTER (WHERE v IS NOT NULL OR t IS NOT NULL) AS ctr, sum(te) FILTER (WHERE v IS NOT NULL OR t IS NOT NULL) AS cte
  FROM k GROUP BY ALL
),
val AS (SELECT dataset, pos, v, t, sum(tr) AS a, sum(te) AS b FROM k WHERE v IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT dataset, pos, t, a, b, sum(a) OVER w AS ca, sum(b) OVER w AS cb FROM val WINDOW w AS (PARTITION BY dataset, pos ORDER BY v)
),
dist AS (
  SELECT c.dataset, c.pos, max(abs(ca / nullif(ctr, 0) - cb / nullif(cte, 0))) AS ks,
         sum(abs(a / nullif(ctr, 0) - b / nullif(cte, 0))) / 2 AS tv, sum(b) FILTER (WHERE a = 0) AS fresh
  FROM cum c JOIN tot USING (dataset, pos) GROUP BY c.dataset, c.pos
)
SELECT dataset, pos, feature, role, coalesce(mtr, 0) / nullif(ltr, 0) AS missing_train,
       coalesce(mte, 0) / nullif(lte, 0) AS missing_test, CASE WHEN role = 'numeric' THEN ks ELSE tv END AS distance,
       CASE WHEN role = 'categorical' THEN coalesce(fresh, 0) / nullif(cte, 0) END AS unseen_share
FROM tot LEFT JOIN dist USING (dataset, pos)"""
