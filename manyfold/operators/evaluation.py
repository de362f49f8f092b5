"""Scoring base-model runs: AUC, hard-label AUC, log-loss, model selection and reports.

``model_outputs`` holds one probability per (run, dataset, line, split); a run is one
(model, recipe, candidate). Out-of-fold rows are joined to their labels once, then
every metric is a grouped aggregation keyed by run or candidate and dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfold.functions.auc import auc_sql, binned_auc, grouped_auc
from manyfold.functions.cells import finite, parse_label
from manyfold.sources.competition import read_table

LOG_LOSS_EPS = 2.220446049250313e-16
#: Run outputs that one task holds.
TASK_ROWS = 200_000
_NUM_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def distinct_outputs(model_outputs: DataFrame, split: str | None = None) -> DataFrame:
    df = model_outputs if split is None else model_outputs.where(F.col("split") == split)
    return df.dropDuplicates(["dataset", "row_no", "run_id", "split"])


def valid_labels(train_labels: DataFrame) -> DataFrame:
    """dataset, row_no, label for label lines reading as 0 or 1."""
    lab = train_labels.dropDuplicates(["dataset", "row_no"]).select(
        "dataset", "row_no", parse_label("y").alias("label"))
    return lab.where(F.col("label").isNotNull())


def output_tasks(spark: SparkSession, folder: str) -> int:
    """Tasks for the out-of-fold rows, so that none holds more than about ``TASK_ROWS``."""
    rows = read_table(spark, folder, "model_outputs").where(F.col("split") == "oof").count()
    return max(spark.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)


def oof_rows(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    """Out-of-fold rows with a usable label and probability, plus the label.

    Columns: run_id, model, recipe, candidate, dataset, row_no, fold, proba, label.
    """
    outputs = read_table(spark, folder, "model_outputs").where(F.col("split") == "oof")
    # Lines are dealt out once, for dropping copies and for the join. Copies are so rare that looking for them before would only
    # hold whole input splits in memory.
    tasks = tasks or output_tasks(spark, folder)
    oof = distinct_outputs(outputs.repartition(tasks, "dataset", "row_no"))
    # Label files are far smaller than their rows in memory, so Spark would send all labels to every task; a merge join does not.
    lab = valid_labels(read_table(spark, folder, "train_labels").repartition(tasks, "dataset", "row_no")).hint("merge")
    return oof.join(lab, ["dataset", "row_no"]).where(finite("proba"))


def oof_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every (run_id, dataset) with out-of-fold rows, usable or not."""
    return (read_table(spark, folder, "model_outputs").where(F.col("split") == "oof")
            .select("run_id", "dataset").distinct())


def run_auc(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    tasks, keys = output_tasks(spark, folder), ["run_id", "dataset"]
    rows = oof_rows(spark, folder, tasks).select(*keys, F.col("proba").alias("score"), "label")
    auc = binned_auc(rows, keys) if approximate else grouped_auc(rows, keys, tasks=tasks)
    out = oof_groups(spark, folder).join(auc, ["run_id", "dataset"], "left")
    return out.select("run_id", "dataset", "auc", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact out-of-fold AUC per run and dataset."""
    return run_auc(spark, folder)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold AUC per run and dataset within 0.001, from quantiles of each class; class counts exact."""
    return run_auc(spark, folder, approximate=True)


def hard_label_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of 0/1 predictions (proba > 0.5): (TPR + TNR) / 2."""
    rows = oof_rows(spark, folder)
    hit = F.col("proba") > 0.5
    agg = rows.groupBy("run_id", "dataset").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("p"), F.count(F.when(F.col("label") == 0, 1)).alias("n"),
        F.count(F.when((F.col("label") == 1) & hit, 1)).alias("tp"),
        F.count(F.when((F.col("label") == 0) & ~hit, 1)).alias("tn"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0),
                 (F.col("tp") / F.col("p") + F.col("tn") / F.col("n")) / 2)
    out = oof_groups(spark, folder).join(agg.select("run_id", "dataset", auc.alias("auc")),
                                         ["run_id", "dataset"], "left")
    return out.select("run_id", "dataset", "auc")


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of out-of-fold probabilities, clipped to [eps, 1 - eps]."""
    rows = oof_rows(spark, folder)
    p = F.least(F.greatest(F.col("proba"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col("label")
    loss = -y * F.log(p) - (1 - y) * F.log(1 - p)
    agg = rows.groupBy("run_id", "dataset").agg(F.avg(loss).alias("loss"), F.count(F.lit(1)).alias("row_count"))
    out = oof_groups(spark, folder).join(agg, ["run_id", "dataset"], "left")
    return out.select("run_id", "dataset", "loss", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def auc_report(spark: SparkSession, folder: str) -> DataFrame:
    """AUC per run and dataset, plus one summary row per run (dataset null)."""
    per = run_auc(spark, folder).select("run_id", "dataset", "auc")
    # Both kinds of rows come from one pass; the mean of a single AUC is that AUC.
    return per.groupingSets([["run_id", "dataset"], ["run_id"]], "run_id", "dataset").agg(
        F.avg("auc").alias("auc"), F.count("auc").cast("int").alias("scored"),
        F.count(F.when(F.col("auc").isNull(), 1)).cast("int").alias("unscored"))


def fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per-fold AUC per dataset, model, recipe and candidate."""
    # A row whose fold is unknown belongs to no fold and is left out.
    tasks = output_tasks(spark, folder)
    rows = oof_rows(spark, folder, tasks).where(F.col("fold").isNotNull()).select(
        "dataset", "model", "recipe", "candidate", "fold", F.col("proba").alias("score"), "label")
    keys = ["dataset", "model", "recipe", "candidate"]
    per_fold = grouped_auc(rows, keys + ["fold"], tasks=tasks)
    groups = (read_table(spark, folder, "model_outputs").where(F.col("split") == "oof")
              .select(*keys).distinct())
    agg = per_fold.groupBy(*keys).agg(F.avg("auc").alias("mean_auc"), F.count("auc").cast("int").alias("folds"))
    out = groups.join(agg, keys, "left")
    return out.select(*keys, "mean_auc", F.coalesce("folds", F.lit(0)).cast("int").alias("folds"))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    return fold_scores(spark, folder)


def best_candidates(scores: DataFrame) -> DataFrame:
    """The top candidate per dataset, model and recipe; ties to the smaller candidate."""
    w = Window.partitionBy("dataset", "model", "recipe").orderBy(F.col("mean_auc").desc_nulls_last(), "candidate")
    return (scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("dataset", "model", "recipe", "candidate", "mean_auc"))


def select_best(spark: SparkSession, folder: str) -> DataFrame:
    return best_candidates(fold_scores(spark, folder))


def compare_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tuned-candidate AUC per model and recipe, ranked within each recipe."""
    best = best_candidates(fold_scores(spark, folder))
    agg = best.groupBy("model", "recipe").agg(F.avg("mean_auc").alias("mean_auc"),
                                              F.count("mean_auc").cast("int").alias("datasets"))
    w = Window.partitionBy("recipe").orderBy(F.col("mean_auc").desc_nulls_last())
    # Looked up among the few rows of a model, so that the runs are scored only once.
    base = F.max(F.when(F.col("model").isNotNull() & (F.col("recipe") == "none/none"), F.col("mean_auc"))).over(Window.partitionBy("model"))
    out = agg.withColumn("rank", F.rank().over(w).cast("int")).withColumn("_base", base)
    gain = F.when(F.col("recipe") == "none/none", F.lit(0.0)).otherwise(F.col("mean_auc") - F.col("_base"))
    return out.select("model", "recipe", "mean_auc", "datasets", "rank", gain.alias("gain_vs_none"))


def dataset_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Best and mean run AUC per dataset, hardest first."""
    per = run_auc(spark, folder).select("run_id", "dataset", "auc")
    agg = per.groupBy("dataset").agg(
        F.max("auc").alias("best_auc"), F.avg("auc").alias("mean_auc"),
        F.min(F.when(F.col("auc").isNotNull(), F.struct((-F.col("auc")).alias("k"), F.col("run_id").alias("r")))).alias("_b"))
    w = Window.orderBy(F.col("best_auc").asc_nulls_last(), "dataset")
    return agg.select("dataset", "best_auc", "mean_auc",
                      F.when(F.col("best_auc").isNotNull(), F.col("_b.r")).alias("best_run"),
                      F.row_number().over(w).cast("int").alias("rank"))


def vote_vs_members(spark: SparkSession, folder: str, recipe: str = "standardise/one-hot",
                    candidate: int = 0) -> DataFrame:
    """AUC of the equal-weight vote of depth-wise and symmetric trees against each member."""
    rows = oof_rows(spark, folder).where((F.col("recipe") == recipe) & (F.col("candidate") == candidate))
    d = rows.where(F.col("model") == "depthwise").select("dataset", "row_no", "label", F.col("proba").alias("pd"))
    s = rows.where(F.col("model") == "symmetric").select("dataset", "row_no", F.col("proba").alias("ps"))
    both = d.join(s, ["dataset", "row_no"])
    scored = both.select("dataset", "label", F.array(
        F.struct(F.lit("d").alias("who"), F.col("pd").alias("score")),
        F.struct(F.lit("s").alias("who"), F.col("ps").alias("score")),
        F.struct(F.lit("v").alias("who"), ((F.col("pd") + F.col("ps")) / 2).alias("score"))).alias("m"))
    long = scored.select("dataset", "label", F.explode("m").alias("m")).select(
        "dataset", "label", "m.who", "m.score")
    auc = grouped_auc(long, ["dataset", "who"])
    wide = auc.groupBy("dataset").agg(
        F.max(F.when(F.col("who") == "d", F.col("auc"))).alias("auc_depthwise"),
        F.max(F.when(F.col("who") == "s", F.col("auc"))).alias("auc_symmetric"),
        F.max(F.when(F.col("who") == "v", F.col("auc"))).alias("auc_vote"))
    wins = F.when(F.col("auc_vote").isNotNull() & F.col("auc_depthwise").isNotNull()
                  & F.col("auc_symmetric").isNotNull(),
                  (F.col("auc_vote") > F.col("auc_depthwise")) & (F.col("auc_vote") > F.col("auc_symmetric")))
    return wide.select("dataset", "auc_depthwise", "auc_symmetric", "auc_vote", wins.alias("vote_wins"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

OOF_CTE = rf"""
mo AS (SELECT DISTINCT * FROM model_outputs WHERE split = 'oof'),
lab AS (
  SELECT dataset, row_no, CAST(TRY_CAST(trim(y) AS DOUBLE) AS INTEGER) AS label
  FROM (SELECT DISTINCT dataset, row_no, y FROM train_labels)
  WHERE regexp_full_match(trim(y), {_NUM_RE}) AND TRY_CAST(trim(y) AS DOUBLE) IN (0.0, 1.0)
),
u AS (SELECT m.*, l.label FROM mo m JOIN lab l USING (dataset, row_no) WHERE m.proba IS NOT NULL AND NOT isnan(m.proba)),
g AS (SELECT DISTINCT run_id, dataset FROM mo),
us AS (SELECT run_id, dataset, proba AS score, label FROM u),
ra AS ({auc_sql("us", "run_id, dataset")})"""

ROC_AUC_SQL = "WITH" + OOF_CTE + """
SELECT g.run_id, g.dataset, ra.auc, coalesce(ra.positives, 0) AS positives, coalesce(ra.negatives, 0) AS negatives
FROM g LEFT JOIN ra USING (run_id, dataset)"""

HARD_LABEL_AUC_SQL = "WITH" + OOF_CTE + """,
h AS (
  SELECT run_id, dataset,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
           (count(*) FILTER (WHERE label = 1 AND proba > 0.5) / count(*) FILTER (WHERE label = 1)
            + count(*) FILTER (WHERE label = 0 AND proba <= 0.5) / count(*) FILTER (WHERE label = 0)) / 2 END AS auc
  FROM u GROUP BY run_id, dataset
)
SELECT g.run_id, g.dataset, h.auc FROM g LEFT JOIN h USING (run_id, dataset)"""

LOG_LOSS_SQL = "WITH" + OOF_CTE + f""",
c AS (SELECT *, least(greatest(proba, {LOG_LOSS_EPS!r}), 1 - {LOG_LOSS_EPS!r}) AS p FROM u),
l AS (SELECT run_id, dataset, avg(-label * ln(p) - (1 - label) * ln(1 - p)) AS loss, count(*) AS row_count
      FROM c GROUP BY run_id, dataset)
SELECT g.run_id, g.dataset, l.loss, coalesce(l.row_count, 0) AS row_count FROM g LEFT JOIN l USING (run_id, dataset)"""

AUC_REPORT_SQL = "WITH" + OOF_CTE + """,
per AS (SELECT g.run_id, g.dataset, ra.auc FROM g LEFT JOIN ra USING (run_id, dataset))
SELECT run_id, dataset, auc, CAST(auc IS NOT NULL AS INTEGER) AS scored, CAST(auc IS NULL AS INTEGER) AS unscored FROM per
UNION ALL
SELECT run_id, NULL, avg(auc), CAST(count(auc) AS INTEGER), CAST(count(*) - count(auc) AS INTEGER) FROM per GROUP BY run_id"""

CV_CTE = OOF_CTE + f""",
fs AS (SELECT dataset, model, recipe, candidate, fold, proba AS score, label FROM u WHERE fold IS NOT NULL),
fa AS ({auc_sql("fs", "dataset, model, recipe, candidate, fold")}),
cg AS (SELECT DISTINCT dataset, model, recipe, candidate FROM mo),
cv AS (
  SELECT cg.dataset, cg.model, cg.recipe, cg.candidate, avg(fa.auc) AS mean_auc,
         CAST(count(fa.auc) AS INTEGER) AS folds
  FROM cg LEFT JOIN fa USING (dataset, model, recipe, candidate)
  GROUP BY cg.dataset, cg.model, cg.recipe, cg.candidate
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, model, recipe ORDER BY mean_auc DESC NULLS LAST, candidate) AS r
    FROM cv) WHERE r = 1
)"""

CROSS_VALIDATE_SQL = "WITH" + CV_CTE + """
SELECT dataset, model, recipe, candidate, mean_auc, folds FROM cv"""

SELECT_BEST_SQL = "WITH" + CV_CTE + """
SELECT dataset, model, recipe, candidate, mean_auc FROM best"""

COMPARE_EXPERIMENTS_SQL = "WITH" + CV_CTE + """,
a AS (SELECT model, recipe, avg(mean_auc) AS mean_auc, CAST(count(mean_auc) AS INTEGER) AS datasets
      FROM best GROUP BY model, recipe)
SELECT a.model, a.recipe, a.mean_auc, a.datasets,
       CAST(rank() OVER (PARTITION BY a.recipe ORDER BY a.mean_auc DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN a.recipe = 'none/none' THEN 0.0 ELSE a.mean_auc - b.mean_auc END AS gain_vs_none
FROM a LEFT JOIN a b ON b.model = a.model AND b.recipe = 'none/none'"""

DATASET_DIFFICULTY_SQL = "WITH" + OOF_CTE + """,
per AS (SELECT g.run_id, g.dataset, ra.auc FROM g LEFT JOIN ra USING (run_id, dataset)),
d AS (
  SELECT dataset, max(auc) AS best_auc, avg(auc) AS mean_auc,
         arg_min(run_id, (-auc, run_id)) FILTER (WHERE auc IS NOT NULL) AS best_run
  FROM per GROUP BY dataset
)
SELECT dataset, best_auc, mean_auc, best_run,
       CAST(row_number() OVER (ORDER BY best_auc ASC NULLS LAST, dataset) AS INTEGER) AS rank FROM d"""

VOTE_VS_MEMBERS_SQL = "WITH" + OOF_CTE + f""",
dd AS (SELECT dataset, row_no, label, proba FROM u WHERE model = 'depthwise' AND recipe = 'standardise/one-hot' AND candidate = 0),
ss AS (SELECT dataset, row_no, proba FROM u WHERE model = 'symmetric' AND recipe = 'standardise/one-hot' AND candidate = 0),
b AS (SELECT dd.dataset, dd.label, dd.proba AS pd, ss.proba AS ps FROM dd JOIN ss USING (dataset, row_no)),
lg AS (
  SELECT dataset, 'd' AS who, pd AS score, label FROM b
  UNION ALL SELECT dataset, 's', ps, label FROM b
  UNION ALL SELECT dataset, 'v', (pd + ps) / 2, label FROM b
),
va AS ({auc_sql("lg", "dataset, who")}),
w AS (
  SELECT dataset, max(auc) FILTER (WHERE who = 'd') AS auc_depthwise, max(auc) FILTER (WHERE who = 's') AS auc_symmetric,
         max(auc) FILTER (WHERE who = 'v') AS auc_vote
  FROM va GROUP BY dataset
)
SELECT dataset, auc_depthwise, auc_symmetric, auc_vote,
       CASE WHEN auc_vote IS NOT NULL AND auc_depthwise IS NOT NULL AND auc_symmetric IS NOT NULL
            THEN auc_vote > auc_depthwise AND auc_vote > auc_symmetric END AS vote_wins
FROM w"""
