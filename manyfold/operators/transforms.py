"""Feature transforms: imputation, scaling, one-hot encoding and column alignment.

Fitting is an aggregation over cells in long form keyed by (dataset[, split], column),
partially aggregated before the shuffle. The fitted statistics are packed into one
small row per dataset (arrays ordered by column position) and joined to the lines
with a size-checked broadcast; the per-line output is then computed by higher-order
array functions inside the JVM. The line table is never shuffled to apply a fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfold.functions.cells import reads_as_number, to_double
from manyfold.functions.ranking import double_block, exclusive_prefix_sums, row_position
from manyfold.operators.profile import category_vocab_table
from manyfold.operators.roles import NUM_RE as _NUM_RE
from manyfold.operators.roles import (ROLES_BY_DTYPE_CTE, ROLES_BY_VALUE_CTE, long_cells, role_positions,
                                      roles_by_dtype, roles_by_value)
from manyfold.sources.competition import Competition, broadcast_if_small

# Widest dense one-hot block (distinct training values over all categorical columns of
# all datasets) that is shipped to every task as a lookup map.
DENSE_VOCAB_LIMIT = 2_000_000


def _cell_at(pos: Column) -> Column:
    return F.element_at(F.col("cells"), pos + 1)


def _scope_keys(scope: str) -> list[str]:
    if scope == "train":
        return ["dataset"]
    if scope == "per_split":
        return ["dataset", "split"]
    raise ValueError(f"fit scope must be 'train' or 'per_split', not {scope!r}")


def numeric_cells(lines: DataFrame, positions: DataFrame, reader=to_double) -> DataFrame:
    """Long-form numeric cells: dataset, split, row_no, pos, v (null when missing)."""
    return (long_cells(lines.select("dataset", "split", "row_no", "cells"))
            .join(positions.select("dataset", "pos"), ["dataset", "pos"])
            .select("dataset", "split", "row_no", "pos", reader(F.col("cell")).alias("v")))


def numeric_stats(cells: DataFrame, scope: str = "train") -> DataFrame:
    """Per (scope keys, pos): lines, n, mean, var (population), min, max."""
    keys = _scope_keys(scope)
    src = cells.where(F.col("split") == "train") if scope == "train" else cells
    return src.groupBy(*keys, "pos").agg(
        F.count(F.lit(1)).alias("lines"), F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.var_pop("v").alias("var"), F.min("v").alias("min"), F.max("v").alias("max"))


def exact_medians(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact median of ``v`` per key group; an even count averages the middle two.

    Values are counted per distinct value, ranked with a block prefix sum, and the one
    or two middle ranks are picked; no group's values are gathered in one task.
    """
    counts = cells.where(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = exclusive_prefix_sums(counts, keys, ["v"], {"_c": F.col("_c")}, block=double_block("v"))
    ranked = ranked.join(totals, list(keys))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)

    def holds(k):
        return (F.col("before__c") <= k) & (k < F.col("before__c") + F.col("_c"))

    picked = ranked.groupBy(*keys).agg(F.max(F.when(holds(lo), F.col("v"))).alias("_lo"),
                                       F.max(F.when(holds(hi), F.col("v"))).alias("_hi"))
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def categorical_modes(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Most frequent non-missing training text per column, ties to the smallest."""
    cells = (long_cells(lines.where(F.col("split") == "train").select("dataset", "split", "row_no", "cells"))
             .join(positions.select("dataset", "pos"), ["dataset", "pos"])
             .where(F.col("cell").isNotNull()))
    counts = cells.groupBy("dataset", "pos", "cell").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy("dataset", "pos").agg(F.min(F.struct((-F.col("_c")).alias("k"), F.col("cell").alias("v"))).alias("_m"))
    return best.select("dataset", "pos", F.col("_m.v").alias("fill"))


def pack(stats: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str = "st") -> DataFrame:
    """One row per key with an array of per-column structs ordered by position."""
    return stats.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", *fields))).alias(name))


def with_packed(lines: DataFrame, packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach per-dataset packed statistics to every line (broadcast after a size check)."""
    return lines.join(broadcast_if_small(packed), list(keys), "left")


def _positions_packed(positions: DataFrame) -> DataFrame:
    return pack(positions.select("dataset", "pos"), ["dataset"], [], name="st")


def _empty_if_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<double>"))


def _standardised(x: Column, s: Column) -> Column:
    std = F.sqrt(s["var"] * s["n"] / s["lines"])
    std = F.when((std == 0) | std.isNull(), F.lit(1.0)).otherwise(std)
    return (F.coalesce(x, s["mean"]) - s["mean"]) / std


def _minmax(x: Column, s: Column) -> Column:
    span = s["max"] - s["min"]
    return F.when(span == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - s["min"]) / span)


def numeric_block(lines: DataFrame, positions: DataFrame, method: str, scope: str = "train",
                  fill: str = "mean", name: str = "num_values", reader=to_double) -> DataFrame:
    """Add an array of the numeric columns in header order.

    ``method``: 'raw' (as read), 'impute' (fill only), 'standardise' (fill, then
    standardise), 'normalise' (min-max, missing kept). ``fill``: 'mean' or 'median'.
    """
    keys = _scope_keys(scope)
    if method == "raw":
        packed = _positions_packed(positions)
        out = with_packed(lines, packed, ["dataset"])
        expr = F.transform(F.col("st"), lambda s: reader(_cell_at(s["pos"])))
        return out.withColumn(name, _empty_if_null(expr)).drop("st")
    cells = numeric_cells(lines, positions, reader)
    stats = numeric_stats(cells, scope)
    if fill == "median":
        src = cells.where(F.col("split") == "train") if scope == "train" else cells
        stats = stats.join(exact_medians(src, [*keys, "pos"]), [*keys, "pos"], "left")
        # Standardising after a median fill uses the filled column's own mean and variance.
        m_f = (F.col("mean") * F.col("n") + F.col("median") * (F.col("lines") - F.col("n"))) / F.col("lines")
        var_f = ((F.col("var") + (F.col("mean") - m_f) ** 2) * F.col("n")
                 + (F.col("lines") - F.col("n")) * (F.col("median") - m_f) ** 2) / F.col("lines")
        stats = stats.select(*keys, "pos", "lines", F.col("lines").alias("n"), "median", "min", "max",
                             m_f.alias("mean"), var_f.alias("var"))
    else:
        stats = stats.withColumn("median", F.col("mean"))
    # A column of one value has exactly that mean, which a sum of rounded terms can miss.
    one = F.col("min") == F.col("max")
    stats = stats.withColumns({"mean": F.when(one, F.col("min")).otherwise(F.col("mean")),
                               "var": F.when(one, 0.0).otherwise(F.col("var")),
                               "median": F.when(one, F.col("min")).otherwise(F.col("median"))})
    packed = pack(stats, keys, ["lines", "n", "mean", "var", "min", "max", "median"])
    out = with_packed(lines, packed, keys)

    def value(s):
        x = reader(_cell_at(s["pos"]))
        if method == "impute":
            return F.coalesce(x, s["median"])
        if method == "standardise":
            return _standardised(F.coalesce(x, s["median"]), s)
        if method == "normalise":
            return _minmax(x, s)
        raise ValueError(f"unknown numeric method {method!r}")

    return out.withColumn(name, _empty_if_null(F.transform(F.col("st"), value))).drop("st")


def dense_vocab(vocab: DataFrame) -> DataFrame:
    """dataset, pos, values: each categorical column's training vocabulary in the order of its one-hot block."""
    n = vocab.count()
    if n > DENSE_VOCAB_LIMIT:
        raise ValueError(f"dense one-hot block of {n} columns exceeds {DENSE_VOCAB_LIMIT}; "
                         "use the index form (one_hot) instead")
    ordered = F.sort_array(F.collect_list(F.struct("idx", "value")))
    return vocab.groupBy("dataset", "pos").agg(F.transform(ordered, lambda s: s["value"]).alias("values"))


def onehot_block(lines: DataFrame, positions: DataFrame, vocab: DataFrame, fills: DataFrame | None = None,
                 name: str = "cat_block") -> DataFrame:
    """Add a dense 0/1 array: one element per training vocabulary value per categorical column.

    Missing cells take ``fills`` (per dataset and pos) when given; missing or unseen
    values give all zeros.
    """
    columns = positions.select("dataset", "pos").join(dense_vocab(vocab), ["dataset", "pos"])
    if fills is not None:
        columns = columns.join(fills, ["dataset", "pos"], "left")
    else:
        columns = columns.withColumn("fill", F.lit(None).cast("string"))
    # The vocabularies were counted above, so they are small enough for every task.
    out = lines.join(F.broadcast(pack(columns, ["dataset"], ["fill", "values"], name="cp")), "dataset", "left")

    # Each cell is compared with the values of its own column alone, so a line costs no more than its width.
    def hot(s):
        return F.transform(s["values"], lambda v: F.when(v == F.coalesce(_cell_at(s["pos"]), s["fill"]), F.lit(1.0))
                           .otherwise(F.lit(0.0)))

    return out.withColumn(name, _empty_if_null(F.flatten(F.transform("cp", hot)))).drop("cp")


# ---------------------------------------------------------------------------
# Queries


def _lines(comp: Competition) -> DataFrame:
    return comp.lines


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    comp = Competition(spark, folder)
    nums = role_positions(roles_by_dtype(comp), "numeric")
    out = numeric_block(_lines(comp), nums, "impute", "train", fill="mean")
    return out.select("dataset", "split", "row_no", "num_values")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    comp = Competition(spark, folder)
    nums = role_positions(roles_by_dtype(comp), "numeric")
    out = numeric_block(_lines(comp), nums, "impute", "train", fill="median")
    return out.select("dataset", "split", "row_no", "num_values")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    comp = Competition(spark, folder)
    cats = role_positions(roles_by_dtype(comp), "categorical")
    fills = categorical_modes(_lines(comp), cats)
    packed = pack(cats.select("dataset", "pos").join(fills, ["dataset", "pos"], "left"),
                  ["dataset"], ["fill"], name="cp")
    out = with_packed(_lines(comp), packed, ["dataset"])
    cats_arr = F.transform(F.coalesce(F.col("cp"), F.array()), lambda s: F.coalesce(_cell_at(s["pos"]), s["fill"]))
    return out.select("dataset", "split", "row_no",
                      F.coalesce(cats_arr, F.array().cast("array<string>")).alias("cats"))


def standardize(spark: SparkSession, folder: str, fit_scope: str = "train") -> DataFrame:
    comp = Competition(spark, folder)
    nums = role_positions(roles_by_dtype(comp), "numeric")
    out = numeric_block(_lines(comp), nums, "standardise", fit_scope, fill="mean")
    return out.select("dataset", "split", "row_no", "num_values")


def minmax_scale(spark: SparkSession, folder: str, fit_scope: str = "train") -> DataFrame:
    comp = Competition(spark, folder)
    nums = role_positions(roles_by_dtype(comp), "numeric")
    out = numeric_block(_lines(comp), nums, "normalise", fit_scope)
    return out.select("dataset", "split", "row_no", "num_values")


def cast_features(spark: SparkSession, folder: str) -> DataFrame:
    comp = Competition(spark, folder)
    nums = role_positions(roles_by_dtype(comp), "numeric")
    out = numeric_block(_lines(comp), nums, "raw")
    return out.select("dataset", "split", "row_no",
                      F.transform("num_values", lambda x: x.cast("float")).alias("num_values"))


def code_columns(comp: Competition) -> DataFrame:
    """Categorical columns (by first value) whose every non-missing cell reads as a number."""
    cats = role_positions(roles_by_value(comp), "categorical")
    texts = (long_cells(comp.lines.select("dataset", "split", "row_no", "cells"))
             .join(cats.select("dataset", "pos"), ["dataset", "pos"])
             .where(F.col("cell").isNotNull() & ~reads_as_number("cell"))
             .select("dataset", "pos").distinct())
    return broadcast_if_small(cats.join(texts, ["dataset", "pos"], "left_anti"))


def scale_category_codes(spark: SparkSession, folder: str, handler: str = "standardise") -> DataFrame:
    comp = Competition(spark, folder)
    codes = code_columns(comp)
    method = {"standardise": "standardise", "normalise": "normalise", "none": "raw"}[handler]
    # Codes are first narrowed to single precision, as a float32 network input would be.
    out = numeric_block(comp.lines, codes, method, "per_split", fill="mean",
                        reader=lambda c: to_double(c).cast("float").cast("double"))
    return out.select("dataset", "split", "row_no",
                      F.transform("num_values", lambda x: x.cast("float").cast("double")).alias("codes"))


def one_hot_index(comp: Competition, roles: DataFrame | None = None) -> DataFrame:
    """Index form of one-hot: hot place of each categorical cell in its column vocabulary."""
    roles = roles if roles is not None else roles_by_dtype(comp)
    cats = role_positions(roles, "categorical")
    vocab = category_vocab_table(comp, roles)
    has_missing = (long_cells(comp.lines.where(F.col("split") == "train").select("dataset", "split", "row_no", "cells"))
                   .join(cats.select("dataset", "pos"), ["dataset", "pos"])
                   .where(F.col("cell").isNull()).select("dataset", "pos").distinct())
    sizes = vocab.groupBy("dataset", "pos").agg(F.count(F.lit(1)).alias("size"))
    nan_rows = (has_missing.join(sizes, ["dataset", "pos"], "left")
                .select("dataset", "pos", F.lit(None).cast("string").alias("value"),
                        F.coalesce("size", F.lit(0)).cast("int").alias("idx")))
    full = vocab.select("dataset", "pos", "value", "idx").unionByName(nan_rows)
    full = broadcast_if_small(full, limit=DENSE_VOCAB_LIMIT)
    names = cats.select("dataset", "pos", F.col("feature").alias("column"))
    cells = (long_cells(comp.lines.select("dataset", "split", "row_no", "cells"))
             .join(names, ["dataset", "pos"]))
    j = cells.join(full, (cells.dataset == full.dataset) & (cells.pos == full.pos)
                   & cells.cell.eqNullSafe(full.value), "left")
    return j.select(cells.dataset, "split", "row_no", cells.pos.cast("int").alias("pos"),
                    full.idx.alias("hot"),
                    F.when(full.idx.isNotNull(),
                           F.concat("column", F.lit("_"), F.coalesce(cells.cell, F.lit("nan")))).alias("feature_name"))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return one_hot_index(Competition(spark, folder))


def assemble(comp: Competition, numeric: str = "raw", fill: str = "mean", impute_categories: bool = False,
             scope: str = "train", roles: DataFrame | None = None, lines: DataFrame | None = None,
             vocab_lines: DataFrame | None = None) -> DataFrame:
    """Feature vectors: the numeric block then dense one-hot blocks over training vocabularies.

    ``lines`` defaults to the well-formed lines of both splits; statistics are fitted
    on its 'train' lines. Vocabularies come from all well-formed training lines, or from ``vocab_lines``. A ``label`` column, when present, is carried along.
    """
    # Kept from one pass over the cells, as the steps below ask for the roles three times.
    roles = broadcast_if_small(roles if roles is not None else roles_by_dtype(comp))
    nums = role_positions(roles, "numeric")
    cats = role_positions(roles, "categorical")
    lines = lines if lines is not None else comp.lines
    out = numeric_block(lines, nums, numeric, scope, fill=fill)
    fills = categorical_modes(lines, cats) if impute_categories else None
    vocab = category_vocab_table(comp, roles, vocab_lines)
    out = onehot_block(out, cats, vocab, fills)
    extra = ["label"] if "label" in lines.columns else []
    return out.select("dataset", "split", "row_no", *extra,
                      F.concat("num_values", "cat_block").alias("features"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return assemble(Competition(spark, folder))


def preprocess_fit_apply(spark: SparkSession, folder: str, numeric_fill: str = "median",
                         scale: str = "standardise") -> DataFrame:
    method = {"standardise": "standardise", "none": "impute"}[scale]
    return assemble(Competition(spark, folder), numeric=method, fill=numeric_fill, impute_categories=True)


# ---------------------------------------------------------------------------
# Per-split preparation with aligned one-hot columns


def canonical_text(c: Column) -> Column:
    """Whole numbers are written as integers ('2.0' as '2'); missing as 'nan'."""
    v = to_double(c)
    whole = v % 1.0 == 0.0
    # From 1e15 on, digits may be lost in a double, so those come from the text.
    return (F.when(c.isNull(), F.lit("nan"))
            .when(whole & (F.abs(v) < 1e15), v.cast("long").cast("string"))
            .when(whole, F.coalesce(c.try_cast("decimal(38,0)").cast("string"), c))
            .otherwise(c))


def split_column_lists(comp: Competition, roles: DataFrame) -> DataFrame:
    """Each split's output column list: dataset, split, name, kind, pos, value, order key."""
    nums = role_positions(roles, "numeric")
    cats = role_positions(roles, "categorical")
    splits = F.array(F.lit("train"), F.lit("test"))
    num_names = nums.select("dataset", F.explode(splits).alias("split"), F.col("feature").alias("name"),
                            F.lit("num").alias("kind"), "pos", F.lit(None).cast("string").alias("value"))
    cells = (long_cells(comp.lines.select("dataset", "split", "row_no", "cells"))
             .join(cats, ["dataset", "pos"])
             .select("dataset", "split", "pos", "feature", canonical_text(F.col("cell")).alias("value"),
                     F.col("cell").isNull().alias("is_nan")))
    vals = cells.groupBy("dataset", "split", "pos", "feature", "value").agg(F.max("is_nan").alias("is_nan"))
    cat_names = vals.select("dataset", "split", F.concat("feature", F.lit("_"), "value").alias("name"),
                            F.lit("cat").alias("kind"), "pos", "value", "is_nan")
    num_names = num_names.withColumn("is_nan", F.lit(False))
    allnames = num_names.unionByName(cat_names)
    kind_rank = F.when(F.col("kind") == "num", F.lit(0)).otherwise(F.lit(1))
    return allnames.withColumn("_k", kind_rank)


def aligned_columns(comp: Competition, roles: DataFrame | None = None) -> DataFrame:
    """dataset, name, in_train, in_test, position (train order if lists equal, else code-point order)."""
    roles = roles if roles is not None else roles_by_value(comp)
    lists = split_column_lists(comp, roles)
    block = (F.col("_k") * F.lit(1 << 31) + F.col("pos")).cast("long")
    ordered = row_position(lists, ["dataset", "split"],
                           ["_k", "pos", "is_nan", "value"], block=block, name="i")
    tr = ordered.where(F.col("split") == "train").select("dataset", "i", F.col("name").alias("tn"))
    te = ordered.where(F.col("split") == "test").select("dataset", "i", F.col("name").alias("sn"))
    cmp = tr.join(te, ["dataset", "i"], "full").groupBy("dataset").agg(
        F.count(F.when(~F.col("tn").eqNullSafe(F.col("sn")), 1)).alias("diff"))
    names = (lists.select("dataset", "name", (F.col("split") == "train").alias("t"),
                          (F.col("split") == "test").alias("s"))
             .groupBy("dataset", "name").agg(F.max("t").alias("in_train"), F.max("s").alias("in_test")))
    # Two columns can make the same name, such as a_1 and the value 1 of a; it is one output column, at the first place.
    train_pos = tr.groupBy("dataset", F.col("tn").alias("name")).agg(F.min("i").alias("train_i"))
    sorted_pos = row_position(names.select("dataset", "name"), ["dataset"], ["name"],
                              block=F.substring("name", 1, 2), name="sorted_i")
    out = (names.join(train_pos, ["dataset", "name"], "left")
           .join(sorted_pos, ["dataset", "name"], "left")
           .join(cmp, "dataset", "left"))
    position = F.when(F.coalesce(F.col("diff"), F.lit(0)) == 0, F.col("train_i")).otherwise(F.col("sorted_i"))
    return out.select("dataset", "name", "in_train", "in_test", position.cast("int").alias("position"))


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    return aligned_columns(Competition(spark, folder))


def prepare_per_split(comp: Competition, numeric_handler: str = "none", categorical_handler: str = "none",
                      roles: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Features with handlers fitted on each split separately: dataset, split, row_no, label?, features.

    ``lines`` defaults to the well-formed lines of both splits. A ``label`` column, when present, is carried along.
    """
    roles = roles if roles is not None else roles_by_value(comp)
    lines = lines if lines is not None else comp.lines
    nums = role_positions(roles, "numeric")
    method = {"none": "raw", "standardise": "standardise", "normalise": "normalise"}[numeric_handler]
    out = numeric_block(lines, nums, method, "per_split", fill="mean")
    # Numeric values by header position, for lookup while laying out the output.
    npos = pack(nums.select("dataset", "pos"), ["dataset"], [], name="np")
    out = with_packed(out, npos, ["dataset"]).withColumn(
        "_nmap", F.map_from_arrays(F.coalesce(F.col("np.pos"), F.array().cast("array<int>")), F.col("num_values")))
    if categorical_handler == "none":
        all_pos = roles.where(F.col("role").isin("numeric", "categorical")).select("dataset", "pos", "role")
        packed = pack(all_pos, ["dataset"], ["role"], name="ap")
        out = with_packed(out, packed, ["dataset"])
        feats = F.transform(F.coalesce(F.col("ap"), F.array()), lambda s: F.when(
            s["role"] == "numeric", F.element_at(F.col("_nmap"), s["pos"])).otherwise(to_double(_cell_at(s["pos"]))))
    elif categorical_handler == "one-hot":
        aligned = aligned_columns(comp, roles)
        lists = split_column_lists(comp, roles).select("dataset", "name", "kind", "pos", "value").dropDuplicates(
            ["dataset", "name"])
        layout = aligned.join(lists, ["dataset", "name"]).select(
            "dataset", F.col("position").alias("p"), "kind", "pos", "value")
        packed = layout.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("p", "kind", "pos", "value"))).alias("ap"))
        out = with_packed(out, packed, ["dataset"])
        feats = F.transform(F.coalesce(F.col("ap"), F.array()), lambda s: F.when(
            s["kind"] == "num", F.element_at(F.col("_nmap"), s["pos"])).otherwise(
            F.when(canonical_text(_cell_at(s["pos"])) == s["value"], F.lit(1.0)).otherwise(F.lit(0.0))))
    else:
        raise ValueError(f"unknown categorical handler {categorical_handler!r}")
    return out.select("dataset", "split", "row_no", *["label"] * ("label" in lines.columns),
                      F.coalesce(feats, F.array().cast("array<double>")).alias("features"))


def preprocess_per_split(spark: SparkSession, folder: str, numeric_handler: str = "none",
                         categorical_handler: str = "none") -> DataFrame:
    return prepare_per_split(Competition(spark, folder), numeric_handler, categorical_handler)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written the direct way: statistics over filled values,
# lists built per line, one-hot by comparing each cell with each vocabulary value.


_LINES_SQL = rf""",
te2 AS (
  SELECT DISTINCT r.dataset, r.row_no, r.cells FROM test_rows r JOIN datasets d USING (dataset)
  WHERE len(r.cells) = len(d.test_header)
),
lines AS (
  SELECT dataset, 'train' AS split, row_no, cells FROM tr
  UNION ALL SELECT dataset, 'test', row_no, cells FROM te2
),
lc0 AS (
  SELECT dataset, split, row_no, CAST(unnest(generate_series(0, len(cells) - 1)) AS INTEGER) AS pos,
         unnest(cells) AS raw FROM lines
),
lc AS (
  SELECT dataset, split, row_no, pos,
         CASE WHEN raw IS NULL OR raw = '' OR lower(raw) = 'nan' THEN NULL ELSE raw END AS cell FROM lc0
),
lcv AS (
  SELECT *, CASE WHEN regexp_full_match(trim(cell), {_NUM_RE}) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS v FROM lc
)"""

DTYPE_LINES_CTE = ROLES_BY_DTYPE_CTE + _LINES_SQL + r""",
nc AS (SELECT l.* FROM lcv l JOIN roles_dtype r USING (dataset, pos) WHERE r.role = 'numeric'),
cc AS (SELECT l.*, r.feature FROM lcv l JOIN roles_dtype r USING (dataset, pos) WHERE r.role = 'categorical'),
st AS (
  SELECT dataset, pos, avg(v) AS mean, median(v) AS med, min(v) AS mn, max(v) AS mx
  FROM nc WHERE split = 'train' GROUP BY dataset, pos
)"""


def _per_line(select_list: str, source: str, out: str, elem: str = "DOUBLE") -> str:
    return f""",
agg AS (SELECT dataset, split, row_no, {select_list} AS vals FROM {source} GROUP BY dataset, split, row_no)
SELECT l.dataset, l.split, l.row_no, coalesce(a.vals, []::{elem}[]) AS {out}
FROM lines l LEFT JOIN agg a USING (dataset, split, row_no)"""


IMPUTE_MEAN_SQL = "WITH" + DTYPE_LINES_CTE + _per_line(
    "list(coalesce(v, mean) ORDER BY pos)", "nc JOIN st USING (dataset, pos)", "num_values")

IMPUTE_MEDIAN_SQL = "WITH" + DTYPE_LINES_CTE + _per_line(
    "list(coalesce(v, med) ORDER BY pos)", "nc JOIN st USING (dataset, pos)", "num_values")

STANDARDIZE_SQL = "WITH" + DTYPE_LINES_CTE + r""",
sd AS (
  SELECT n.dataset, n.pos, sqrt(avg(power(coalesce(n.v, s.mean) - s.mean, 2))) AS sd
  FROM nc n JOIN st s USING (dataset, pos) WHERE n.split = 'train' GROUP BY n.dataset, n.pos
),
z AS (
  SELECT n.*, (coalesce(n.v, s.mean) - s.mean) / CASE WHEN sd.sd = 0 OR sd.sd IS NULL THEN 1 ELSE sd.sd END AS z
  FROM nc n JOIN st s USING (dataset, pos) JOIN sd USING (dataset, pos)
)""" + _per_line("list(z ORDER BY pos)", "z", "num_values")

MINMAX_SCALE_SQL = "WITH" + DTYPE_LINES_CTE + r""",
z AS (
  SELECT n.*, CASE WHEN s.mx = s.mn THEN CASE WHEN n.v IS NOT NULL THEN 0.0 END
                   ELSE (n.v - s.mn) / (s.mx - s.mn) END AS z
  FROM nc n JOIN st s USING (dataset, pos)
)""" + _per_line("list(z ORDER BY pos)", "z", "num_values")

CAST_FEATURES_SQL = "WITH" + DTYPE_LINES_CTE + _per_line(
    "list(CAST(v AS FLOAT) ORDER BY pos)", "nc", "num_values", elem="FLOAT")

_MODE_CTE = r""",
vc AS (SELECT dataset, pos, cell, count(*) AS c FROM cc WHERE split = 'train' AND cell IS NOT NULL GROUP BY ALL),
mo AS (SELECT dataset, pos, arg_min(cell, (-c, cell COLLATE "C")) AS fill FROM vc GROUP BY dataset, pos)"""

IMPUTE_MODE_SQL = "WITH" + DTYPE_LINES_CTE + _MODE_CTE + _per_line(
    "list(coalesce(cell, fill) ORDER BY pos)", "cc LEFT JOIN mo USING (dataset, pos)", "cats", elem="VARCHAR")

_VOCAB_CTE = r""",
vocab AS (
  SELECT dataset, pos, value,
         CAST(row_number() OVER (PARTITION BY dataset, pos ORDER BY value COLLATE "C") - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT dataset, pos, cell AS value FROM cc WHERE split = 'train' AND cell IS NOT NULL)
)"""

ONE_HOT_SQL = "WITH" + DTYPE_LINES_CTE + _VOCAB_CTE + r""",
nanv AS (
  SELECT c.dataset, c.pos, CAST((SELECT count(*) FROM vocab v WHERE v.dataset = c.dataset AND v.pos = c.pos) AS INTEGER) AS idx
  FROM (SELECT DISTINCT dataset, pos FROM cc WHERE split = 'train' AND cell IS NULL) c
)
SELECT c.dataset, c.split, c.row_no, c.pos,
       CASE WHEN c.cell IS NULL THEN n.idx ELSE v.idx END AS hot,
       CASE WHEN (CASE WHEN c.cell IS NULL THEN n.idx ELSE v.idx END) IS NOT NULL
            THEN c.feature || '_' || coalesce(c.cell, 'nan') END AS feature_name
FROM cc c LEFT JOIN vocab v ON v.dataset = c.dataset AND v.pos = c.pos AND v.value = c.cell
          LEFT JOIN nanv n ON n.dataset = c.dataset AND n.pos = c.pos"""

ASSEMBLE_FEATURES_SQL = "WITH" + DTYPE_LINES_CTE + _VOCAB_CTE + r""",
numl AS (SELECT dataset, split, row_no, list(v ORDER BY pos) AS vals FROM nc GROUP BY ALL),
catl AS (
  SELECT c.dataset, c.split, c.row_no,
         list(CASE WHEN c.cell = v.value THEN 1.0 ELSE 0.0 END ORDER BY c.pos, v.idx) AS vals
  FROM cc c JOIN vocab v ON v.dataset = c.dataset AND v.pos = c.pos GROUP BY ALL
)
SELECT l.dataset, l.split, l.row_no,
       list_concat(coalesce(n.vals, []::DOUBLE[]), coalesce(c.vals, []::DOUBLE[])) AS features
FROM lines l LEFT JOIN numl n USING (dataset, split, row_no) LEFT JOIN catl c USING (dataset, split, row_no)"""

PREPROCESS_FIT_APPLY_SQL = "WITH" + DTYPE_LINES_CTE + _MODE_CTE + r""",
fst AS (
  SELECT n.dataset, n.pos, avg(coalesce(n.v, s.med)) AS m, sqrt(var_pop(coalesce(n.v, s.med))) AS sd
  FROM nc n JOIN st s USING (dataset, pos) WHERE n.split = 'train' GROUP BY n.dataset, n.pos
),
numl AS (
  SELECT n.dataset, n.split, n.row_no,
         list((coalesce(n.v, s.med) - f.m) / CASE WHEN f.sd = 0 OR f.sd IS NULL THEN 1 ELSE f.sd END ORDER BY n.pos) AS vals
  FROM nc n JOIN st s USING (dataset, pos) JOIN fst f USING (dataset, pos) GROUP BY ALL
),
filled AS (SELECT c.*, coalesce(c.cell, m.fill) AS fcell FROM cc c LEFT JOIN mo m USING (dataset, pos)),
vocab AS (
  SELECT dataset, pos, value,
         row_number() OVER (PARTITION BY dataset, pos ORDER BY value COLLATE "C") - 1 AS idx
  FROM (SELECT DISTINCT dataset, pos, fcell AS value FROM filled WHERE split = 'train' AND fcell IS NOT NULL)
),
catl AS (
  SELECT c.dataset, c.split, c.row_no,
         list(CASE WHEN c.fcell = v.value THEN 1.0 ELSE 0.0 END ORDER BY c.pos, v.idx) AS vals
  FROM filled c JOIN vocab v ON v.dataset = c.dataset AND v.pos = c.pos GROUP BY ALL
)
SELECT l.dataset, l.split, l.row_no,
       list_concat(coalesce(n.vals, []::DOUBLE[]), coalesce(c.vals, []::DOUBLE[])) AS features
FROM lines l LEFT JOIN numl n USING (dataset, split, row_no) LEFT JOIN catl c USING (dataset, split, row_no)"""

VALUE_LINES_CTE = ROLES_BY_VALUE_CTE + _LINES_SQL

PREPROCESS_PER_SPLIT_SQL = "WITH" + VALUE_LINES_CTE + _per_line(
    "list(v ORDER BY pos)", "lcv", "features")

_CANON = ("CASE WHEN cell IS NULL THEN 'nan' WHEN v IS NOT NULL AND v = floor(v) AND abs(v) < 1e15 "
          "THEN CAST(CAST(v AS BIGINT) AS VARCHAR) ELSE cell END")

ALIGN_COLUMNS_SQL = "WITH" + VALUE_LINES_CTE + rf""",
names AS (
  SELECT r.dataset, s.split, r.feature AS name, 0 AS k, r.pos, false AS is_nan, '' AS value
  FROM roles_value r, (VALUES ('train'), ('test')) s(split) WHERE r.role = 'numeric'
  UNION
  SELECT l.dataset, l.split, r.feature || '_' || ({_CANON}), 1, l.pos, l.cell IS NULL, {_CANON}
  FROM lcv l JOIN roles_value r USING (dataset, pos) WHERE r.role = 'categorical'
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, split ORDER BY k, pos, is_nan, value COLLATE "C") - 1 AS i
  FROM names
),
lists AS (
  SELECT dataset, list(name ORDER BY i) FILTER (WHERE split = 'train') AS tl,
         list(name ORDER BY i) FILTER (WHERE split = 'test') AS sl
  FROM ordered GROUP BY dataset
),
u AS (
  SELECT dataset, name, bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test,
         min(i) FILTER (WHERE split = 'train') AS ti
  FROM ordered GROUP BY dataset, name
)
SELECT u.dataset, u.name, u.in_train, u.in_test,
       CAST(CASE WHEN coalesce(l.tl, []) = coalesce(l.sl, []) THEN u.ti
            ELSE row_number() OVER (PARTITION BY u.dataset ORDER BY u.name COLLATE "C") - 1 END AS INTEGER) AS position
FROM u JOIN lists l USING (dataset)"""
