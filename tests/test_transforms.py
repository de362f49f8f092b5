import time

import pytest

from manyfold.operators import transforms as t
from tests.oracle import assert_same

CASES = [
    (t.impute_mean, t.IMPUTE_MEAN_SQL),
    (t.impute_median, t.IMPUTE_MEDIAN_SQL),
    (t.standardize, t.STANDARDIZE_SQL),
    (t.minmax_scale, t.MINMAX_SCALE_SQL),
    (t.cast_features, t.CAST_FEATURES_SQL),
    (t.impute_mode, t.IMPUTE_MODE_SQL),
    (t.one_hot, t.ONE_HOT_SQL),
    (t.assemble_features, t.ASSEMBLE_FEATURES_SQL),
    (t.preprocess_fit_apply, t.PREPROCESS_FIT_APPLY_SQL),
    (t.preprocess_per_split, t.PREPROCESS_PER_SPLIT_SQL),
    (t.align_columns, t.ALIGN_COLUMNS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["folder", "odd_folder"])
def test_matches_sql(spark, request, data, query, sql):
    where = request.getfixturevalue(data)
    assert_same(query(spark, where), where, sql)


def test_wide_vocabularies_cost_no_more_than_their_width(spark):
    size = 2000
    lines = spark.createDataFrame([("d", i, [f"v{(i * k) % size}" if i else None for k in (1, 7, 9)]) for i in range(200)],
                                  "dataset string, row_no long, cells array<string>")
    positions = spark.createDataFrame([("d", p) for p in range(3)], "dataset string, pos int")
    values = sorted(f"v{i}" for i in range(size))
    vocab = spark.createDataFrame([("d", p, v, i) for p in range(3) for i, v in enumerate(values)], "dataset string, pos int, value string, idx int")
    start = time.monotonic()
    rows = t.onehot_block(lines, positions, vocab).collect()
    assert time.monotonic() - start < 30
    for r in rows:
        hot = [p * size + values.index(c) for p, c in enumerate(r.cells) if c is not None]
        assert len(r.cat_block) == 3 * size and [j for j, x in enumerate(r.cat_block) if x] == hot
