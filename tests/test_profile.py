import duckdb
import pytest

from manyfold.operators import profile as p
from manyfold.sources.competition import Competition
from tests.oracle import assert_same, duck

CASES = [
    (p.column_profile, p.COLUMN_PROFILE_SQL),
    (p.constant_columns, p.CONSTANT_COLUMNS_SQL),
    (p.category_vocab, p.CATEGORY_VOCAB_SQL),
    (p.feature_screening, p.FEATURE_SCREENING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["folder", "odd_folder"])
def test_matches_sql(spark, request, data, query, sql):
    where = request.getfixturevalue(data)
    assert_same(query(spark, where), where, sql)


def test_approx_cardinality_within_bounds(spark, folder):
    got = {(r.dataset, r.split, r.pos): r.distinct_values
           for r in p.approx_category_cardinality(spark, folder).collect()}
    exact = {(r.dataset, r.split, r.pos): r.distinct_values
             for r in p.column_profile(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, true in exact.items():
        if true <= 100:
            assert got[k] == true, k
        else:
            assert abs(got[k] - true) <= 0.05 * true, k


def test_approx_quantiles_within_bounds(spark, folder):
    bins = 16
    edges = p.approx_quantiles_table(Competition(spark, folder), bins=bins).collect()
    values = {}
    for r in p._numeric_train_values(Competition(spark, folder)).collect():
        values.setdefault((r.dataset, r.pos), []).append(r.v)
    by_col = {}
    for r in edges:
        by_col.setdefault((r.dataset, r.pos), []).append((r.q, r.edge))
    assert set(by_col) == set(values)
    for key, qs in by_col.items():
        qs.sort()
        vs = values[key]
        n = len(vs)
        assert [q for q, _ in qs] == list(range(1, bins))
        assert all(a[1] <= b[1] for a, b in zip(qs, qs[1:]))
        for q, e in qs:
            assert e in vs
            assert sum(v < e for v in vs) <= q * n / bins + 0.01 * n + 1e-9
            assert sum(v <= e for v in vs) >= q * n / bins - 0.01 * n - 1e-9


def test_approx_median_within_bounds(spark, folder):
    import math
    values = {}
    for r in p._numeric_train_values(Competition(spark, folder)).collect():
        values.setdefault((r.dataset, r.pos), []).append(r.v)
    rows = p.impute_median_approx(spark, folder).collect()
    assert {(r.dataset, r.pos) for r in rows} == set(values)
    for r in rows:
        vs = values[(r.dataset, r.pos)]
        n = len(vs)
        assert r.n == n and r.fill in vs
        bound = n // 2 + math.ceil(0.01 * n)
        assert sum(v < r.fill for v in vs) <= bound
        assert sum(v > r.fill for v in vs) <= bound
