import pytest

from manyfold.operators import roles as r
from tests.oracle import assert_same

CASES = [
    (r.infer_roles_by_dtype, r.INFER_ROLES_BY_DTYPE_SQL),
    (r.infer_roles_by_value, r.INFER_ROLES_BY_VALUE_SQL),
    (r.infer_roles_all_rows, r.INFER_ROLES_ALL_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["folder", "odd_folder"])
def test_matches_sql(spark, request, data, query, sql):
    where = request.getfixturevalue(data)
    assert_same(query(spark, where), where, sql)
