"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
from collections import Counter

import duckdb

from manyfold.sources.competition import TABLES


def duck(folder: str):
    # Tables are loaded rather than viewed: filters pushed into the Parquet scan
    # mishandle NaN values in this DuckDB version.
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(records, columns, places):
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in records)


def spark_rows(df, columns, places=6):
    return rows_of([r.asDict() for r in df.collect()], columns, places)


def duck_rows(folder, sql, columns, places=6):
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(recs, columns, places)


def assert_same(df, folder, sql, places=6):
    columns = df.columns
    got = spark_rows(df, columns, places)
    want = duck_rows(folder, sql, columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}")
