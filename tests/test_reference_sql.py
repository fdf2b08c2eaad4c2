"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from collistar import jobs
from collistar.oracle import ORACLE_SQL


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    want = Counter(tuple(normalise(x) for x in r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    got = Counter(tuple(normalise(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == want
