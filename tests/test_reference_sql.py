"""Spark operators against independent DuckDB SQL over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from transitlake.operators.sql import available, reference_sql
from transitlake.plans import queries as Q


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return root, con


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, tables, name):
    root, con = tables
    got = getattr(Q, name)(spark, root)
    rel = con.sql(reference_sql(name))
    assert list(rel.columns) == got.columns
    assert _sorted(got.collect()) == _sorted(rel.fetchall())
