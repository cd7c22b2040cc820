"""Jobs over the odd tables (nulls, repeated rows and keys) against their SQL in DuckDB."""

import glob
import math
import os

import duckdb
import pytest

from tessera.plans import  searches


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{odd}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def test_box_scan_equals_box_search(spark, odd):
    assert sorted(searches.box_scan(spark, odd).collect()) == sorted(searches.box_search(spark, odd).collect())
