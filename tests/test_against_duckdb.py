"""Each job against an independent DuckDB statement of the same result,
over the shared tables at a small scale and over the odd copy (nulls,
repeated rows and keys)."""

import datetime as dt
import math

import duckdb
import pytest

from tests.conftest import data_dir
from tradelake.oracles import STATEMENTS
from tradelake.plans import batch

TABLES = ("trade_rows", "trade_rows_legacy", "watch_symbols", "quality_rules")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(got, exp):
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in exp), key=_sort_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    got = getattr(batch, name)(spark, folder).collect()
    exp = con.sql(STATEMENTS[name]).fetchall()
    assert_same_rows(got, exp)
