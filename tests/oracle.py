"""Compare a Spark report with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import salescope.plans
from salescope.sources.tables import TABLE_NAMES

PLANS_DIR = Path(salescope.plans.__file__).parent


def data_dir(name: str) -> str:
    """A folder of test tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def reference_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLE_NAMES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, location: str, ordered: bool = False) -> None:
    """Assert equal column names and equal rows (as a multiset, or in order if ``ordered``)."""
    con = duck(location)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    if ordered:
        mismatches = [(a, e) for a, e in zip(actual, expected) if _rows([a]) != _rows([e])]
        assert not mismatches, f"first mismatches: {mismatches[:3]}"
    else:
        a, e = _rows(actual), _rows(expected)
        assert a == e, f"only in spark: {list((a - e).items())[:3]}; only in duckdb: {list((e - a).items())[:3]}"
