"""Shared fixtures: a local Spark session and DuckDB comparisons.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 feed
folders.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from sparkdw.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The feed folder the oracle comparisons run on."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(sql: str, feed_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(feed_dir):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{feed_dir}/{f}')"
            )
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, feed_dir: str, ignore=()):
    """The DataFrame and the DuckDB query give the same multiset of rows."""
    got = rows_of(df)
    want, names = duck_rows(sql, feed_dir)
    assert list(df.columns) == names, (df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    g = collections.Counter(tuple(_norm(r[i]) for i in keep) for r in got)
    w = collections.Counter(tuple(_norm(r[i]) for i in keep) for r in want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} n={len(got)}/{len(want)}"
