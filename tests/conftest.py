"""Shared fixtures: a local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time
from collections import Counter

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from fleetmart.session import local_session

    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(records, columns):
    return Counter(tuple(normalise(r[c]) for c in columns) for r in records)


def duck_rows(sql: str, folder: str, columns: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("instaladores", "ref_marcas", "associados", "base_frota", "arquivos_csv"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    return [dict(zip(names, r)) for r in rel.fetchall()]


def assert_same_frames(df, other, ignore: tuple[str, ...] = ("processed_at",)):
    """Both DataFrames hold the same multiset of rows (order ignored)."""
    columns = [c for c in df.columns if c not in ignore]
    got, want = (rows_of([r.asDict() for r in frame.collect()], columns) for frame in (df, other))
    assert want and got == want


def assert_same_rows(df, sql: str, folder: str, ignore: tuple[str, ...] = ("processed_at",)):
    """The Spark result and the SQL result hold the same multiset of rows (order ignored)."""
    columns = [c for c in df.columns if c not in ignore]
    expected = duck_rows(sql, folder, columns)
    assert expected, "check query returned no rows"
    assert set(columns) <= set(expected[0].keys()), (columns, list(expected[0].keys()))
    got = rows_of([r.asDict() for r in df.collect()], columns)
    want = rows_of(expected, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
