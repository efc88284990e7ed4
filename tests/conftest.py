"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from codecensus.session import build_session
from codecensus.sources import schemas

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = list(schemas.TABLES)


def source(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duck(src: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of `src`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in filter(lambda name: os.path.exists(f"{src}/{name}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same_rows(df, con, sql: str):
    cols, got = rows_of(df)
    want_cols, want = sql_rows(con, sql)
    assert cols == want_cols, f"columns {cols} != {want_cols}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
