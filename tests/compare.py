"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import Row


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with each table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    return v


def _key(t):
    return repr(t)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], context: str = ""):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a != b:
        sa, sb = set(map(_key, a)), set(map(_key, b))
        only_a = [x for x in a if _key(x) not in sb][:5]
        only_b = [x for x in b if _key(x) not in sa][:5]
        raise AssertionError(
            f"{context}: {len(a)} spark rows vs {len(b)} duckdb rows\n"
            f"only spark: {only_a}\nonly duckdb: {only_b}")


def assert_matches_sql(df, con, sql: str, context: str = ""):
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), context)
