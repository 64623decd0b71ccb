"""Test data folders, DuckDB views and row comparison for the tests."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in ("movies", "ratings", "movie_lines", "rating_lines", "releases", "activity"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows):
    a = normalized(spark_rows)
    b = normalized(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the SQL statement"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
