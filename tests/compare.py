"""Order-insensitive comparison of query results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_connection(folder: str,
                    tables=("song_info", "artist_terms", "song_lines", "term_lines")):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", x) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(rel):
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_rows(a, b, rel_tol=1e-9):
    """True when a and b hold the same rows in any order (floats near-equal)."""
    if len(a) != len(b):
        return False
    a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True
