"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ("job_postings", "repositories", "survey_responses", "api_events",
                 "event_messages", "raw_pages", "survey_pay")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("null",)
    return ("v", v)


def _without_floats(row):
    return tuple(("f",) if isinstance(x, tuple) and x[:1] == ("f",) else x for x in row)


def normalized(rows) -> list[tuple]:
    """Rows sorted by their non-float values first, then by their floats."""
    norm = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: (repr(_without_floats(r)), repr(r)))


def _same(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple) and x[:1] == y[:1] == ("f",):
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y) and x[:1] != ("v",):
        return all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
