"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math

import duckdb

TABLES = ("raw_ohlc", "kline_pages", "tracked_series", "backfill_requests")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float) and math.isnan(value):
        return (2, "")
    return (1, value)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, key: list[str], tol: float = 1e-9,
                     ordered: bool = False) -> None:
    """Assert the DataFrame holds exactly the statement's rows (columns by name)."""
    cols, expected = duck_rows(data_dir, sql)
    names = df.columns
    missing = [c for c in names if c not in cols]
    assert not missing, f"reference lacks columns {missing}"
    idx = [cols.index(c) for c in names]
    expected = [tuple(r[i] for i in idx) for r in expected]
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        kpos = [names.index(k) for k in key]
        actual.sort(key=lambda r: [_key(r[i]) for i in kpos])
        expected.sort(key=lambda r: [_key(r[i]) for i in kpos])
    for a, e in zip(actual, expected):
        for n, x, y in zip(names, a, e):
            assert _same(x, y, tol), f"column {n}: {x!r} != {y!r} in {a} vs {e}"
