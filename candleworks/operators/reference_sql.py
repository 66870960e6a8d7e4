"""DuckDB statements that state what a query returns, for testing the engine.

Each ``sql/<name>.sql`` file holds one SELECT over the landed tables
(``raw_ohlc``, ``kline_pages``, ``tracked_series``, ``backfill_requests``).
A first line ``-- requires: a, b`` names helper statements that are
prepended as common table expressions, in that order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _find(name: str, extra_dirs: tuple[Path, ...]) -> Path:
    for d in (*extra_dirs, SQL_DIR):
        p = Path(d) / f"{name}.sql"
        if p.exists():
            return p
    raise FileNotFoundError(f"no statement named {name!r}")


def _read(name: str, extra_dirs: tuple[Path, ...] = ()) -> tuple[list[str], str]:
    text = _find(name, extra_dirs).read_text()
    deps: list[str] = []
    body_lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- requires:"):
            deps = [d.strip() for d in stripped.split(":", 1)[1].split(",") if d.strip()]
        elif stripped.startswith("--"):
            continue
        else:
            body_lines.append(line)
    return deps, "\n".join(body_lines).strip()


def reference_sql(name: str, *extra_dirs: Path | str) -> str:
    """The full statement for ``name`` with its helpers inlined.

    ``extra_dirs`` are searched before the library's own statements.
    """
    dirs = tuple(Path(d) for d in extra_dirs)
    deps, body = _read(name, dirs)
    if not deps:
        return body
    ctes = [f"{d} AS (\n{_read(d, dirs)[1]}\n)" for d in deps]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    """Names of every statement file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
