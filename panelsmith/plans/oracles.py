"""Reference SQL of the jobs whose result a plain SQL statement can state.

Each ``sql/NAME.sql`` file is a DuckDB statement over views named after the
input tables (prices, tickers, index_prices, range_catalog).  A first line
``-- include: a b`` prefixes the shared CTEs ``sql/_a.sql``, ``sql/_b.sql``.
The tests run both engines on the same tables and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


def oracle(name: str) -> str:
    """Full SQL text for job ``name`` with its shared CTEs expanded."""
    body = _read(f"{name}.sql")
    first, _, rest = body.partition("\n")
    if not first.startswith("-- include:"):
        return body
    parts = [_read(f"_{inc}.sql").strip() for inc in first.split(":", 1)[1].split()]
    rest = rest.lstrip()
    if rest.startswith(","):
        return "WITH " + ",\n".join(parts) + "\n" + rest
    if rest.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + rest[5:]
    return "WITH " + ",\n".join(parts) + "\n" + rest
