"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is one query over the raw tables registered as
views under their own names (``film_rows``, ``similarity_requests``, ...).
A first line ``-- uses: a b`` names shared building blocks (``films.sql``,
``occurrences.sql``, ``features.sql``, ``scores.sql``) that ``text`` prepends as CTEs, in that
order.  The test suite runs these in DuckDB and compares with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BLOCKS = ["films", "occurrences", "features", "scores"]


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have an expected-result SQL file (building blocks excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _BLOCKS)


def text(name: str) -> str:
    """Self-contained DuckDB SQL for ``name`` with its building blocks inlined."""
    body = _raw(name)
    first = body.splitlines()[0] if body else ""
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = first.split(":", 1)[1].split()
    ctes = [f"{block} AS (\n{_raw(block)}\n)" for block in _BLOCKS if block in uses]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"
