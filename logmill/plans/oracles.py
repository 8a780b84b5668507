"""Expected-result SQL (DuckDB dialect) stating what the named queries return.

Each ``sql/<query>.sql`` file computes a query's result directly from the input tables, registered as
views under their table names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has a statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
