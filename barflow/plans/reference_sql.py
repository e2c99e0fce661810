"""Reference SQL (DuckDB dialect) stating what jobs return, for checking them.

Each ``sql/<job>.sql`` reads views named after the input tables.  Jobs whose
result is approximate, open in order, or a side effect have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
