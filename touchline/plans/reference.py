"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<name>.sql`` file beside this module is one query's reference text. It
runs over the input tables registered as views under their own names; shared
definitions of the current metadata and positions come from
``archive_inputs.sql`` and are placed in front of the query's own text.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Complete SQL for one query: shared inputs, then the query's own text."""
    body = _text(name).strip().rstrip(";")
    return f"WITH {_text('archive_inputs').strip()}\nSELECT * FROM (\n{body}\n)"


def reference_queries() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if p.stem != "archive_inputs"}
