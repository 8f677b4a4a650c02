"""DuckDB reference SQL for queries whose result SQL can state.

Each query is the shared prelude ``sql/entries.sql`` (editions dimension,
cleaned and keyed records, cohort and window) followed by ``sql/<name>.sql``.
The statements expect views ``edition_files`` and ``list_rows``; tests run
them next to the Spark plans as an independent second implementation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "entries"


def query(name: str) -> str:
    """Full SQL text of the reference query ``name``."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in names()}
