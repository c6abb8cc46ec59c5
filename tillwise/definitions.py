"""Reference SQL definitions of the queries.

Each `<query>.sql` is stored next to the query's implementation. The statements use DuckDB's dialect
and favour clarity over scalability; the tests compare every Spark query with its reference SQL.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL by query name. Each statement reads views named after the raw tables."""
    return {
        path.stem: with_clean_data(path.read_text(encoding="utf-8"))
        for path in sorted(PACKAGE_DIR.glob("*/*.sql"))
    }


def with_clean_data(statement: str) -> str:
    """Wrap a statement so that it can reference the tables defined in `clean_data.sql`."""
    return f"{(PACKAGE_DIR / 'clean_data.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
