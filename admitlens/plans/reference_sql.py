"""DuckDB statements that state what the SQL-expressible jobs return.

Each ``<job>.sql`` file beside the jobs holds the final SELECT of one job; it
may use the clean tables defined once in ``clean_tables.sql``.  They serve as
independent checks of the Spark jobs over the same landed tables, registered
as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "clean_tables"


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    return with_clean_tables((_HERE / f"{name}.sql").read_text(encoding="utf-8"))


def with_clean_tables(statement: str) -> str:
    """A DuckDB statement that can use the clean tables."""
    body = statement.strip().rstrip(";")
    prelude = (_HERE / f"{PRELUDE}.sql").read_text(encoding="utf-8").strip()
    if body.upper().startswith("WITH "):
        # The job defines its own CTEs: append them after the shared ones.
        return f"WITH {prelude},\n{body[5:]}"
    return f"WITH {prelude}\n{body}"
