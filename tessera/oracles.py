"""Expected-result SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each statement lives in ``plans/sql/<job>.sql`` beside the job code and reads
the tables as views named after them.  Tests run the job and the statement
over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its expected result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
