"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each file is named for the query it checks and reads the input tables as
views of the same names. The tests run it in DuckDB and compare with the
Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
