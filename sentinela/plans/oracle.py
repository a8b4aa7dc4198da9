"""Reference SQL of the queries whose result SQL can state.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their table names, with the default
parameters of the matching job. Tests run the SQL and compare its rows with
the job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every SQL file shipped with the package."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
