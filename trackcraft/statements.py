"""Plain SQL statements of what some jobs return, for DuckDB over the same tables.

Each ``sql/<job>.sql`` file states one job's result in the naive form (theta
joins, global windows), so that it checks the scalable DataFrame plans
independently.  Tables are referenced by name: ``gps_points``, ``gpx_files``,
``fit_records``; the session time zone must be UTC.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


JOB_SQL: dict[str, str] = load_sql()
