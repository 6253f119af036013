"""DuckDB SQL stating what queries return, one ``plans/sql/<query>.sql`` file per query.

Each statement reads the tables as views named after them.  The SQL is an independent,
single-machine statement of a query's result, used to test the distributed Spark plans."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
