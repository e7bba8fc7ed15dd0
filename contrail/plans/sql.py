"""SQL statements, one ``<query>.sql`` file beside the plans, that state
exactly what a query returns. They run on DuckDB (or any engine with the
same functions) over views named after the tables, and serve as an
independent check of the Spark plans."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
