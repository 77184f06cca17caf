"""Ready-made analyses over the raw tables, one function per analysis.

Each analysis takes ``(spark, data_dir, **parameters)`` and returns a
DataFrame; ``data_dir`` holds the tables as ``<name>.parquet``.  Where an
analysis can also be stated as plain SQL, ``sql/<name>.sql`` holds that
statement (DuckDB dialect, tables as views under their own names); the test
suite runs it as an independent check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_statement(name: str) -> str:
    """The SQL statement that states what analysis ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def sql_statement_names() -> list[str]:
    """Names of the analyses that have a SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
