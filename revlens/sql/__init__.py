"""DuckDB SQL that states what several reports return, over views named after the
input tables. Tests compare each report with its SQL."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, one ``<name>.sql`` file per report."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
