"""Reference SQL (DuckDB dialect, tables registered as views under their names)
stating what some jobs return with their default parameters. Tests compare the
Spark jobs with these statements; they are written independently of the Spark
code, e.g. as conditional sums instead of signed legs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def figure_queries() -> dict[str, str]:
    """Statements for the figures of jobs whose output also holds free text: every
    column but ``message``."""
    return {p.stem: p.read_text() for p in sorted((_HERE / "figures").glob("*.sql"))}
