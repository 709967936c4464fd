"""Independent SQL statements (DuckDB dialect) stating what a report returns.

Each file is named after the report it checks and reads the store tables
as views under their own names, with the report's default parameters.
They serve as executable specifications in the test suite.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str | None:
    """The SQL text for report `name`, or None if it has none."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def names() -> list[str]:
    """Reports that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
