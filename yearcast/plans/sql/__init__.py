"""Reference SQL of the reports, written for DuckDB over the same input tables.

Each file states in plain SQL what one report returns; tests run it against the input
tables registered as views and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL for report `name`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
