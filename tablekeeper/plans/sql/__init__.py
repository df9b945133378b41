"""Reference SQL (DuckDB dialect) stating what several reports and checks return.

Each file is named for what it computes and reads the tables as views under their own names. Tests run
these statements over small tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
