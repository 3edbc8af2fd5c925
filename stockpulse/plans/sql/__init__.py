"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` file computes the report of the same name directly from the
stored tables, registered as views under their table names. Tests compare the
Spark results with these statements on small data.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
