"""Expected-result SQL (DuckDB dialect) stating what catalogue jobs return.

Each ``<name>.sql`` file computes, over views named after the tables
(``museum_objects``, ``curated_objects``, ``object_arrivals``), the rows that the
job of the same name returns. Blank tests use DuckDB's own ``trim``, which strips
every Unicode space separator, so the SQL checks the Spark predicate independently.
Rankings break ties by key, as the jobs do.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the stored statements."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    """The statement stored as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
