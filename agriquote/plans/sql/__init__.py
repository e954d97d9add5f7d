"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` reads the stored tables by name and computes the same
result as the job of that name; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
