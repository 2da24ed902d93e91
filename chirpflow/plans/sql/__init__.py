"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each file is named after the job it restates and reads the tables as views
of the same names.  The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
