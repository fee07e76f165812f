"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the job it checks and reads the dataset's tables as
views of the same names.  Tests run it beside the Spark job and compare rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
