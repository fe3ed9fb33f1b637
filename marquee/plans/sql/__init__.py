"""Reference definitions in plain SQL (DuckDB dialect) over the raw tables.

Each ``<query>.sql`` states what a job returns in the most direct form, with
the raw tables registered as views under their own names. Tests run them in
DuckDB and compare the multiset of rows with the Spark job, which computes
the same result by a different, scalable plan.
"""

from __future__ import annotations

from importlib import resources


SHARED = "_warehouse.sql"


def reference_sql(name: str) -> str:
    """The definition of a job, with the warehouse tables in front where its first line asks for them."""
    folder = resources.files(__name__)
    text = folder.joinpath(f"{name}.sql").read_text()
    return folder.joinpath(SHARED).read_text() + text if SHARED in text.partition("\n")[0] else text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and p.name != SHARED)
