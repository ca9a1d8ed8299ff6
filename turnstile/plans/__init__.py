"""The venue's queries as DataFrame plans.

Functions here take DataFrames and return lazy DataFrames; only
``turnstile.jobs`` reads storage.  Files ending in ``.sql`` beside a module
state, in DuckDB's dialect over the raw tables, what the query of the same
name returns; the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
