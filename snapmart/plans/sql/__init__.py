"""DuckDB statements that state what the warehouse jobs return.

Each ``<job>.sql`` file holds the final ``SELECT`` of one job; it reads the
common table expressions of ``warehouse_layers.sql`` (bronze, silver,
current_vehicles, the gold tables, star, batches and presence) or the input
tables directly. Tests run them in DuckDB over the same Parquet tables and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "warehouse_layers"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != PREFIX
    )


def statement(name: str) -> str:
    """The full statement for one job: the shared layers followed by its query.

    A job query that opens with its own ``WITH`` continues the shared list of
    common table expressions instead.
    """
    own = _read(name).lstrip()
    if own[:4].upper() == "WITH":
        return _read(PREFIX).rstrip() + "\n," + own[4:]
    return _read(PREFIX) + "\n" + own


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
