"""DuckDB SQL stating what a query returns, one ``NAME.sql`` file per query.

Each file reads the input tables as views named after them (messages,
categories, daily, cities, census, inbox, noun_lexicon, noun_exceptions). The
tests compare every query that has a file with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
