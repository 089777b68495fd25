"""What the exact queries compute, stated once more as plain DuckDB SQL that the tests compare them with.

Each statement lies in the ``sql`` folder of its query's package. It favours the obvious over the efficient, and
reads a dataset's tables as views under their names.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """The complete statement for the query ``name`` of ``kithgraph.<package>.queries``."""
    terms = (
        files("kithgraph.sources")
        .joinpath("sql/shared_terms.sql")
        .read_text(encoding="utf-8")
    )
    query = (
        files(f"kithgraph.{package}")
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return f"{terms}SELECT * FROM (\n{query})"


def has_sql_definition(package: str, name: str) -> bool:
    return files(f"kithgraph.{package}").joinpath(f"sql/{name}.sql").is_file()
