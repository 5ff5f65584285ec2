"""Reference implementations of the jobs in plain DuckDB SQL, as an independent check on the Spark code.

``<name>.sql`` computes the result of the job with that name. It may select from the input tables and reference
other SQL files by name. A ``checked_*.sql`` selects raw records, which ``checked_records.template`` then cleans.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    entries = files(__package__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies, keyed by name in topological order."""
    sql_text = _read_sql_file(f"{name}.sql")
    if name.startswith("checked_"):
        sql_text = _read_sql_file("checked_records.template").replace(
            "$records", sql_text
        )
    ordered_steps = {}
    for dependency in sorted(
        set(_TABLE_REFERENCE_PATTERN.findall(sql_text)).intersection(names())
    ):
        ordered_steps |= resolve_sql_steps(dependency)
    return ordered_steps | {name: sql_text}


def build_sql_statement(name: str) -> str:
    """Build a self-contained query, with the steps from :func:`resolve_sql_steps` as common table expressions."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql_text})"
        for step, sql_text in resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(file_name: str) -> str:
    return files(__package__).joinpath(file_name).read_text(encoding="utf-8")
