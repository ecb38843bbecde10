"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed.

The tests compare Spark results against them. In a file, `{{name}}` expands to the query in
`name.sql`; an enclosing `WITH` clause can shadow a table to run that query on different input.
`{{name old=new}}` expands to the same query with every `{{old}}` replaced by `{{new}}`.
"""

import re
from importlib.resources import files


def get_reference_sql(name: str, **overrides: str) -> str:
    """Return the fully expanded SQL for `name`, which reads from views named after the input tables."""
    sql_file = files(__name__).joinpath(f"{overrides.get(name, name)}.sql")
    return expand_sql(sql_file.read_text(encoding="utf-8"), **overrides)


def expand_sql(statement: str, **overrides: str) -> str:
    """Recursively expand the statement's `{{name}}` placeholders into subqueries."""

    def expand_placeholder(match: re.Match) -> str:
        name, *pairs = match[1].split()
        return f"(\n{get_reference_sql(name, **overrides, **dict(pair.split('=') for pair in pairs))})"

    return re.sub(r"\{\{([\w =]+)\}\}", expand_placeholder, statement)
