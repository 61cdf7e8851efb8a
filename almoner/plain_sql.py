"""Reference implementations of the jobs' exact results in plain DuckDB SQL.

The queries favour clarity over speed, so they are an independent check of the Spark plans. They
read the input tables by name. A query that depends on others declares them in a line
``-- uses: first, second``.
"""

import re
from importlib import resources

SQL_FOLDERS = ("plans/sql", "streaming/sql")


def build_query(name: str) -> str:
    """Build the complete query for ``name``, with its dependencies as common table expressions."""
    queries = _resolve_dependencies(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of ``name`` and its transitive dependencies, keyed by name in topological order."""
    files = [
        resources.files(__package__).joinpath(f"{folder}/{name}.sql")
        for folder in SQL_FOLDERS
    ]
    sql_texts = [file.read_text(encoding="utf-8") for file in files if file.is_file()]
    if not sql_texts:
        raise KeyError(f"no SQL states {name}")
    queries: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql_texts[0], re.MULTILINE):
        for dependency in line.split(", "):
            queries |= _resolve_dependencies(dependency)
    return queries | {name: sql_texts[0]}
