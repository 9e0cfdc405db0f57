"""DuckDB reference queries that the tests compare with the output of the built-in pipelines.

The queries are deliberately naive: windows over entire keys, all-pairs joins, recursion. They
expect the input tables as views. A file's ``-- uses:`` line lists the other files it depends on,
each included as a CTE under its own name or the alias that follows ``as``.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_reference_queries() -> list[str]:
    """Return the names of all queries, including shared ones not tied to a pipeline."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_reference_sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        sql = files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or query_name, f"{alias or query_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
