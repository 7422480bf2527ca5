"""Reference DuckDB queries that define the expected output of the jobs. They are not designed to scale.

Each query is a .sql file next to the code it specifies, named after its result. It can read the raw tables and
the results of other queries, which it declares as dependencies on its first line: `-- uses: a, b`.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_read_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies included as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        first_line = _read_sql_files()[query_name].partition("\n")[0]
        dependencies[query_name] = (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        pending += [
            dependency
            for dependency in dependencies[query_name]
            if dependency not in dependencies
        ]
    ctes = (
        f"{query_name} AS MATERIALIZED (\n{_read_sql_files()[query_name]})"
        for query_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
