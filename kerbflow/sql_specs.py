"""Reference queries, in DuckDB SQL, that specify each job's expected output.

Each ``.sql`` file is stored next to the code it specifies and is named after its result. It
reads the stored tables as views and may reference any other spec by name. The queries are
written for clarity on small datasets; the tests compare the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build the query for the named spec, including its dependencies as CTEs."""
    ctes = [
        f"{spec} AS (\n{_load_statements()[spec]})"
        for spec in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"(?:FROM|JOIN) (\w+)", _load_statements()[name])
    deps = [
        dep
        for table in table_refs
        if has_spec(table)
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*deps, name]))
