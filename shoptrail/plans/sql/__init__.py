"""Reference implementations of each query in plain DuckDB SQL over the same tables.

The statements favour obvious correctness over speed, and the tests compare the Spark queries
against them. A ``-- uses: a, b | c`` line declares other files in this package to include as CTEs;
``b | c`` defines the CTE ``c``, with ``b`` as its ``source`` table.
"""

from __future__ import annotations

import re
from importlib import resources


def has_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL statement with all its dependencies resolved."""
    return resolve_dependencies(
        resources.files(__name__).joinpath(f"{name}.sql").read_text()
    )


def resolve_dependencies(statement: str) -> str:
    """Prepend the dependencies declared in ``statement`` as CTEs."""
    directives = re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
    chains = [
        chain.split(" | ")
        for directive in directives
        for chain in directive.split(", ")
    ]
    return _with_ctes(
        {names[-1]: _chain_statements(names) for names in chains}, statement
    )


def _chain_statements(names: list[str]) -> str:
    *upstream, last = names
    return _with_ctes(
        {"source": _chain_statements(upstream)} if upstream else {}, load_sql(last)
    )


def _with_ctes(ctes: dict[str, str], statement: str) -> str:
    definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement
