"""Reference SQL for the named queries, used to verify their results on a second engine.

Each package stores its statements in its ``sql`` directory. They use DuckDB's dialect and reference the
input tables by name. Two comment directives link them:

- ``-- uses: a, b`` declares the statements that this one depends on.
- ``-- reading: a as b`` substitutes the result of ``a`` for ``b`` in this statement and its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from plaintmart.functions.states import STATE_NAMES, STATE_REGIONS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READING_PATTERN = re.compile(r"^-- reading: (\w+) as (\w+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    state_values = ", ".join(
        f"('{code}', '{name}', '{STATE_REGIONS[code]}')"
        for code, name in STATE_NAMES.items()
    )
    return {
        "listed_states": f"SELECT * FROM (VALUES {state_values}) AS listed (code, name, region)",
        **{
            path.stem: path.read_text("utf-8")
            for path in Path(__file__).parent.glob("*/sql/*.sql")
        },
    }


def build_reference_sql(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes = {
        alias: build_reference_sql(source)
        for source, alias in _READING_PATTERN.findall(statements()[name])
    }

    def add_cte_with_dependencies(cte_name: str) -> None:
        sql = statements()[cte_name]
        if cte_name != name and _READING_PATTERN.search(sql):
            sql = build_reference_sql(cte_name)
        else:
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                if dependency not in ctes:
                    add_cte_with_dependencies(dependency)
        ctes[cte_name] = sql

    add_cte_with_dependencies(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
