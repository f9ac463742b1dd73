"""DuckDB reference queries for the jobs, written for clarity rather than for scale.

Each file is one SELECT over the input tables. A `-- uses: a, b` line makes `a.sql` and `b.sql`
available as CTEs named `a` and `b`.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _query_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _query_steps(name: str) -> dict[str, str]:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _query_steps(dependency)
    return ctes | {name: sql}
