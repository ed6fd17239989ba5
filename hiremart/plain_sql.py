"""Reference SQL implementations that the tests compare query results against.

Each package has one file per table or query in its `sql` directory, written in the DuckDB dialect. A file
can select from another file by name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_files(*extra_roots: Path) -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_standalone_query(name: str, sql_by_name: Mapping[str, str]) -> str:
    """Build a single statement over the raw extracts, with all of its dependencies inlined as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = [
                table
                for table in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[current])
                if table in sql_by_name
            ]
            pending.extend(dependencies[current])
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
