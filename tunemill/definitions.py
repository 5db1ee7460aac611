"""Reference SQL definitions of the queries, in DuckDB's dialect.

The statements are stored in the ``sql`` directory next to each package's queries. They are written
for clarity rather than scale, and the tests compare the Spark results against them. ``{{name}}``
expands to another statement as a subquery, or to one of the constants in ``functions/sql``.
"""

from __future__ import annotations

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. File scans, estimates and models do not."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load a query as self-contained SQL over the input tables, expanding all placeholders."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])}\n)", sql
    )
