"""DuckDB SQL equivalents of the jobs and reports.

Each statement lives in the ``sql`` directory of its job's package and references the landing tables by
name. A ``{{name}}`` placeholder includes the statement in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_equivalent_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the named statement."""
    return re.sub(
        r"\{\{(\w+)}}", lambda match: load_equivalent_sql(match[1]), statement
    )
