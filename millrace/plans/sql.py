"""Reference SQL, in the DuckDB dialect, defining the expected results of the built-in queries.

The SQL is written for clarity rather than scale. The tests compare each query against it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    """Return whether ``name.sql`` exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and expand its includes."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` in ``statement`` with that file's SQL as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", statement)
