"""Reference DuckDB SQL queries that the tests use to cross-check job results.

The queries favor simplicity over performance and share no code with the jobs. A query can include
another with a ``{{name}}`` placeholder; the included query can reference the outer query's CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")


def load_sql_definition(name: str) -> str:
    """Load a query by name and expand its includes. The query reads views named after the input tables."""
    for sql_dir in _SQL_DIRS:
        for path in sql_dir.rglob(f"{name}.sql"):
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)}}", lambda match: load_sql_definition(match[1]), template
            )
    raise KeyError(f"No SQL definition is named {name}")


def list_sql_definitions() -> list[str]:
    """List the jobs that have a SQL definition. Shared fragments live in a subdirectory and are excluded."""
    return sorted(path.stem for sql_dir in _SQL_DIRS for path in sql_dir.glob("*.sql"))
