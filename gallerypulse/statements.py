"""Reference SQL statements for the jobs, in DuckDB's dialect.

Each statement is named after its job and stored in the adjacent `sql` directory. Statements are
written for clarity rather than scale, and the tests compare each job's output against them.
A `{{name}}` placeholder includes another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement and expand its references. It expects views named after the tables."""
    return expand_statement_refs(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_statement_refs(sql: str) -> str:
    """Replace each `{{name}}` with that statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
