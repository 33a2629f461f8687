"""Reference SQL statements that define each job's expected output, in DuckDB's dialect.

Each is named after its job and stored in an adjacent ``sql`` directory. They favour clarity over
speed, read the input tables as views, and provide the expected results for the tests.
A statement includes another with ``{{name}}``, or ``{{name argument}}`` to substitute its ``$1``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def render_statement(name: str, argument: str = "") -> str:
    """Return a named statement's SQL with ``$1`` substituted and includes expanded."""
    return expand_includes(
        statement_files()[name].read_text("utf-8").replace("$1", argument)
    )


def expand_includes(sql: str) -> str:
    """Recursively expand each include in ``sql`` into a parenthesized subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(*match.groups())})", sql
    )
