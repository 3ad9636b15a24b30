"""Reference SQL for the jobs, used by the tests to verify the Spark results.

Each statement is DuckDB SQL that refers to the input tables by name. A ``${name}`` placeholder
expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def statement_names() -> list[str]:
    return list(_SQL_FILES)


def render_statement(name: str) -> str:
    """Return the named SQL statement with all placeholders recursively expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
