"""Reference DuckDB SQL for queries whose full result can be expressed in plain SQL.

The statements in `sql/` define the expected results that the queries are tested against, and are
not designed to scale. `{{name}}` in a statement includes the file of that name from `sql/` or
`sql/parts/`, and `{{name text}}` also substitutes `text` for that file's `$1`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained SQL by query name. The SQL expects views named after the input tables."""
    return {path.stem: render_sql(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))}


def render_sql(name: str, argument: str = "") -> str:
    """Render the named SQL statement or fragment, expanding its includes recursively."""
    sql = (
        next(_SQL_DIR.rglob(f"{name}.sql"))
        .read_text(encoding="utf-8")
        .replace("$1", argument)
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_sql(*match.groups())})", sql.strip()
    )
