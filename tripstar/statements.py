"""Reference DuckDB SQL that defines each query's expected result, used to test the Spark code.

Each statement is a file in the ``sql`` directory next to its query. A ``$name`` placeholder
references another statement.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL statement, inlining the statements it references as subqueries."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"no SQL statement is named {name!r}")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` in ``sql`` with the named statement, wrapped in parentheses."""
    return re.sub(r"\$([a-z]\w*)", lambda match: f"(\n{load_statement(match[1])})", sql)
