"""Reference DuckDB SQL implementations that the tests compare job output against. Not optimized for scale.

Each statement is named after its job, is stored in the `sql` folder next to it, and references the
input tables by name. `{{name}}` inlines another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a job has a reference SQL statement."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a job's SQL, recursively expanding `{{name}}` placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
