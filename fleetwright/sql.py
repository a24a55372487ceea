"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each statement is stored in the ``sql`` directory next to the corresponding Spark code, reads the feeds
as views of the same name, and can include another statement with ``{{statement_name}}``.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement called ``name`` exists."""
    return name in _FILES


def load_sql(name: str) -> str:
    """Load the SQL statement called ``name``, recursively expanding its includes."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
