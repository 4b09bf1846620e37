"""Reference SQL definitions of the plans, in DuckDB's dialect.

The queries favour clarity over speed, and the tests compare each plan against its definition.
In a SQL file, a `{name}` placeholder expands to that definition as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

from feedtally.vocabulary import COLLECTIONS, STANDARD_LABELS, STOPWORDS

_SQL_DIR = files(__package__) / "sql"

_INLINE_TABLES = {
    "collections": ("name", [(name,) for name in COLLECTIONS.values()]),
    "stopwords": ("word", [(word,) for word in STOPWORDS]),
    "standard_labels": (
        "dimension, code, label",
        [
            (name, *row)
            for name, labels in STANDARD_LABELS.items()
            for row in labels.items()
        ],
    ),
}


def has_definition(name: str) -> bool:
    """Return whether the named plan has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load a definition as a self-contained query over views named after the archive's tables."""
    if name in _INLINE_TABLES:
        columns, rows = _INLINE_TABLES[name]
        values = ", ".join("('" + "', '".join(row) + "')" for row in rows)
        return f"SELECT * FROM (VALUES {values}) AS listed({columns})"
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_definition(match[1])}\n)", template
    )
