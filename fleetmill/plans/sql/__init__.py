"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the raw tables.

These statements use pairwise joins and unbounded windows freely, so they are only suitable for small datasets. In a
SQL file, ``{{name}}`` expands to another statement, and ``{{name column}}`` expands to the expression in
``expressions/name.sql`` applied to a column.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: ([\w.]+))?\}\}")


def list_statement_names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded."""
    return _expand_placeholders(
        _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _expand_placeholders(template: str) -> str:
    def expand_match(match: re.Match) -> str:
        name, column = match.groups()
        if column is None:
            return f"({load_statement(name)})"
        expression = _SQL_DIR.joinpath("expressions", f"{name}.sql").read_text(
            encoding="utf-8"
        )
        return f"({_expand_placeholders(expression.replace('$cell', column))})"

    return _PLACEHOLDER.sub(expand_match, template)
