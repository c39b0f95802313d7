"""Safely quote identifiers and literals for Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable


def ident(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def idents(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(ident, names))


def string(value: str) -> str:
    """Build a string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    return (
        "'"
        + re.sub(r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", value)
        + "'"
    )


def strings(values: Iterable[str]) -> str:
    """Build a string array literal, which may be empty."""
    return f"CAST(array({', '.join(map(string, values))}) AS ARRAY<STRING>)"


def double(value: float) -> str:
    """Build a double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row."""
    return "(" + (" + ".join(f"if({c}, 1, 0)" for c in conditions) or "0") + ")"
