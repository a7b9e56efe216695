"""Expressions that explode one row into multiple rows."""

from __future__ import annotations

from collections.abc import Mapping


def explode_rows_sql(*rows: Mapping[str, str]) -> str:
    """Build SQL that emits one row per mapping of column names to SQL expressions.

    All mappings must have the same columns. Unlike a union of selects, this scans the input once.
    """
    names = list(rows[0])
    values = ", ".join(row[name] for row in rows for name in names)
    return f"stack({len(rows)}, {values}) AS ({', '.join(names)})"
