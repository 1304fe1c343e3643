"""Helpers for building SQL expressions: quoted identifiers, literals and aliased columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | datetime | list[int] | list[float] | None) -> str:
    """Render a SQL literal. A ``datetime`` becomes TIMESTAMP_NTZ, whereas ``lit`` would apply the system time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, list):
        # A single string that is constant-folded into an array parses much faster than hundreds of numeric literals.
        element_type = "DOUBLE" if isinstance(value[0], float) else "BIGINT"
        return (
            f"CAST(split('{','.join(map(repr, value))}', ',') AS ARRAY<{element_type}>)"
        )
    return f"double('{value!r}')" if isinstance(value, float) else f"{value:d}L"


def named(**expressions: str | Column) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``named(n="count(*)", mae="avg(abs_err)")``."""
    return [
        (
            expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]
