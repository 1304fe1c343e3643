"""Schema validation and type coercion for input tables whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from curbcast.exceptions import MissingColumnError
from curbcast.functions.clock import parse_time
from curbcast.functions.expressions import quoted


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with an error listing every missing column."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name not in available_columns]
    if missing_columns:
        raise MissingColumnError(
            f"required columns are absent: {', '.join(missing_columns)}; found: {', '.join(df.columns)}"
        )
    return df


def resolve_column_name(df: DataFrame, role: str, candidates: Sequence[str]) -> str:
    """Return the first name in ``candidates`` that is a column of ``df``."""
    available_columns = {name.lower() for name in df.columns}
    resolved_name = next(
        (name for name in candidates if name in available_columns), None
    )
    if resolved_name is None:
        raise MissingColumnError(
            f"no {role} column; accepted names: {', '.join(candidates)}"
        )
    return resolved_name


def coerce_timestamps(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Convert ``columns`` to ``TIMESTAMP_NTZ``.

    Unparseable strings become null, or fail the job if ``strict``. Nulls and empty strings are
    treated as missing values and never fail.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    conversions = {}
    for name in columns:
        column, dtype = quoted(name), dtypes[name.lower()]
        if dtype == "string" and strict:
            parse_error = expr(
                f"if({column} != '', raise_error('unreadable time: ' || left({column}, 80)), NULL)"
            )
            conversions[name] = coalesce(parse_time(column), parse_error)
        elif dtype == "string":
            conversions[name] = parse_time(column)
        elif dtype != "timestamp_ntz":
            conversions[name] = col(column).cast("timestamp_ntz")
    return df.withColumns(conversions) if conversions else df
