"""Normalize missing-value placeholders to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nan_to_null(number: str) -> Column:
    """Cast to double and replace NaN with null. Spark sorts NaN above all numbers and propagates it in averages."""
    return expr(f"nanvl(double({number}), NULL)")


def missing_label_to_null(label: str) -> Column:
    """Replace exactly 'N/A' and the empty string with null. Other values, including 'Unknown', are unchanged."""
    return expr(f"CASE WHEN {label} NOT IN ('N/A', '') THEN {label} END")
