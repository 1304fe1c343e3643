"""Parse lines of draft CSV files into typed zone lookup rows.

Spark's CSV reader silently repairs unclosed and misplaced quotes. Malformed drafts must be rejected
instead, so each line is validated against a strict regex for a four-field record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbcast.columns import ZONE_LABEL_COLUMNS, ZONE
from curbcast.functions.missing import missing_label_to_null

FIELDS = (ZONE, *ZONE_LABEL_COLUMNS)

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(FIELDS)) + r"\z"
_HEADER_PATTERN = r'(?i)\A("?)locationid\1(,|\z)'
_LEADING_ID_PATTERN = r'\A("?)[0-9]{1,18}\1,'


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, and add ``status`` and the four typed fields to the rest.

    The status is 'bad_fields' for malformed quoting or a wrong field count, 'bad_id' if the id is
    not 1 to 18 digits, and 'ok' otherwise. The fields are null unless the status is 'ok'.
    """
    status_sql = f"""CASE
        WHEN line_text NOT RLIKE r'{_RECORD_PATTERN}' THEN 'bad_fields'
        WHEN line_text NOT RLIKE r'{_LEADING_ID_PATTERN}' THEN 'bad_id'
        ELSE 'ok' END AS status"""
    raw_fields = [
        f"CASE WHEN status = 'ok' THEN regexp_extract(line_text, r'{_RECORD_PATTERN}', {group}) END AS {name}"
        for group, name in enumerate(FIELDS, start=1)
    ]
    return (
        lines.filter(f"line_text != '' AND line_text NOT RLIKE r'{_HEADER_PATTERN}'")
        .selectExpr("*", status_sql)
        .selectExpr("*", *raw_fields)
        .selectExpr(
            *lines.columns,
            "status",
            f"bigint({_unquote_sql(ZONE)}) AS {ZONE}",
            *(f"{_unquote_sql(label)} AS {label}" for label in ZONE_LABEL_COLUMNS),
        )
        .withColumns(
            {label: missing_label_to_null(label) for label in ZONE_LABEL_COLUMNS}
        )
    )


def _unquote_sql(field: str) -> str:
    unquoted_sql = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted_sql}, {field})"""
