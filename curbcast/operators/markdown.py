"""Render short monthly Markdown reports from small summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, lit

from curbcast.columns import MONTH
from curbcast.operators.evaluation import format_metrics


@dataclass(frozen=True)
class ReportSection:
    """A titled report table, ordered by ``rank``. ``rows`` must have a bounded row count per month."""

    title: str
    rows: DataFrame
    columns: Sequence[str]
    rank: str = "1"


def render_monthly_reports(title: str, sections: Sequence[ReportSection]) -> DataFrame:
    """Render one report per month into the ``text`` column, omitting sections with no rows that month."""
    lines = reduce(
        DataFrame.union,
        (
            _render_section_lines(section_index, section)
            for section_index, section in enumerate(sections)
        ),
    )
    body = expr(
        r"array_join(sort_array(collect_list(struct(section, position, line))).line, '\n')"
    )
    return lines.groupBy(MONTH).agg(
        format_string("# %s (%s)\n%s", lit(title), MONTH, body).alias("text")
    )


def _render_section_lines(section_index: int, section: ReportSection) -> DataFrame:
    heading = f"\n## {section.title}\n\n| {' | '.join(section.columns)} |\n|{'---|' * len(section.columns)}\n"
    cells_sql = ", ".join(
        rf"coalesce(replace(translate(string({col_name}), '\r\n', '  '), '|', r'\|'), '')"
        for col_name in section.columns
    )
    return (
        format_metrics(
            section.rows.selectExpr(
                MONTH, f"{section.rank} AS position", *section.columns
            )
        )
        .withColumn("heading", lit(heading))
        .selectExpr(
            MONTH,
            f"{section_index} AS section",
            "position",
            f"concat(if(position = 1, heading, ''), '| ', concat_ws(' | ', {cells_sql}), ' |') AS line",
        )
    )
