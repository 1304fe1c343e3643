"""Remove boilerplate lines based on their frequency within a site, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from curbcast.llm.runtime import (
    prepare_lookup_table,
    row_key,
    materialize,
    left_join_as_struct,
)

_TRIM_CHARS = " \t\r"


def url_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if the URL is null or malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise a small host would lose all its
    content. Lines are compared after trimming spaces, tabs and carriage returns, counted once per page,
    and removed wherever they occur on that host. Returns every row, with ``lines_removed`` added.

    Blank lines and lines at exactly the ratio are kept. Null and empty texts are returned unchanged but
    count as pages, as do duplicate rows. Rows with a null host are treated as one site. A page containing
    only boilerplate is kept with an empty text. Empty input produces empty output.

    Only line hashes are counted, with map-side partial aggregation, so neither a large host nor a very
    common line causes partition skew. Texts of any length are rewritten in linear time.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must lie between 0 and 1")
    host = col(host) if isinstance(host, str) else host
    key = row_key(xxhash64(host))
    lines = split("text", "\n")
    pages = materialize(
        docs.select(
            key.alias("key"),
            xxhash64(host).alias("site"),
            transform(lines, _line_hash).alias("lines"),
        ),
        "page-lines",
    )
    lines_to_drop = (
        pages.select("key", "site", posexplode("lines").alias("position", "line"))
        .join(
            _find_boilerplate_lines(pages, max_ratio, min_pages),
            ["site", "line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )
    joined, lookup_col = left_join_as_struct(
        docs,
        prepare_lookup_table(lines_to_drop, "dropped-lines", 4 * size("positions")),
        key,
    )
    positions = col(lookup_col)["positions"]
    return joined.withColumns(
        {
            "text": when(positions.isNull(), col("text")).otherwise(
                _remove_lines_at(lines, positions)
            ),
            "lines_removed": coalesce(array_size(positions), lit(0)),
        }
    ).drop(lookup_col)


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = (
        pages.groupBy("site")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_pages)
    )
    frequent_lines = (
        pages.select("site", explode(array_distinct("lines")).alias("line"))
        .filter(col("line").isNotNull())
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .join(prepare_lookup_table(site_totals, "site-totals"), "site")
        .filter(col("pages") / col("total") > max_ratio)
    )
    return prepare_lookup_table(frequent_lines.select("site", "line"), "boilerplate")


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(line_array) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda position: line_array[position]), "\n"
        )

    # Bind the lines to a lambda variable so that the text is split once instead of once per line.
    return transform(array(lines), join_remaining_lines)[0]
