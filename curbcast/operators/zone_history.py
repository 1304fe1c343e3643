"""Zone label history as a slowly changing dimension (SCD Type 2), with as-of joins against it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbcast.columns import HOUR, ZONE_LABEL_COLUMNS, ZONE, ZONE_HOUR_KEYS
from curbcast.execution import repartition_by_row_count
from curbcast.functions.clock import hour_from_number, hour_number
from curbcast.functions.expressions import named

_VERSION_COLUMNS = (
    *ZONE_LABEL_COLUMNS,
    "source",
    "revision_id",
    "valid_from",
    "valid_to",
)


def build_zone_versions(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per zone and version, valid over ``[valid_from, valid_to)``; null means unbounded.

    A zone's row in ``zones`` is valid until its first revision. Among revisions published at the
    same time, the highest id wins. The next version is looked up within the same hour first, and
    only each hour's earliest ``valid_from`` enters the per-zone window, so a zone with many
    revisions is never sorted in a single task.
    """
    labels_sql = ", ".join(ZONE_LABEL_COLUMNS)
    initial_versions = zones.selectExpr(ZONE, *ZONE_LABEL_COLUMNS, "'lookup' AS source")
    versions = (
        revisions.groupBy(ZONE, *named(valid_from="published_at"))
        .agg(*named(latest=f"max(struct(revision_id, {labels_sql}))"))
        .selectExpr(ZONE, "valid_from", "latest.*", "'revision' AS source")
        .unionByName(initial_versions, allowMissingColumns=True)
        .withColumn(
            "period", hour_number("coalesce(valid_from, TIMESTAMP_NTZ '0001-01-01')")
        )
    )
    next_period_starts = (
        versions.groupBy(ZONE, "period")
        .agg(*named(start="min(valid_from)"))
        .selectExpr(
            ZONE,
            "period",
            f"lead(start) OVER (PARTITION BY {ZONE} ORDER BY period) AS valid_from",
        )
        .filter("valid_from IS NOT NULL")
    )
    return (
        versions.unionByName(next_period_starts, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"lead(valid_from) OVER (PARTITION BY {ZONE}, period ORDER BY valid_from) AS valid_to",
        )
        .filter("source IS NOT NULL")
        .select(ZONE, *_VERSION_COLUMNS)
    )


def label_as_of(pickups: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each hourly count to the version valid at the start of its hour; unmatched rows get source 'none'.

    Versions that are not valid at the start of any hour are dropped, leaving at most one per zone
    and hour. The rest are unioned with the counts and forward-filled, which avoids a range join.
    """
    hourly_versions = (
        versions.withColumn(
            "number", hour_number("valid_from - INTERVAL 1 MICROSECOND")
        )
        .withColumn(HOUR, hour_from_number("number + 1"))
        .filter(f"({HOUR} < valid_to) IS NOT FALSE")
        .selectExpr(ZONE, HOUR, f"struct({', '.join(_VERSION_COLUMNS)}) AS version")
    )
    window_spec = (
        f"PARTITION BY {ZONE} ORDER BY {HOUR}, version IS NULL ROWS UNBOUNDED PRECEDING"
    )
    return (
        repartition_by_row_count(
            pickups.select(*ZONE_HOUR_KEYS, "pickups").unionByName(
                hourly_versions, allowMissingColumns=True
            ),
            ZONE,
        )
        .selectExpr("*", f"last(version, true) OVER ({window_spec}) AS in_force")
        .filter("version IS NULL")
        .select(*ZONE_HOUR_KEYS, "pickups", "in_force.*")
        .fillna("none", ["source"])
    )
