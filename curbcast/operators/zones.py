"""Zone lookup operations: joining labels, applying revisions and detecting conflicts.

The lookup grows with the number of zones, so no join forces it to be broadcast. Spark broadcasts it
while it is under the session's broadcast threshold, and shuffles otherwise. Callers aggregate trips
first, so even a busy zone contributes at most one row per hour to a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbcast.columns import ZONE_LABEL_COLUMNS, SERIES_KEYS, ZONE
from curbcast.functions.expressions import named
from curbcast.functions.missing import missing_label_to_null
from curbcast.operators.skew import join_group_stats_salted

_LABEL_STRUCT = f"struct({', '.join(ZONE_LABEL_COLUMNS)})"


def normalize_zone_lookup(lookup: DataFrame) -> DataFrame:
    """Rename the id column to ``zone_id``, convert missing labels to null and drop rows without an id."""
    normalized = lookup.withColumns(
        {label: missing_label_to_null(label) for label in ZONE_LABEL_COLUMNS}
    )
    return normalized.withColumnRenamed("locationid", ZONE).filter(
        "zone_id IS NOT NULL"
    )


def join_zone_labels(
    df: DataFrame, zones: DataFrame, label_columns: Sequence[str] = ZONE_LABEL_COLUMNS
) -> DataFrame:
    """Left-join ``label_columns`` from the zone lookup; unmatched zones get null labels."""
    return df.join(zones.selectExpr(ZONE, *label_columns), ZONE, "left").selectExpr(
        *df.columns, *label_columns
    )


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Deduplicate on id and all labels, counting occurrences in ``copies``. Conflicting rows are kept."""
    return zones.groupBy(ZONE, *ZONE_LABEL_COLUMNS).agg(*named(copies="count(*)"))


def count_label_variants(zones: DataFrame) -> DataFrame:
    """Return the distinct rows with their zone's ``variants`` count; more than one causes join fan-out."""
    distinct_zones = deduplicate_zones(zones)
    return join_group_stats_salted(
        distinct_zones,
        distinct_zones.groupBy(ZONE).agg(*named(variants="count(*)")),
        [ZONE],
    )


def build_initial_dictionary(zones: DataFrame) -> DataFrame:
    """Build the zone dictionary before any revision; ``listed`` stores each zone's original labels."""
    return zones.selectExpr(
        ZONE,
        *ZONE_LABEL_COLUMNS,
        "bigint(NULL) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
        f"{_LABEL_STRUCT} AS listed",
    )


def compute_zone_upserts(dictionary: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows to upsert: each zone's latest revision, if it is newer than the stored row."""
    latest_revisions = (
        revisions.groupBy(ZONE)
        .agg(
            *named(
                latest=f"max(struct(published_at, revision_id, {', '.join(ZONE_LABEL_COLUMNS)}))"
            )
        )
        .select(ZONE, "latest.*")
    )
    stored_df = dictionary.selectExpr(
        ZONE, "listed", "published_at AS stored_at", "revision_id AS stored_id"
    )
    is_newer_sql = "stored_id IS NULL OR published_at > stored_at OR (published_at = stored_at AND revision_id > stored_id)"
    return (
        latest_revisions.join(stored_df, ZONE, "left")
        .filter(is_newer_sql)
        .selectExpr(*dictionary.columns)
    )


def classify_revision_outcomes(dictionary: DataFrame) -> DataFrame:
    """Classify each zone as 'inserted', 'updated' or 'kept' by comparing its current and original labels."""
    outcome_sql = f"CASE WHEN listed IS NULL THEN 'inserted' WHEN listed <=> {_LABEL_STRUCT} THEN 'kept' ELSE 'updated' END"
    return dictionary.selectExpr(
        ZONE, *ZONE_LABEL_COLUMNS, "revision_id", f"{outcome_sql} AS outcome"
    )


def relabel(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Overwrite the borough and zone name of matched zones with the lookup's values, including nulls."""
    label_exprs = {
        name: f"if(listed IS NULL, {name}, listed.{name}) AS {name}"
        for name in ("borough", "zone_name")
    }
    return _join_lookup_labels(pickups, zones).selectExpr(
        *(label_exprs.get(name, name) for name in pickups.columns)
    )


def label_changes(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Preview :func:`relabel`: return the new labels and affected rows and pickups per month and zone."""
    label_totals = pickups.groupBy(*SERIES_KEYS, "borough", "zone_name").agg(
        *named(rows="count(*)", pickups="sum(pickups)")
    )
    return (
        _join_lookup_labels(label_totals, zones)
        .filter("listed IS NOT NULL AND NOT listed <=> struct(borough, zone_name)")
        .selectExpr(*SERIES_KEYS, "listed.*", "rows", "pickups")
        .groupBy(*SERIES_KEYS, "borough", "zone_name")
        .agg(*named(rows_changed="sum(rows)", pickups_changed="sum(pickups)"))
    )


def _join_lookup_labels(df: DataFrame, zones: DataFrame) -> DataFrame:
    return df.join(
        zones.selectExpr(ZONE, "struct(borough, zone_name) AS listed"), ZONE, "left"
    )
