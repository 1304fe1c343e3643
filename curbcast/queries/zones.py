"""Queries on the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.execution import create_scratch_dir
from curbcast.operators.zones import count_label_variants, normalize_zone_lookup
from curbcast.plans.zones import (
    label_pickups_as_of,
    load_zone_drafts,
    merge_zone_revisions,
    relabel_pickups,
)
from curbcast.queries import shared_sql as sql
from curbcast.queries import tables
from curbcast.sources.inputs import scan_zone_lookup


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse draft zone lookup CSV lines into typed rows and quarantine malformed lines."""
    return load_zone_drafts(
        spark,
        tables.path(data_dir, "zone_csv_lines"),
        create_scratch_dir(spark, "zone-drafts"),
    )


_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4) + "$"
ZONE_LINES_SQL = f"""
WITH matched AS (
    SELECT line_id, regexp_matches(line_text, '{_RECORD_PATTERN}') AS well_formed,
        regexp_extract(line_text, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd']) AS raw
    FROM zone_csv_lines
    WHERE line_text != '' AND lower(split_part(line_text, ',', 1)) NOT IN ('locationid', '"locationid"')),
unquoted AS (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN [raw.a, raw.b, raw.c, raw.d]]
        AS fields
    FROM matched),
checked AS (
    SELECT line_id, fields, CASE WHEN NOT well_formed THEN 'bad_fields'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id' ELSE 'ok' END AS status
    FROM unquoted),
typed AS (
    SELECT line_id, try_cast(fields[1] AS BIGINT) AS zone_id, fields[2] AS borough, fields[3] AS zone_name,
        fields[4] AS service_zone
    FROM checked WHERE status = 'ok')
SELECT line_id, status, zone_id, {sql.LABEL_COLUMNS} FROM checked LEFT JOIN typed USING (line_id)
"""


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert published revisions into the zone lookup table, keeping the latest row per zone."""
    lookup_path = tables.path(data_dir, "zone_lookup")
    revisions_path = tables.path(data_dir, "zone_revisions")
    return merge_zone_revisions(
        spark, lookup_path, revisions_path, create_scratch_dir(spark, "dictionary")
    )


REVISED_DICTIONARY_SQL = f"""
WITH {sql.ZONES_CTE},
newest AS (
    SELECT locationid AS zone_id, {sql.LABEL_COLUMNS}, revision_id FROM zone_revisions WHERE locationid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY published_at DESC, revision_id DESC) = 1)
SELECT newest.*, CASE WHEN zones.zone_id IS NULL THEN 'inserted'
    WHEN newest.borough IS DISTINCT FROM zones.borough OR newest.zone_name IS DISTINCT FROM zones.zone_name
        OR newest.service_zone IS DISTINCT FROM zones.service_zone THEN 'updated' ELSE 'kept' END AS outcome
FROM newest LEFT JOIN zones ON newest.zone_id = zones.zone_id
UNION ALL SELECT *, NULL, 'kept' FROM zones WHERE zone_id NOT IN (SELECT zone_id FROM newest)
"""


def relabel_pickup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly demand with the current zone lookup labels and return a summary of the changes."""
    history_path = tables.path(data_dir, "pickup_history")
    lookup_path = tables.path(data_dir, "zone_lookup")
    return relabel_pickups(
        spark, history_path, lookup_path, create_scratch_dir(spark, "relabel")
    )


LABEL_CHANGES_SQL = f"""
WITH {sql.ZONES_CTE}
SELECT batch_month, zone_id, zones.borough, zones.zone_name, count(*) AS rows_changed,
    sum(pickups)::BIGINT AS pickups_changed
FROM pickup_history stored JOIN zones USING (zone_id)
WHERE stored.borough IS DISTINCT FROM zones.borough OR stored.zone_name IS DISTINCT FROM zones.zone_name
GROUP BY ALL
"""


def distinct_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the zone lookup and its revisions, counting label variants per zone to expose conflicts."""
    revisions_df = normalize_zone_lookup(
        scan_zone_lookup(spark, tables.path(data_dir, "zone_revisions"))
    )
    return count_label_variants(tables.zones(spark, data_dir).unionByName(revisions_df))


LABEL_VARIANTS_SQL = f"""
WITH pooled AS (
    SELECT locationid AS zone_id, {sql.LABEL_COLUMNS}
    FROM (SELECT * FROM zone_lookup UNION ALL BY NAME SELECT * FROM zone_revisions) WHERE locationid IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY zone_id) AS variants FROM (SELECT *, count(*) AS copies FROM pooled GROUP BY ALL)
"""


def label_demand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly demand to the zone labels that were valid in each hour (point-in-time join)."""
    input_paths = (
        tables.path(data_dir, name)
        for name in ("pickup_history", "zone_lookup", "zone_revisions")
    )
    return label_pickups_as_of(
        spark, *input_paths, create_scratch_dir(spark, "zone-history")
    )


POINT_IN_TIME_LABELS_SQL = f"""
WITH {sql.ZONES_CTE},
published AS (
    SELECT locationid AS zone_id, {sql.LABEL_COLUMNS}, 'revision' AS source, revision_id, published_at AS valid_from
    FROM zone_revisions QUALIFY revision_id = max(revision_id) OVER (PARTITION BY locationid, published_at)),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY zone_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (FROM published UNION ALL BY NAME SELECT *, 'lookup' AS source FROM zones))
SELECT batch_month, counts.zone_id, datetime_hour, pickups, versions.borough, versions.zone_name, service_zone,
    coalesce(source, 'none') AS source, revision_id, valid_from, valid_to
FROM pickup_history counts LEFT JOIN versions ON counts.zone_id = versions.zone_id
    AND coalesce(valid_from <= datetime_hour, true) AND coalesce(datetime_hour < valid_to, true)
"""
