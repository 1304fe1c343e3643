"""Jobs that maintain the zone dictionary and the labels denormalized from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.columns import ZONE
from curbcast.execution import run_concurrently
from curbcast.operators import zones as dictionary
from curbcast.operators.zone_csv import FIELDS, parse_zone_lines
from curbcast.operators.zone_history import label_as_of, build_zone_versions
from curbcast.plans import layout
from curbcast.sources import schemas
from curbcast.sources.files import exists, join
from curbcast.sources.inputs import (
    scan_with_inferred_schema,
    scan_pickups,
    scan_table,
    scan_zone_lookup,
)
from curbcast.sources.monthly import (
    Months,
    collect_months,
    recover_stage_table,
    rewrite_stage_table,
    write_stage_table,
)
from curbcast.sources.upserts import UpsertTable

_DICTIONARY_SCHEMA = (
    "zone_id BIGINT, borough STRING, zone_name STRING, service_zone STRING, revision_id BIGINT, "
    "published_at TIMESTAMP_NTZ, listed STRUCT<borough: STRING, zone_name: STRING, service_zone: STRING>"
)


def load_zone_drafts(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Parse draft zone CSV lines, write the valid ones as typed rows, and quarantine the rest.

    Returns every stored line with its status.
    """
    parsed = parse_zone_lines(scan_table(spark, lines_path, schemas.ZONE_CSV_LINES))
    valid = parsed.filter("status = 'ok'").selectExpr("line_id", *FIELDS)
    invalid = parsed.filter("status != 'ok'").selectExpr(
        "line_id", "file_name", "line_text", "status AS reason"
    )

    def write_and_reload(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(join(output, table), mode="overwrite")
        return spark.read.schema(df.schema).parquet(join(output, table))

    loaded, rejected = run_concurrently(
        spark,
        [
            lambda: write_and_reload(valid, layout.DRAFT_ZONES),
            lambda: write_and_reload(invalid, layout.REJECTED_ZONE_LINES),
        ],
    )
    return loaded.selectExpr("line_id", "'ok' AS status", *FIELDS).unionByName(
        rejected.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


def merge_zone_revisions(
    spark: SparkSession, lookup_path: str, revisions_path: str, output: str
) -> DataFrame:
    """Upsert revisions into the zone dictionary table, seeding it from the lookup on the first run.

    An older revision never overwrites a newer one, so duplicate and out-of-order revisions are safe.
    """
    table = UpsertTable(
        spark, join(output, layout.ZONE_DICTIONARY), _DICTIONARY_SCHEMA, [ZONE]
    )
    if table.next_version() == 0:
        lookup = dictionary.normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
        table.upsert(dictionary.build_initial_dictionary(lookup))
    revisions = dictionary.normalize_zone_lookup(
        scan_table(spark, revisions_path, schemas.ZONE_REVISIONS)
    )
    table.upsert(dictionary.compute_zone_upserts(table.read(), revisions))
    return dictionary.classify_revision_outcomes(table.read())


def relabel_pickups(
    spark: SparkSession,
    pickups_path: str,
    lookup_path: str,
    output: str,
    months: Months = None,
) -> DataFrame:
    """Write the pickups table with the current zone labels, and return the label changes.

    The changes are written first because the output may overwrite the input table. Columns present
    in only some month partitions, such as ``late_pickups``, are preserved.
    """
    path = join(output, layout.PICKUPS)
    recover_stage_table(spark, path)
    pickups = scan_with_inferred_schema(spark, pickups_path, months, merge_schemas=True)
    zones = dictionary.normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    target_months = months or collect_months(pickups)
    changes = write_stage_table(
        dictionary.label_changes(pickups, zones),
        join(output, layout.LABEL_CHANGES),
        target_months,
    )
    write_table = rewrite_stage_table if exists(spark, path) else write_stage_table
    write_table(dictionary.relabel(pickups, zones), path, target_months)
    return changes


def label_pickups_as_of(
    spark: SparkSession,
    pickups_path: str,
    lookup_path: str,
    revisions_path: str,
    output: str,
    months: Months = None,
) -> DataFrame:
    """Write the zone version history, and the pickups with point-in-time labels as of each hour."""
    zones = dictionary.normalize_zone_lookup(scan_zone_lookup(spark, lookup_path))
    revisions = dictionary.normalize_zone_lookup(
        scan_table(spark, revisions_path, schemas.ZONE_REVISIONS)
    )
    pickups = scan_pickups(spark, pickups_path, months)
    history_path = join(output, layout.ZONE_HISTORY)
    build_zone_versions(zones, revisions).write.parquet(history_path, mode="overwrite")
    labelled = label_as_of(pickups, spark.read.parquet(history_path))
    return write_stage_table(
        labelled, join(output, layout.POINT_IN_TIME_PICKUPS), months or pickups
    )
