"""Test month-partitioned tables, upsert tables, CSV files and the shared directory."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from curbcast.exceptions import InputError, MissingColumnError, MissingMonthError
from curbcast.execution import checkpoint, create_scratch_dir, get_shared_dir
from curbcast.sources import files, schemas
from curbcast.sources.inputs import scan_pickups, scan_table, scan_zone_lookup
from curbcast.sources.monthly import scan_stage_table, write_stage_table
from curbcast.sources.reports import scan_csv_report, write_csv_report
from curbcast.sources.upserts import MERGE_MAX, MERGE_EARLIEST, MERGE_SUM, UpsertTable
from tests.odd_tables import LABELS
from tests.support import (
    get_executed_plan,
    get_file_mtimes,
    collect_sorted_tuples,
    write_parquet,
)

MONTHLY_SCHEMA = "batch_month STRING, value BIGINT"
KEYED_SCHEMA = "key BIGINT, value STRING"


def test_rerun_overwrites_only_requested_partitions(spark, table, output):
    write_stage_table(
        table([("01", 1), ("02", 2), ("a/b:%", 3)], MONTHLY_SCHEMA),
        output,
        ["01", "02", "a/b:%"],
    )
    mtimes_before = get_file_mtimes(Path(output, "batch_month=01"))
    written_df = write_stage_table(
        table([("02", 20), ("04", 40)], MONTHLY_SCHEMA), output, ["02", "a/b:%", "04"]
    )
    assert collect_sorted_tuples(written_df) == [("02", 20), ("04", 40)]
    assert collect_sorted_tuples(scan_stage_table(spark, output, MONTHLY_SCHEMA)) == [
        ("01", 1),
        ("02", 20),
        ("04", 40),
    ]
    assert get_file_mtimes(Path(output, "batch_month=01")) == mtimes_before


def test_arbitrary_strings_are_valid_partition_values(spark, table, output):
    rows = [("", 1), ("007", 2), ("2024-01 ", 3), ("it's/Ü", 4)]
    assert (
        collect_sorted_tuples(
            write_stage_table(
                table(rows, MONTHLY_SCHEMA), output, [month for month, _ in rows]
            )
        )
        == rows
    )
    write_stage_table(table([], MONTHLY_SCHEMA), output, [""])
    assert (
        collect_sorted_tuples(scan_stage_table(spark, output, MONTHLY_SCHEMA))
        == rows[1:]
    )


def test_failed_write_preserves_existing_partition(spark, table, output):
    df = table([("01", 1)], MONTHLY_SCHEMA)
    write_stage_table(df, output, df)
    with pytest.raises(Exception, match="disk on fire"):
        write_stage_table(
            df.repartition(2).selectExpr(
                "batch_month", "bigint(raise_error('disk on fire')) AS value"
            ),
            output,
            df,
        )
    assert collect_sorted_tuples(scan_stage_table(spark, output, MONTHLY_SCHEMA)) == [
        ("01", 1)
    ]


def test_missing_table_or_month_raises(spark, table, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_stage_table(spark, output, MONTHLY_SCHEMA)
    write_stage_table(table([("01", 1)], MONTHLY_SCHEMA), output, ["01"])
    with pytest.raises(MissingMonthError, match="02, 03"):
        scan_table(spark, output, MONTHLY_SCHEMA, ["03", "01", "02"])


def test_table_written_without_rows_reads_as_empty(spark, table, output):
    write_stage_table(table([], schemas.PICKUPS), output, [])
    assert scan_pickups(spark, output).isEmpty()


def test_csv_report_round_trips(spark, table, output):
    schema = "batch_month STRING, id BIGINT, label STRING, figure DOUBLE"
    values = (0.1 + 0.2, 1e-300, 1.549999999999999, math.inf, None)
    labels = [label for label in LABELS if label != ""] + [
        "\r",
        '"',
        '""',
        "\t",
        "a\r",
        "﻿a",
    ]
    rows = [("01", i, label, values[i % len(values)]) for i, label in enumerate(labels)]
    write_csv_report(table(rows, schema), output, ["01"])
    assert collect_sorted_tuples(scan_csv_report(spark, output, schema)) == rows


def test_missing_or_cleared_report_reads_as_empty(spark, table, output):
    assert scan_csv_report(spark, output, MONTHLY_SCHEMA).collect() == []
    write_csv_report(
        table([("01", 1), ("02", 2)], MONTHLY_SCHEMA), output, ["01", "02"]
    )
    write_csv_report(table([], MONTHLY_SCHEMA), output, ["02"])
    assert scan_csv_report(spark, output, MONTHLY_SCHEMA, ["02", "03"]).collect() == []
    assert scan_csv_report(spark, output, MONTHLY_SCHEMA).collect() == [("01", 1)]


def test_zone_lookup_supports_csv(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n1,"Unknown","N/A","a, ""b"""\n'
    )
    assert collect_sorted_tuples(scan_zone_lookup(spark, str(path))) == [
        (1, "Unknown", None, 'a, "b"')
    ]


def test_zone_lookup_resolves_columns_by_name_and_rejects_missing_columns(
    spark, tmp_path
):
    reordered_csv = tmp_path / "zones.csv"
    reordered_csv.write_text(
        "ZONE,extra,service_zone,Borough,LocationID\r\nQuay,x,Yellow,South,1\r\n"
    )
    source_schema = "Zone STRING, Borough STRING, LocationID INT, service_zone STRING"
    for path in (
        str(reordered_csv),
        write_parquet(
            tmp_path / "a.parquet", [("Quay", "South", 1, "Yellow")], source_schema
        ),
    ):
        assert collect_sorted_tuples(scan_zone_lookup(spark, path)) == [
            (1, "South", "Quay", "Yellow")
        ]
    with pytest.raises(
        MissingColumnError, match="absent: locationid, zone_name, service_zone"
    ):
        scan_zone_lookup(
            spark,
            write_parquet(
                tmp_path / "b.parquet", [(1, "South")], "id BIGINT, borough STRING"
            ),
        )


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, table, output):
    upsert_table = UpsertTable(spark, output, KEYED_SCHEMA, ["key"], compact_after=3)
    expected_states = [{}]
    for batch_id in range(7):
        changes = {
            batch_id: "new",
            batch_id // 2: None if batch_id % 2 else f"changed {batch_id}",
        }
        upsert_table.upsert(table(changes.items(), KEYED_SCHEMA))
        expected_states.append(expected_states[-1] | changes)
    assert [
        dict(upsert_table.read(before=version).collect()) for version in range(8)
    ] == expected_states
    assert collect_sorted_tuples(
        upsert_table.read(matching=table([(1,), (99,)], "key BIGINT"))
    ) == [(1, None)]
    assert len(list(Path(output).glob("kind=snapshot/*"))) == 2


def test_upsert_applies_per_column_merge_rules_and_appends_without_keys(
    spark, table, output
):
    schema = "key BIGINT, total BIGINT, peak BIGINT, first BIGINT"
    merge_rules = {
        "total": MERGE_SUM,
        "peak": MERGE_MAX,
        "first": MERGE_EARLIEST,
    }
    keyed_table = UpsertTable(
        spark, f"{output}/merged", schema, ["key"], merge_rules, compact_after=2
    )
    append_only_table = UpsertTable(
        spark, f"{output}/appended", schema, compact_after=2
    )
    rows = [(1, value, value, value) for value in (2, 9, 4, 4)]
    for row in rows:
        keyed_table.upsert(table([row], schema))
        append_only_table.upsert(table([row], schema))
    assert collect_sorted_tuples(keyed_table.read()) == [(1, 19, 9, 2)]
    assert collect_sorted_tuples(append_only_table.read()) == sorted(rows)


def test_sorted_table_lookup_pushes_down_key_range_filters(spark, table, output):
    upsert_table = UpsertTable(spark, output, KEYED_SCHEMA, ["key"], order=["key"])
    upsert_table.upsert(
        table([(key, "") for key in (-(2**63), *range(200), 2**63 - 1)], KEYED_SCHEMA)
    )
    matched_df = upsert_table.read(matching=table([(3,), (5,), (5,)], "key BIGINT"))
    assert collect_sorted_tuples(matched_df, "key") == [(3,), (5,)]
    assert "GreaterThanOrEqual(key,3)" in get_executed_plan(matched_df)
    sparse_keys = [(key,) for key in (-(2**63), *range(0, 200, 3), 2**63 - 1)]
    for lookup_keys in (sparse_keys, sparse_keys[1:-1], []):
        assert (
            collect_sorted_tuples(
                upsert_table.read(
                    matching=table([(None,), *lookup_keys], "key BIGINT")
                ),
                "key",
            )
            == lookup_keys
        )


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, table, output
):
    upsert_table = UpsertTable(spark, output, KEYED_SCHEMA, ["key"])
    upsert_table.upsert(table([(1, "first")], KEYED_SCHEMA), version=0)
    upsert_table.upsert(
        table([(1, "half-written"), (2, "half-written")], KEYED_SCHEMA), version=1
    )
    next(Path(output).glob("*/version=1/_SUCCESS")).unlink()
    assert collect_sorted_tuples(upsert_table.read()) == [(1, "first")]
    upsert_table.upsert(table([(1, "second")], KEYED_SCHEMA), version=1)
    upsert_table.upsert(table([(1, "repeated")], KEYED_SCHEMA), version=1)
    with pytest.raises(InputError, match="already at version 1"):
        upsert_table.upsert(
            table([(1, "from the start again")], KEYED_SCHEMA), version=0
        )
    assert collect_sorted_tuples(upsert_table.read()) == [(1, "second")]


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


def test_checkpoint_writes_files_to_shared_dir(spark, table):
    checkpointed_df = checkpoint(table([("01", 1)], MONTHLY_SCHEMA))
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    assert get_shared_dir(spark) in checkpoint_path
    assert files.find_data_file(spark, checkpoint_path)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
