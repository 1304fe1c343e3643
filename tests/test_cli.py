"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from curbcast.cli import COMMANDS, main
from curbcast.plans import layout
from curbcast.queries.tables import path
from curbcast.sources import schemas
from tests.support import JANUARY, at, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"curbcast {command}" in capsys.readouterr().out


def test_run_command_applies_month_filter_and_settings(sample_dir, output, capsys):
    input_args = [
        "--trips",
        path(sample_dir, "trips"),
        "--lookup",
        path(sample_dir, "zone_lookup"),
    ]
    settings_args = ["--months", "2024-02", "--trees", "2", "--max-minutes", "90.5"]
    assert main(["run", *input_args, "--output", output, *settings_args]) == 0
    assert "mae_rank" in capsys.readouterr().out
    for table in (
        layout.PICKUPS,
        layout.FEATURES,
        layout.PREDICTIONS,
        layout.ZONE_ERRORS,
        layout.SEGMENT_ERRORS,
    ):
        assert [
            partition_dir.name
            for partition_dir in Path(output, table).glob("batch_month=*")
        ] == ["batch_month=2024-02"]
    (metadata_path,) = Path(output, layout.MONTHLY_MODELS).glob("*/model.json")
    assert json.loads(metadata_path.read_text())["settings"]["trees"] == 2


@pytest.mark.parametrize(
    ("table_name", "options", "message"),
    [
        ("pickup_history", ["--months", "1999-01"], "no rows for 1999-01"),
        ("pickup_history", ["--trees", "0"], "needs a tree"),
        ("trips", [], "absent: zone_id, datetime_hour, pickups"),
        ("nowhere", [], "Path does not exist"),
    ],
)
def test_invalid_input_exits_with_error_and_writes_no_output(
    sample_dir, output, capsys, table_name, options, message
):
    assert (
        main(
            [
                "train",
                "--pickups",
                path(sample_dir, table_name),
                "--output",
                output,
                *options,
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err
    assert not Path(output).exists()


def test_stream_errors_command_processes_pending_input_files(tmp_path, output, capsys):
    write_parquet(
        tmp_path / "inbox" / "a.parquet",
        [(JANUARY, 77, None, None, at(1), 5, 7.5)],
        schemas.PREDICTIONS,
    )
    assert (
        main(
            [
                "stream-errors",
                "--inbox",
                str(tmp_path / "inbox"),
                "--output",
                output,
                "--slide-hours",
                "12",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count(" 77|") == 2


def test_query_command_saves_result_as_parquet(spark, sample_dir, output):
    assert (
        main(
            [
                "query",
                "--name",
                "etl_summary",
                "--data-dir",
                sample_dir,
                "--save-to",
                output,
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 3
