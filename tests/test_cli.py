"""Tests for the command-line interface."""

import pytest

from cohortlake import cli
from cohortlake.registry import plans
from tests.support import SUBJECT, make_bronze_rows, write_input_tables, read_json_lines


def test_every_plan_has_a_documented_subcommand():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and plan.__doc__ for name, plan in plans().items())


def test_options_are_parsed_using_plan_parameter_types():
    arguments = (
        "lineage_upstream --data-dir in --starts a b --max-depth 3 --conf k=v=w".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.starts, options.max_depth, options.conf) == (
        ["a", "b"],
        3,
        [("k", "v=w")],
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["lineage_upstream"])


def test_job_applies_options_and_writes_output(
    spark, inbox, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    data_dir = write_input_tables(inbox, raw_dm=make_bronze_rows(SUBJECT))
    output = str(tmp_path / "result")
    path_args = ["--data-dir", data_dir, "--lake-root", lake.root, "--output", output]
    cli.main(
        [
            "bronze_to_silver_run",
            *path_args,
            "--job-name",
            "nightly",
            "--output-format",
            "json",
        ]
    )
    assert [row["records_written"] for row in read_json_lines(output)] == [1, 0, 0, 0]
    assert [entry["job_name"] for entry in read_json_lines(lake.path("metadata"))] == [
        "nightly"
    ]
