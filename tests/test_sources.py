"""Tests for input readers and the write guarantees of the lake's table types and logs."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cohortlake.operators.warehouse.landing import validate_notices
from cohortlake.session import run_concurrently
from cohortlake.sources import scratch
from cohortlake.sources.archive import Archive
from cohortlake.sources.atomic_table import UPSERTS_PER_REWRITE
from cohortlake.sources.daily_table import DailyTable
from cohortlake.sources.formats import FILE_FORMATS
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DATABASE_SETTING, Lake
from cohortlake.sources.run_log import EMITTED_EVENTS_PATH, Dataset, LineageRun
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    column,
    make_df,
    read_json_lines,
    settings,
    collect_sorted,
    capture_write_plans,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, "k int, v string", rows)


def inject_failure(df):
    return df.repartition(2).withColumn("v", raise_error("stopped").cast("string"))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_values_round_trip_in_each_format(spark, lake, file_format):
    strings = [
        *EDGE_CASE_STRINGS,
        "",
        None,
        " ",
        '""',
        "null",
        "\r",
        "a\n",
        "\t",
        "a\0b",
        "﻿a",
        "x" * 50_000,
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1, 1e-300]
    rows = [
        (n, text, numbers[n % len(numbers)], timestamp_at(microseconds=n), text)
        for n, text in enumerate(strings)
    ]
    input_df = make_df(spark, "n long, a string, x double, t timestamp, b string", rows)
    assert_same_rows(
        lake.overwrite("table", input_df, file_format).toArrow(), input_df.toArrow()
    )


def test_csv_columns_are_matched_by_name_and_cast_leniently(spark, tmp_path):
    header = "AGE,Extra,USUBJID,ROW_ID,FILE_ID,INGESTED_AT"
    load_metadata = "1,2024-01-01T08:00:00Z"
    (tmp_path / "raw_dm.csv").write_text(
        f'{header}\n41.5,x,"a,b",1,{load_metadata}\nold,x,c,2,{load_metadata}\n'
    )
    df = Inputs(spark, str(tmp_path)).read("raw_dm")
    assert collect_sorted(df, "usubjid", "age", "sex") == [
        ("a,b", 41, None),
        ("c", None, None),
    ]


def test_domain_csv_without_ingestion_metadata_is_rejected(spark, tmp_path):
    (tmp_path / "raw_dm.csv").write_text("USUBJID,FILE_ID\na,1\n")
    (tmp_path / "raw_ae.csv").write_text(
        "ROW_ID,FILE_ID,INGESTED_AT\n,1,2024-01-01T08:00:00Z\n"
    )
    with pytest.raises(ValueError, match="lacks row_id, ingested_at"):
        Inputs(spark, str(tmp_path)).read("raw_dm")
    with pytest.raises(PySparkException, match="has no row_id"):
        Inputs(spark, str(tmp_path)).read("raw_ae").collect()


def test_listing_landing_directory_returns_file_notices(spark, tmp_path):
    landing_dir = tmp_path / "a store" / "landing" / "edc" / "dm"
    landing_dir.mkdir(parents=True)
    (landing_dir / "100% a+b.CSV").write_text("AGE\n4\n")
    (landing_dir / "tool.exe").write_bytes(b"\xff")
    notices_df = Inputs(spark, str(tmp_path / "a store")).read("landing_files")
    assert notices_df.dtypes == make_df(spark, "landing_files", []).dtypes
    assert collect_sorted(
        validate_notices(notices_df), "source_key", "size_bytes", "reason"
    ) == [
        ("landing/edc/dm/100% a+b.CSV", 6, None),
        ("landing/edc/dm/tool.exe", 1, "Invalid file type"),
    ]


def test_upserts_are_merged_on_read_and_compaction_bounds_directory_count(spark, lake):
    table, expected = lake.atomic("table", ["k"]), {}
    for step in range(UPSERTS_PER_REWRITE + 2):
        changes = {step % 3: f"changed {step}", 10 + step: "new"}
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.sql(table.as_sql()))
        == sorted(expected.items())
    )
    assert len(list(Path(table.path).iterdir())) == 5
    table.replace(make_key_value_df(spark, (1, "only")))
    assert collect_sorted(table.read()) == [(1, "only")]


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_preserves_existing_data(spark, lake, write):
    table = lake.atomic("table", ["k"])
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b")))
    table.upsert(make_key_value_df(spark, (2, "c")))
    for _ in range(2):
        with pytest.raises(PySparkException, match="stopped"):
            getattr(table, write)(inject_failure(make_key_value_df(spark, (1, "lost"))))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "c")]
    getattr(table, write)(make_key_value_df(spark, (1, "d"), (2, "e")))
    assert collect_sorted(table.read()) == [(1, "d"), (2, "e")]


def test_only_lake_with_explicit_root_registers_tables_in_catalog(spark, lake):
    with settings(spark, {DATABASE_SETTING: "served"}):
        for target_lake, value in (
            (Lake(spark, lake.root), "real"),
            (Lake(spark), "scratch"),
        ):
            target_lake.atomic("table").replace(make_key_value_df(spark, (1, value)))
            target_lake.expose("exposed", target_lake.atomic("table"))
    assert column(spark.table("served.exposed"), "v") == ["real"]
    assert column(spark.table("exposed"), "v") == ["scratch"]


def test_daily_write_overwrites_only_its_partition_even_when_empty(spark, lake):
    table = DailyTable(lake, "table")
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert table.write(make_key_value_df(spark, (1, "a")), first_day) == 1
    assert table.write(make_key_value_df(spark, (2, "b"), (3, "c")), second_day) == 2
    assert (
        table.write(make_key_value_df(spark, (4, "d")).filter("k < 0"), second_day) == 0
    )
    assert table.days() == [first_day, second_day]
    assert collect_sorted(lake.read("table"), "k", "processing_date") == [
        (1, first_day)
    ]


def test_archive_deduplicates_by_key(spark, lake):
    schema = "k int, kind string, t timestamp"
    archive = Archive("log", "k", "t", {"type": "kind"}, daily=True)
    rows = [
        (1, "a_b", timestamp_at(days=-1)),
        (2, "a/b", timestamp_at(days=0)),
        (3, None, timestamp_at(days=40)),
    ]
    assert collect_sorted(archive.read(lake, schema)) == []
    for batch in (rows[:2] * 2, [], rows[1:], rows):
        archive.append(lake, make_df(spark, schema, batch))
    assert collect_sorted(archive.read(lake, schema)) == rows
    partition_dirs = column(
        make_df(spark, schema, rows).select(archive.location(lake).alias("at")), "at"
    )
    assert lake.path("log/type=a_b/year=2023/month=12/day=31") in partition_dirs
    assert all(Path(partition_dir).is_dir() for partition_dir in partition_dirs)


def test_archive_append_uses_one_shuffle_and_one_sort(spark, lake):
    archive = Archive("log", "k", "t", {"type": "kind"}, daily=True)
    for key in (1, 2):
        with capture_write_plans(spark) as plans:
            archive.append(
                lake,
                make_df(
                    spark,
                    "k int, kind string, t timestamp",
                    [(key, "a", timestamp_at())],
                ),
            )
        (plan,) = plans.values()
        assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_cluster_requires_shared_checkpoint_dir():
    stub_session = SimpleNamespace(conf={"spark.master": "yarn"})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(stub_session)
    stub_session.conf[scratch.CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert scratch.new_folder(stub_session, "step").startswith(
        "hdfs:///shared/cohortlake/step-"
    )


def test_later_facets_do_not_alter_earlier_events(lake):
    output = Dataset("lake", "silver/dm")
    with LineageRun(lake, "load", outputs=[output], sql="SELECT 1") as run:
        run.report_progress(50)
        run.record_rows(5, 4)
        output.facets["dataQuality"] = {"rowCount": 4}
    start, running, complete = read_json_lines(lake.path(EMITTED_EVENTS_PATH))
    assert [e["eventType"] for e in (start, running, complete)] == [
        "START",
        "RUNNING",
        "COMPLETE",
    ]
    assert start["job"]["facets"]["sql"]["query"] == "SELECT 1"
    assert (
        list(start["run"]["facets"]) == ["nominalTime"]
        and not start["outputs"][0]["facets"]
    )
    assert running["run"]["facets"]["progress"]["percentComplete"] == 50
    run_facets = complete["run"]["facets"]
    assert (
        run_facets["processingStats"].items()
        >= {"rowsRead": 5, "rowsWritten": 4}.items()
    )
    assert (
        "nominalEndTime"
        in run_facets["nominalTime"].keys() - start["run"]["facets"]["nominalTime"]
    )
    emitted_facets = [*run_facets.values(), *complete["outputs"][0]["facets"].values()]
    assert all(facet["_producer"] and facet["_schemaURL"] for facet in emitted_facets)


def test_lineage_run_emits_fail_on_error_and_abort_on_interrupt(lake):
    for job_name, error in (("a", ValueError("no input")), ("b", KeyboardInterrupt())):
        with pytest.raises(type(error)), LineageRun(lake, job_name):
            raise error
    events = read_json_lines(lake.path(EMITTED_EVENTS_PATH))
    assert [event["eventType"] for event in events] == [
        "START",
        "FAIL",
        "START",
        "ABORT",
    ]
    error_facet = events[1]["run"]["facets"]["errorMessage"]
    assert (
        error_facet["message"] == "no input"
        and "Traceback" in error_facet["stackTrace"]
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
