"""Tests for silver and gold job outputs, including reruns and missing inputs."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from cohortlake.domains import DM
from cohortlake.plans import analytics, gold, silver
from cohortlake.plans.gold.incremental import EVENTS_TABLE
from cohortlake.plans.gold.tables import SUBJECTS_TABLE, GoldTables
from cohortlake.plans.silver.crawl import SILVER_CATALOG_LOG
from cohortlake.plans.silver.load import LOAD_METRICS, silver_table
from cohortlake.plans.silver.versions import (
    UNKEYED_EVENTS,
    apply_event_load,
    current_adverse_events,
)
from cohortlake.sources.daily_table import DailyTable
from cohortlake.sources.lake import DATABASE_SETTING, Lake
from cohortlake.sources.run_log import EMITTED_EVENTS_PATH
from tests.support import (
    ADVERSE_EVENT,
    LAB,
    SUBJECT,
    VITAL,
    assert_same_rows,
    timestamp_at,
    make_bronze_rows,
    column,
    write_input_tables,
    write_study_tables,
    capture_write_operators,
    make_df,
    read_json_lines,
    records,
    settings,
    run_sql_file,
    collect_sorted,
)


def test_rerun_overwrites_its_date_partition_and_gold_reads_only_latest(
    spark, inbox, lake
):
    def run_load(processing_date):
        options = {
            "job_name": "nightly",
            "environment": "qa",
            "processing_date": processing_date,
        }
        return silver.bronze_to_silver_run(spark, str(inbox), lake.root, **options)

    write_input_tables(
        inbox,
        raw_dm=make_bronze_rows({}, {"age": None}, **SUBJECT),
        raw_ae=make_bronze_rows(ADVERSE_EVENT),
    )
    run_load("2024-05-01")
    write_input_tables(
        inbox, raw_dm=make_bronze_rows({"usubjid": "b"}, first_id=3, **SUBJECT)
    )
    run_load("2024-05-02")
    counts_df = run_load("2024-05-02")

    assert collect_sorted(counts_df) == [
        ("AE", 1, 1, 0),
        ("DM", 3, 2, 1),
        ("LB", 0, 0, 0),
        ("VS", 0, 0, 0),
    ]
    expected_dates = [date(2024, 5, day) for day in (1, 2, 2)]
    assert (
        column(
            lake.read("silver/dm").filter("processing_ts <= now()"), "processing_date"
        )
        == expected_dates
    )
    assert (
        column(lake.read("quarantine/dropped/dm"), "drop_reason") == ["invalid_age"] * 2
    )
    load_metrics = read_json_lines(lake.path(LOAD_METRICS))
    assert sorted(entry["dm_records"] for entry in load_metrics) == [1, 2, 2]
    assert {(entry["job_name"], entry["environment"]) for entry in load_metrics} == {
        ("nightly", "qa")
    }

    gold_counts_df = gold.silver_to_gold_run(spark, str(inbox), lake.root)
    assert collect_sorted(gold_counts_df, "table_name", "row_count") == [
        ("dim_site", 1),
        ("dim_subject", 2),
        ("fact_adverse_events", 1),
        ("summary_subjects_by_site", 1),
    ]
    joined_df = spark.sql(
        "SELECT age FROM fact_adverse_events JOIN dim_subject USING (subject_key)"
    )
    assert collect_sorted(joined_df) == [(40,)]


def test_load_fails_on_missing_demographics_or_unreadable_domain(spark, inbox):
    data_dir = write_input_tables(inbox, raw_ae=make_bronze_rows(ADVERSE_EVENT))
    with pytest.raises(AnalysisException, match="raw_dm"):
        silver.bronze_to_silver_run(spark, data_dir)
    write_input_tables(inbox, raw_dm=make_bronze_rows(SUBJECT))
    # This file is corrupted on purpose.
    (inbox / "raw_vs.parquet").write_text("no Parquet at all")
    with pytest.raises(Exception, match="raw_vs"):
        silver.bronze_to_silver_run(spark, data_dir)


def test_reprocessing_preserves_existing_silver_table(spark, inbox, lake):
    rows = make_bronze_rows(
        {"sex": "UNDIFFERENTIATED"}, {"usubjid": "b", "rfstdtc": "UNK"}, **SUBJECT
    )
    data_dir = write_study_tables(inbox, raw_dm=rows)
    silver.silver_demographics(spark, data_dir, lake.root)
    changes_df = silver.silver_reprocess_diff(spark, data_dir, lake.root)
    assert collect_sorted(changes_df, "row_id", "change_type") == [
        (1, "added"),
        (2, "removed"),
    ]
    assert column(lake.read(silver_table(lake, DM).name), "row_id") == [2]
    assert column(lake.read("silver_reprocessed/dm"), "row_id") == [1]


def test_superseded_lab_results_reference_their_replacement(spark, inbox, lake):
    rows = make_bronze_rows(
        {},
        {},
        {"ingested_at": timestamp_at(days=-1)},
        {"lbseq": None},
        {"lbseq": None},
        **LAB,
    )
    deduplicated_df = silver.silver_lab_dedup(
        spark, write_input_tables(inbox, raw_lb=rows), lake.root
    )
    assert collect_sorted(deduplicated_df, "row_id", "version_count") == [
        (2, 3),
        (4, 1),
        (5, 1),
    ]
    superseded_df = lake.read("quarantine/superseded/lb")
    assert collect_sorted(superseded_df, "row_id", "superseded_by") == [(1, 2), (3, 2)]


def test_event_loads_are_order_independent_and_idempotent(spark, lake):
    first, second, third, unkeyed = make_bronze_rows(
        {"aeout": "ONGOING"},
        {"aeout": "ONGOING"},
        {"aesev": "severe"},
        {"aeseq": None},
        **ADVERSE_EVENT,
    )
    for batch in ([second, unkeyed], [third], [first], [second, unkeyed]):
        apply_event_load(lake, make_df(spark, "raw_ae", batch))
    current_df = current_adverse_events(lake).read()
    assert collect_sorted(
        current_df, "aesev", "aeout", "first_ingested_at", "ingested_at"
    ) == [("SEVERE", None, first["ingested_at"], third["ingested_at"])]
    assert collect_sorted(UNKEYED_EVENTS.read(lake, "row_id long")) == [(4,)]


def test_silver_load_emits_run_events(spark, odd_data, lake):
    events_df = silver.run_event_emission(spark, odd_data, lake.root)
    deterministic_events = events_df.drop("run_id", "event_time").toArrow()
    assert_same_rows(deterministic_events, run_sql_file("silver_load_events", odd_data))
    run_events = collect_sorted(events_df, "run_id", "event_time", "event_type")
    assert [event_type for *_, event_type in run_events] == ["START", "COMPLETE"] * 4
    assert len({run_id for run_id, *_ in run_events}) == 4

    start_event, _, complete_event = read_json_lines(
        lake.path(f"{EMITTED_EVENTS_PATH}/job_name=bronze-to-silver-dm")
    )
    assert set(start_event["inputs"][0]["facets"]) == {"schema", "lineageInfo"}
    assert "sourceCodeLocation" in start_event["job"]["facets"]
    stats = complete_event["run"]["facets"]["processingStats"]
    assert stats["bytesRead"] > 0 and stats["bytesWritten"] > 0
    assert complete_event["inputs"][0]["facets"]["lineageInfo"]["ingestionTime"]
    quality_facet = complete_event["outputs"][0]["facets"]["dataQuality"]
    arms = run_sql_file("silver_demographics", odd_data)["arm"]
    assert quality_facet["nullCount"]["arm"] == arms.null_count


@pytest.fixture(scope="module")
def rebuilt(spark, odd_data):
    lake = Lake(spark)
    gold.silver_to_gold_run(spark, odd_data, lake.root)
    return lake


def test_incremental_refresh_matches_full_rebuild(spark, odd_data, lake, rebuilt):
    def collect_rows_with_audit_columns():
        return [
            collect_sorted(spark.table(name)) for name in (SUBJECTS_TABLE, EVENTS_TABLE)
        ]

    changes_df = gold.gold_incremental_refresh(spark, odd_data, lake.root)
    assert set(column(changes_df, "change_type")) == {"inserted", "kept", "updated"}
    assert max(column(changes_df, "relinked_events")) > 0
    for name in (SUBJECTS_TABLE, EVENTS_TABLE):
        assert collect_sorted(GoldTables(lake).read(name)) == collect_sorted(
            GoldTables(rebuilt).read(name)
        )
    rows_before = collect_rows_with_audit_columns()
    gold.gold_incremental_refresh(spark, odd_data, lake.root)
    assert collect_rows_with_audit_columns() == rows_before


@pytest.mark.parametrize(
    "name", ["adverse_events_by_arm", "completeness_report", "visit_calendar"]
)
def test_reports_read_stored_gold_without_bronze(spark, odd_data, inbox, rebuilt, name):
    report_df = getattr(analytics, name)(spark, str(inbox), rebuilt.root)
    assert_same_rows(report_df.toArrow(), run_sql_file(name, odd_data))


def test_dim_date_flags_configured_holidays(spark, inbox):
    rows = make_bronze_rows({"vsdtc": "2023-12-31"}, {"vsdtc": "2024-1-3"}, **VITAL)
    dates_df = gold.dim_date(
        spark, write_study_tables(inbox, raw_vs=rows), holidays=["12-31", "2024-01-02"]
    )
    assert [row["is_holiday"] for row in records(dates_df)] == [
        True,
        False,
        True,
        False,
    ]


def test_silver_crawl_applies_schema_changes_and_logs_missing_objects(
    spark, inbox, lake
):
    def write_partition(table, day, schema, *rows):
        DailyTable(lake, f"silver/{table}").write(
            make_df(spark, schema, rows), date(2024, 5, day)
        )

    write_partition("dm", 1, "age int, old string", (1, "x"), (2, "y"))
    write_partition("gone", 1, "n long", (1,))
    silver.silver_catalog_crawl(spark, str(inbox), lake.root)
    assert column(spark.table("silver_dm"), "old") == ["x", "y"]
    write_partition("dm", 2, "age double, new boolean", (3.0, True))
    write_partition("gone", 1, "n long")
    with settings(spark, {DATABASE_SETTING: "crawled"}):
        catalog_df = silver.silver_catalog_crawl(spark, str(inbox), lake.root)

    column_metadata = collect_sorted(
        catalog_df.filter("table_name = 'dm'"), "column_name", "dtype", "is_missing"
    )
    assert column_metadata == [
        ("age", "double", False),
        ("new", "boolean", False),
        ("old", "string", True),
        ("processing_date", "date", False),
        ("processing_ts", "timestamp", False),
    ]
    table_stats = collect_sorted(
        catalog_df.filter("is_partition_key"),
        "partition_count",
        "record_count",
        "is_missing",
    )
    assert table_stats == [(1, 1, True), (2, 3, False)]
    assert column(spark.table("crawled.silver_dm"), "new") == [None, None, True]
    logged_objects = {
        (entry["kind"], entry["name"])
        for entry in read_json_lines(lake.path(SILVER_CATALOG_LOG))
    }
    assert logged_objects >= {
        ("table", "gone"),
        ("partition", "2024-05-01"),
        ("column", "old"),
    }


def test_silver_load_writes_without_sort(spark, odd_data, lake, tmp_path):
    with capture_write_operators(spark, tmp_path) as operators:
        silver.bronze_to_silver_run(spark, odd_data, lake.root)
    for name in ("dm", "ae", "vs", "lb"):
        assert "Sort" not in operators[lake.path(f"silver/{name}")]
        assert "Sort" not in operators[lake.path(f"quarantine/dropped/{name}")]


def test_silver_load_with_run_events_writes_without_sort(
    spark, odd_data, lake, tmp_path
):
    with capture_write_operators(spark, tmp_path) as operators:
        silver.run_event_emission(spark, odd_data, lake.root)
    for name in ("dm", "ae", "vs", "lb"):
        assert "Sort" not in operators[lake.path(f"silver/{name}")]


def test_lab_load_adds_audit_columns_and_writes_without_sort(
    spark, inbox, lake, tmp_path
):
    data_dir = write_input_tables(
        inbox, raw_lb=make_bronze_rows({}, {"usubjid": None}, {}, **LAB)
    )
    with capture_write_operators(spark, tmp_path) as operators:
        assert column(
            silver.silver_lab_results(spark, data_dir, lake.root), "row_id"
        ) == [1, 3]
    assert "Sort" not in operators[lake.path("silver/lb")]
    audit_columns = [("processing_ts", "timestamp"), ("processing_date", "date")]
    assert lake.read("silver/lb").dtypes[-2:] == audit_columns


def test_reprocessing_writes_without_sort(spark, odd_data, lake, tmp_path):
    with capture_write_operators(spark, tmp_path) as operators:
        silver.silver_reprocess_diff(spark, odd_data, lake.root)
    for name in ("ae", "vs", "lb"):
        assert "Sort" not in operators[lake.path(f"silver_reprocessed/{name}")]
