"""Tests for stored quality reports, lineage archives and lineage traversal options."""

from datetime import date
from pathlib import Path

import pytest

from cohortlake.plans import lineage, quality
from cohortlake.plans.lineage.events import EVENT_ARCHIVE
from cohortlake.plans.lineage.runs import INVALID_MESSAGES, RUN_ARCHIVE
from cohortlake.plans.quality.reports import DAILY_METRICS
from tests.support import (
    VITAL,
    timestamp_at,
    make_bronze_rows,
    column,
    write_input_tables,
    write_study_tables,
    read_json_lines,
    make_lineage_event,
    run_message,
    collect_sorted,
)


def test_rerun_overwrites_only_requested_date_range(spark, inbox, lake):
    overrides = [{"ingested_at": timestamp_at(days=day)} for day in range(3)]
    data_dir = write_study_tables(inbox, raw_vs=make_bronze_rows(*overrides, **VITAL))
    quality.quality_domain_daily(spark, data_dir, lake.root)
    write_input_tables(inbox, raw_vs=make_bronze_rows(*overrides, first_id=4, **VITAL))
    date_range = {"first_day": "2024-01-02", "last_day": "2024-01-02"}
    quality.quality_domain_daily(spark, data_dir, lake.root, **date_range)
    stored_metrics = collect_sorted(
        lake.atomic(DAILY_METRICS).read(), "arrival_date", "duplicate_rate"
    )
    assert stored_metrics == [
        (date(2024, 1, 1), 0),
        (date(2024, 1, 2), 0.5),
        (date(2024, 1, 3), 0),
    ]


def test_daily_reports_include_health_alerts_trends_and_domain_metrics(
    spark, inbox, lake
):
    late_ts = timestamp_at(days=1, minutes=61)
    rows = make_bronze_rows(
        {}, {"ingested_at": late_ts}, {"ingested_at": late_ts, "usubjid": None}, **VITAL
    )
    data_dir = write_study_tables(inbox, raw_vs=rows)
    options = {"environment": "qa", "report_type": "daily"}
    reports_df = quality.quality_report_run(spark, data_dir, lake.root, **options)
    assert collect_sorted(reports_df, "report_date", "health", "quarantine_rate") == [
        (date(2024, 1, 1), "HEALTHY", 0),
        (date(2024, 1, 2), "CRITICAL", 1),
    ]
    healthy_report, critical_report = read_json_lines(
        lake.path("metadata/quality/daily")
    )
    assert (healthy_report["report_id"], healthy_report["alerts"]) == (
        "DQ-qa-daily-20240101",
        [],
    )
    assert critical_report["alerts"] == [
        "Freshness target missed by VS",
        "50.0% of rows quarantined",
    ]
    assert critical_report["comparison"]["quality_trend"] == "degrading"
    assert [
        metrics["latency_minutes"] for metrics in critical_report["domain_metrics"]
    ] == [61]
    with pytest.raises(ValueError, match="report type"):
        quality.quality_report_run(spark, data_dir, report_type="hourly")


def test_weekly_report_expands_to_full_week_and_compares_with_stored_reports(
    spark, inbox, lake
):
    overrides = [{"ingested_at": timestamp_at(days=day)} for day in (0, 7, 8)]
    data_dir = write_study_tables(inbox, raw_vs=make_bronze_rows(*overrides, **VITAL))
    quality.quality_report_run(spark, data_dir, lake.root, last_day="2024-01-08")
    reports_df = quality.quality_report_run(
        spark, data_dir, lake.root, first_day="2024-01-09"
    )
    assert collect_sorted(reports_df, "week_start", "total_processed") == [
        (date(2024, 1, 8), 2)
    ]
    _, latest_report = read_json_lines(lake.path("metadata/quality/weekly"))
    assert latest_report["comparison"]["volume_change_pct"] == 100


def test_traversal_respects_start_nodes_and_max_depth(spark, inbox):
    chain = [make_lineage_event(f"t{n}", f"t{n + 1}") for n in range(4)]
    data_dir = write_input_tables(
        inbox, lineage_events=[*chain, make_lineage_event("t4", "t2")]
    )
    downstream_df = lineage.lineage_downstream(
        spark, data_dir, starts=["t3", "unknown"]
    )
    assert collect_sorted(downstream_df, "depth", "event_id") == [
        (0, "t3>t4"),
        (1, "t4>t2"),
        (2, "t2>t3"),
    ]
    upstream_df = lineage.lineage_upstream(spark, data_dir, starts=["t3"], max_depth=1)
    assert collect_sorted(upstream_df, "depth", "event_id") == [
        (0, "t2>t3"),
        (1, "t1>t2"),
        (1, "t4>t2"),
    ]


def test_traversal_handles_event_with_many_inputs_and_outputs(spark, inbox):
    assets = {
        field: [{"location": f"{field[0]}{n}"} for n in range(50)]
        for field in ("input_assets", "output_assets")
    }
    events = [
        make_lineage_event("start", "i7"),
        make_lineage_event("i", "o") | assets,
        make_lineage_event("o9", "i8"),
    ]
    data_dir = write_input_tables(inbox, lineage_events=events)
    downstream_df = lineage.lineage_downstream(spark, data_dir, starts=["start"])
    assert collect_sorted(downstream_df, "depth", "event_id") == [
        (0, "start>i7"),
        (1, "i>o"),
        (2, "o9>i8"),
    ]


def test_rerun_does_not_duplicate_archived_events(spark, inbox, lake):
    for sources in (["a"], ["a", "b"]):
        data_dir = write_input_tables(
            inbox,
            lineage_events=[make_lineage_event(source, "z") for source in sources],
        )
        archived_df = lineage.lineage_event_archive(spark, data_dir, lake.root)
    assert column(archived_df, "event_id") == ["a>z", "b>z"]
    partition_path = (
        f"{EVENT_ARCHIVE.table}/type=transformation/year=2024/month=01/day=01"
    )
    assert [
        event["output_assets"] for event in read_json_lines(lake.path(partition_path))
    ] == [[{"location": "z", "record_count": 5}]] * 2


def test_run_archive_stores_all_facets_and_malformed_payloads_idempotently(
    spark, inbox, lake
):
    facets = {"custom": {"anything": [1, "two"]}}
    # The second payload is intentionally truncated.
    messages = [
        run_message(1, "START", facets),
        {**run_message(2, "START"), "payload": '{"run'},
    ]
    for _ in range(2):
        lineage.run_event_archive(
            spark, write_input_tables(inbox, run_events=messages), lake.root
        )
    (stored_event,) = read_json_lines(
        str(Path(lake.path(RUN_ARCHIVE.table), "job=load", "year=2024"))
    )
    assert stored_event["run_facets"] == facets
    invalid_df = INVALID_MESSAGES.read(lake, "payload string, problem string")
    assert collect_sorted(invalid_df) == [('{"run', "no JSON object")]


def test_daily_report_compares_first_day_to_previous_and_preserves_other_days(
    spark, inbox, lake
):
    overrides = [{"ingested_at": timestamp_at(days=day)} for day in (0, 1, 1, 3)]
    data_dir = write_study_tables(inbox, raw_vs=make_bronze_rows(*overrides, **VITAL))
    date_range = {"first_day": "2024-01-02", "last_day": "2024-01-02"}
    report_df = quality.quality_report_daily(spark, data_dir, lake.root, **date_range)
    assert collect_sorted(report_df, "total_received", "volume_change_pct") == [
        (2, 100.0)
    ]
    quality.quality_report_daily(spark, data_dir, lake.root, first_day="2024-01-03")
    stored_reports = read_json_lines(lake.path("metadata/quality/daily"))
    assert [report["report_id"][-4:] for report in stored_reports] == ["0102", "0104"]
    assert [report["comparison"].get("volume_trend") for report in stored_reports] == [
        "increasing",
        None,
    ]
