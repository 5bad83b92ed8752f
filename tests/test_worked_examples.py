"""Tests for reports on small inputs, with hand-calculated expected values at threshold boundaries."""

import hashlib
import json
import math
from datetime import date

import pytest

from cohortlake.plans import analytics, contracts, lineage, quality, validation
from tests.support import (
    ADVERSE_EVENT,
    LAB,
    SUBJECT,
    VITAL,
    timestamp_at,
    make_bronze_rows,
    make_contract_version,
    write_input_tables,
    write_study_tables,
    make_lineage_event,
    records,
    run_message,
    collect_sorted,
)


def test_signal_requires_p_value_below_five_percent(spark, inbox):
    arms = {
        "p": "PLACEBO",
        "l": "TREATMENT_LOW",
        "h": "TREATMENT_HIGH",
        "x": "SCREEN FAILURE",
    }
    subjects = [
        {"usubjid": f"{code}{n}", "arm": arm}
        for code, arm in arms.items()
        for n in (0, 1)
    ]
    subjects_by_term = {
        "Rash": "h0 h0 h1 x0",
        "Cough": "l0 h0 h1",
        "All": "p0 p1 l0 l1 h0 h1",
        None: "p0",
    }
    events = [
        {"aedecod": term, "usubjid": s}
        for term, subject_ids in subjects_by_term.items()
        for s in subject_ids.split()
    ]
    tables = {
        "raw_dm": make_bronze_rows(*subjects, **SUBJECT),
        "raw_ae": make_bronze_rows(*events, **ADVERSE_EVENT),
    }
    signals = collect_sorted(
        analytics.adverse_event_signals(spark, write_study_tables(inbox, **tables))
    )
    assert signals == [
        ("All", 2, 2, 2, 100, 100, 100, None, None, False),
        (
            "Cough",
            0,
            1,
            2,
            0,
            50,
            100,
            pytest.approx(4),
            pytest.approx(math.exp(-2)),
            False,
        ),
        # The p-value is 0.0498, just below the 0.05 threshold.
        (
            "Rash",
            0,
            0,
            2,
            0,
            0,
            100,
            pytest.approx(6),
            pytest.approx(math.exp(-3)),
            True,
        ),
    ]


def test_lab_abnormality_thresholds_are_exclusive(spark, inbox):
    results = {
        "at": [("ALT", 168.0), ("HGB", 10.0), ("CREAT", 1.05)],
        "beyond": [("ALT", 168.1), ("ALT", 999.0), ("HGB", 9.99), ("CREAT", 1.06)],
        "missing": [("ALT", math.inf), ("HGB", None), ("CREAT", math.nan)],
    }
    labs = [
        {"usubjid": s, "lbtestcd": t, "lbstresn": v}
        for s in results
        for t, v in results[s]
    ]
    baseline = {"lbtestcd": "CREAT", "visit": "BASELINE"}
    labs += [
        {**baseline, "usubjid": s, "lbstresn": value}
        for s in results
        for value in (0.6, 0.8)
    ]
    subjects = [
        *({"usubjid": subject_id} for subject_id in results),
        {"usubjid": "no arm", "arm": None},
    ]
    data_dir = write_study_tables(
        inbox,
        raw_dm=make_bronze_rows(*subjects, **SUBJECT),
        raw_lb=make_bronze_rows(*labs, **LAB),
    )
    assert collect_sorted(analytics.significant_lab_abnormalities(spark, data_dir)) == [
        (criterion, *arm_stats)
        for criterion in ("ALT > 3x ULN", "CREAT > 1.5x baseline", "HGB < 10")
        for arm_stats in ((None, 1, 0, 0.0), ("PLACEBO", 3, 1, 33.3))
    ]


def test_standardized_results_are_converted_and_rounded_half_to_even(spark, inbox):
    cases = [
        ("TEMP", "98.69", "F", 37.1),
        ("WEIGHT", " 100 ", "LB", None),
        ("HEIGHT", "67.5", "in", 171.5),
        ("HR", "72.5", "F", 72.0000009),
        ("HR", "73.5", None, 74.000002),
        ("HR", "36,6", None, None),
    ]
    vitals = [
        dict(zip(("vstestcd", "vsorres", "vsorresu", "vsstresn"), case))
        for case in cases
    ]
    labs = [
        {"lbtestcd": test_code, "lborres": "0.125", "lbstresn": math.nan}
        for test_code in ("CREAT", "ALT")
    ]
    data_dir = write_input_tables(
        inbox, raw_vs=make_bronze_rows(*vitals), raw_lb=make_bronze_rows(*labs)
    )
    audit_df = validation.result_standardization_audit(spark, data_dir)
    assert collect_sorted(audit_df, "domain", "row_id", "derived_value", "problem") == [
        ("LB", 1, 0.12, "missing"),
        ("LB", 2, 0.1, "missing"),
        ("VS", 1, 37.0, "differs"),
        ("VS", 2, 45.4, "missing"),
        ("VS", 3, 171.4, "differs"),
        ("VS", 5, 74.0, "differs"),
    ]


def test_top_lab_results_are_ordered_by_absolute_deviation_then_id_with_nulls_last(
    spark, inbox
):
    labs = make_bronze_rows(
        {"lbstresn": 9.0, "lbornrhi": 0.0},
        {"lbstresn": 84.0},
        {"lbstresn": 3.5, "lbnrind": "LOW"},
        {"lbstresn": 14.0},
        {"lbstresn": 59.5},
        {"lbstresn": 999.0, "lbnrind": "high"},
        {"lbstresn": 999.0, "usubjid": "unknown"},
        *[{}] * 100,
        lbnrind="HIGH",
        **LAB,
    )
    data_dir = write_study_tables(inbox, raw_dm=make_bronze_rows(SUBJECT), raw_lb=labs)
    top_results = records(analytics.labs_outside_range_top(spark, data_dir))
    expected = [
        (4, -75.0),
        (2, 50.0),
        (3, 50.0),
        (5, 6.3),
        *((n, None) for n in (1, *range(8, 103))),
    ]
    assert [
        (row["row_id"], row["pct_outside_range"]) for row in top_results
    ] == expected


def test_contract_diff_detects_column_type_and_constraint_changes(spark, inbox):
    old_contract = make_contract_version(
        {"name": "gone", "dtype": "string"},
        {"name": "age", "dtype": "float64", "min_value": 0.0, "is_unique": False},
        {
            "name": "sex",
            "dtype": "string",
            "nullable": True,
            "allowed_values": ["M", "F"],
        },
    )
    new_contract = make_contract_version(
        {"name": "new", "dtype": "string"},
        {"name": "age", "dtype": "int64", "min_value": 18.0, "pattern": ""},
        {"name": "sex", "dtype": "int64", "allowed_values": ["F", "M", "F"]},
    )
    data_dir = write_input_tables(
        inbox, contract_versions=[old_contract, {**new_contract, "contract_id": 2}]
    )
    assert collect_sorted(contracts.contract_version_diff(spark, data_dir)) == [
        (2, "age", "dtype", "type_changed", False),
        (2, "age", "min_value", "constraint_added", None),
        (2, "age", "min_value", "constraint_removed", None),
        (2, "gone", "dtype", "column_removed", True),
        (2, "new", "dtype", "column_added", False),
        (2, "sex", "dtype", "type_changed", True),
        (2, "sex", "nullable", "nullable_changed", None),
    ]


def test_primary_key_violations_distinguish_exact_duplicates_from_conflicts(
    spark, inbox
):
    nan_result = {"vsstresn": math.nan}
    null_key = {"usubjid": None, "vsseq": None}
    rows = make_bronze_rows(
        nan_result,
        {**nan_result, "file_id": 2},
        {"vsseq": 2},
        null_key,
        {**null_key, "visit": ""},
        **VITAL,
    )
    assert collect_sorted(
        validation.primary_key_violations(spark, write_study_tables(inbox, raw_vs=rows))
    ) == [
        ("VS", None, None, 2, 1, 2, timestamp_at(minutes=4), timestamp_at(minutes=5)),
        ("VS", "a", 1, 2, 2, 1, timestamp_at(minutes=1), timestamp_at(minutes=2)),
    ]


def test_issues_are_attributed_to_the_subjects_latest_site(spark, inbox):
    subjects = make_bronze_rows(
        {"siteid": "old"}, {"siteid": "S1"}, {"siteid": "no", "age": 121}, **SUBJECT
    )
    vitals = make_bronze_rows(
        {"vsdtc": "2024-3-5", "vsnrind": "high"},
        {"vsdtc": "2024-03", "vsnrind": "H"},
        *[{"vsdtc": "2024-03-05T08:30", "vsnrind": "abnormal", "vsseq": None}] * 2,
        *[{"usubjid": None}] * 2,
        **VITAL,
    )
    issues_df = validation.site_data_issues(
        spark, write_study_tables(inbox, raw_dm=subjects, raw_vs=vitals)
    )
    assert collect_sorted(issues_df) == [
        (None, "VS", 2, 2, 0, 0, 0),
        ("S1", "VS", 4, 1, 1, 1, 1),
    ]


def test_weekly_trends_are_stable_within_tolerance(spark, inbox):
    counts_by_week = {0: (200, 0), 1: (210, 1), 2: (199, 2), 4: (5, 0)}
    rows = [
        {
            "ingested_at": timestamp_at(weeks=week),
            "usubjid": None if n < quarantined_count else "a",
        }
        for week, (received_count, quarantined_count) in counts_by_week.items()
        for n in range(received_count)
    ]
    trends_df = quality.quality_weekly_trends(
        spark, write_study_tables(inbox, raw_vs=make_bronze_rows(*rows, **VITAL))
    )
    assert collect_sorted(trends_df.drop("domain")) == [
        (date(2024, 1, 1), 200, 0, None, None, None, None, None),
        (date(2024, 1, 8), 210, 1, 5.0, -0.48, None, "stable", "stable"),
        (date(2024, 1, 15), 199, 2, -5.2, -0.53, 100.0, "decreasing", "degrading"),
        (date(2024, 1, 29), 5, 0, None, None, None, None, None),
    ]


def test_quality_history_tracks_dataset_across_completed_runs(spark, inbox):
    def make_quality_message(message_id, event_type, facet):
        base_message = run_message(message_id, event_type)
        outputs = [{"name": "other"}, {"name": "dm", "facets": {"dataQuality": facet}}]
        return {
            **base_message,
            "payload": json.dumps(
                {**json.loads(base_message["payload"]), "outputs": outputs}
            ),
        }

    null_counts = {"nullCount": {"a": 1, "b": 2}}
    messages = [
        make_quality_message(
            1, "COMPLETE", {"rowCount": 10, "validationPassRate": 0.98, **null_counts}
        ),
        make_quality_message(2, "FAIL", {"rowCount": 99}),
        make_quality_message(
            3,
            "COMPLETE",
            {"rowCount": 7, "validationPassRate": 0.9799, "nullCount": {}},
        ),
        make_quality_message(4, "COMPLETE", {}),
        make_quality_message(5, "COMPLETE", {"rowCount": 7}),
    ]
    history_df = lineage.dataset_quality_history(
        spark, write_input_tables(inbox, run_events=messages * 2)
    )
    columns = (
        "message_id",
        "output_position",
        "null_cells",
        "below_slo",
        "row_count_change",
    )
    assert collect_sorted(history_df, *columns) == [
        (1, 2, 3, False, None),
        (3, 2, None, True, -3),
        (4, 2, None, None, None),
        (5, 2, None, None, None),
    ]


def test_lineage_assets_use_latest_layer_and_deduplicate_events(spark, inbox):
    def make_event(name, day_offset, *layers):
        outputs = [{"location": "lake/t", "layer": layer} for layer in layers]
        return {
            **make_lineage_event("in/", name),
            "event_time": timestamp_at(days=day_offset),
            "output_assets": outputs,
        }

    events = [
        make_event("a", 0, "bronze"),
        make_event("b", 1, "silver", "gold"),
        make_event("c", 2, None),
    ]
    assets_df = lineage.lineage_assets(
        spark, write_input_tables(inbox, lineage_events=events * 2)
    )
    asset_ids = [
        hashlib.md5(location).hexdigest()[:12] for location in (b"in/", b"lake/t")
    ]
    assert collect_sorted(assets_df) == [
        ("in/", asset_ids[0], "", None, 0, 3, timestamp_at(), timestamp_at(days=2)),
        (
            "lake/t",
            asset_ids[1],
            "t",
            "gold",
            3,
            0,
            timestamp_at(),
            timestamp_at(days=2),
        ),
    ]
