"""Tests for built-in, configured and custom validation rules and the jobs that persist results."""

import json
import math

import pytest
from pyspark.sql.functions import isnotnull

from cohortlake.domains import AE, DM, LB, VS
from cohortlake.operators.governance.rules import INFO, WARNING, RowRule, TableRule
from cohortlake.operators.governance.validation import (
    apply_built_in_rules,
    build_validation_reports,
)
from cohortlake.plans import validation
from cohortlake.plans.validation.follow_up import CHANGE_AUDIT, REMEDIATION
from tests.support import (
    ADVERSE_EVENT,
    LAB,
    SUBJECT,
    VITAL,
    timestamp_at,
    make_bronze_rows,
    column,
    write_study_tables,
    make_df,
    read_json_lines,
    notice,
    collect_sorted,
)

# Per domain: a valid base row and a list of (column overrides, expected failed rules).
CASES = {
    DM: (
        SUBJECT,
        [
            ({"age": None, "sex": "undifferentiated", "rfstdtc": "2024-1-5"}, ""),
            ({"usubjid": None, "age": 120}, "DM_002"),
            ({"age": 121, "arm": None}, "DM_003,DM_005"),
            ({"age": -1, "sex": None}, "DM_003,DM_004"),
            ({"sex": "MALE", "rfstdtc": None}, "DM_004,DM_006"),
            ({"sex": "", "rfstdtc": "2024-02-30"}, "DM_004,DM_006"),
        ],
    ),
    AE: (
        ADVERSE_EVENT,
        [
            ({"aeterm": "", "aesev": "mild", "aestdtc": "2024-02-01"}, ""),
            ({"usubjid": None, "aeterm": None}, "AE_001,AE_002"),
            ({"aesev": "EXTREME", "aeser": None}, "AE_003,AE_004"),
            ({"aestdtc": "2024-2-1", "aeendtc": "2024-10-01"}, "AE_005"),
        ],
    ),
    VS: (
        VITAL,
        [
            ({"vsstresn": math.nan}, ""),
            ({"vsstresn": 250.0}, ""),
            ({"usubjid": None, "vstestcd": None, "vsstresn": 0.0}, "VS_001,VS_002"),
            ({"vsstresn": -1.0}, "VS_003,VS_004"),
            ({"vstestcd": "HR", "vsstresn": math.inf}, "VS_004"),
        ],
    ),
    LB: (
        LAB,
        [
            ({"lbornrlo": math.nan, "lbnrind": "abnormal"}, ""),
            ({"usubjid": None, "lbtestcd": None}, "LB_001,LB_002"),
            ({"lbnrind": "H", "lbornrlo": 56.0}, "LB_003,LB_004"),
        ],
    ),
}


@pytest.mark.parametrize("domain", CASES, ids=lambda domain: domain.code)
def test_rows_fail_exactly_the_expected_rules(spark, domain):
    valid_row, cases = CASES[domain]
    rows = make_bronze_rows(
        *({**overrides, "file_id": n} for n, (overrides, _) in enumerate(cases)),
        **valid_row,
    )
    result_df = apply_built_in_rules(domain, make_df(spark, domain.table, rows))
    expected = [
        (row_id, failed_rules)
        for row_id, (_, failed_rules) in enumerate(cases, start=1)
    ]
    assert collect_sorted(result_df, "row_id", "failed_rules") == expected


def test_info_rule_is_reported_but_does_not_change_the_status(spark):
    rules = [RowRule("note", "Every row is noted", INFO, "true")]
    report_df = build_validation_reports(
        make_df(spark, "raw_dm", make_bronze_rows(SUBJECT)), rules
    )
    assert collect_sorted(
        report_df, "checks_passed", "errors", "warnings", "status"
    ) == [(0, 0, 0, "passed")]


@pytest.fixture
def three_files(inbox):
    row_overrides = [
        {"file_id": 1},
        {"file_id": 2, "arm": None},
        {"file_id": 3},
        {"file_id": 3},
    ]
    return write_study_tables(inbox, raw_dm=make_bronze_rows(*row_overrides, **SUBJECT))


def test_validation_report_is_persisted_for_each_file(spark, three_files, lake):
    reports_df = validation.validation_report_run(
        spark, three_files, lake.root, domain="dm"
    )
    expected_statuses = ["passed", "passed_with_warnings", "failed"]
    assert collect_sorted(reports_df, "file_id", "status") == list(
        enumerate(expected_statuses, start=1)
    )
    for report in read_json_lines(lake.path("metadata/quality/file_reports")):
        assert report["source"].endswith("raw_dm.parquet") and report["validated_at"]
        assert len(report["results"]) == report["total_checks"] == 6
    with pytest.raises(ValueError, match="Unknown domain"):
        validation.validation_report_run(spark, three_files, domain="XX")


def test_input_is_split_into_validated_and_quarantined_rows(spark, three_files, lake):
    validation.quarantine_records(spark, three_files, lake.root)
    validated_df = lake.atomic("validated/dm").read()
    assert collect_sorted(validated_df, "row_id", "warnings") == [
        (1, ""),
        (2, "DM_005"),
    ]
    rejected_df = (
        lake.atomic("quarantine/rejected/dm").read().filter(isnotnull("run_id"))
    )
    assert collect_sorted(rejected_df, "row_id", "age", "failed_rules") == [
        (n, 40, "DM_001") for n in (3, 4)
    ]


def test_rule_execution_errors_are_reported_without_blocking_other_rules(
    spark, three_files, lake, tmp_path
):
    rules_file = tmp_path / "rules.yaml"
    rules_file.write_text("""
        domain: DM
        rules:
          - {name: adult, type: range, column: AGE, min: 18, severity: warning}
          - {name: no_column, type: not_null, column: height, severity: warning}
          - {name: no_type, type: telepathy, column: age}
    """)
    extra_rules = [
        TableRule(
            "own", "Picks by table", WARNING, lambda df: df.filter("file_id = 3")
        ),
        TableRule("raises", "Fails in Python", WARNING, lambda df: 1 / 0),
        RowRule("bad_value", "Fails on the data", WARNING, "CAST(sex AS INT) > 0"),
    ]
    results_df = validation.configured_rules_run(
        spark,
        three_files,
        lake.root,
        rules_file=str(rules_file),
        extra_rules=extra_rules,
    )
    assert collect_sorted(
        results_df, "rule_name", "severity", "records_failed", "rule_broken"
    ) == [
        ("adult", "warning", 0, False),
        ("bad_value", "error", 4, True),
        ("no_column", "error", 4, True),
        ("no_type", "error", 4, True),
        ("own", "warning", 2, False),
        ("raises", "error", 4, True),
    ]
    (report,) = read_json_lines(lake.path("metadata/quality/study_reports"))
    error_messages = {
        result["rule_name"]: result.get("error_message") for result in report["results"]
    }
    assert (
        "height" in error_messages["no_column"]
        and "CAST_INVALID_INPUT" in error_messages["bad_value"]
    )


def test_failed_ids_are_truncated_but_all_failures_are_counted(spark, three_files):
    failed_ids_df = validation.validation_failed_ids(spark, three_files, per_rule=2)
    assert collect_sorted(
        failed_ids_df, "rule_name", "list_position", "row_id", "records_failed"
    ) == [
        ("DM_001", 1, 1, 4),
        ("DM_001", 2, 2, 4),
        ("DM_005", 1, 2, 1),
    ]


def test_invalid_rules_file_entries_are_flagged_as_broken(spark, three_files, tmp_path):
    valid_rule = {"name": "good", "type": "not_null", "column": "age"}
    entries = [
        valid_rule,
        valid_rule,
        {"type": "not_null", "column": "age"},
        "no mapping",
        None,
    ]
    entries += [
        {**valid_rule, "name": "null", "column": None},
        {**valid_rule, "name": "list", "column": ["age"]},
    ]
    entries += [{**valid_rule, "name": "nested", "type": "range", "min": {"a": 1}}]
    (tmp_path / "rules.json").write_text(json.dumps({"domain": "DM", "rules": entries}))
    results_df = validation.configured_rules_run(
        spark, three_files, rules_file=f"{tmp_path}/rules.json"
    )
    invalid_rule_names = [
        "entry 3",
        "entry 4",
        "entry 5",
        "good (2)",
        "list",
        "nested",
        "null",
    ]
    assert column(results_df.filter("rule_broken"), "rule_name") == invalid_rule_names
    assert collect_sorted(
        results_df.filter("NOT rule_broken"), "rule_name", "passed"
    ) == [("good", True)]


def test_incremental_runs_preserve_earlier_reports_and_quarantined_rows(
    spark, three_files, tmp_path, lake
):
    invalid_rows = make_bronze_rows(
        *({"usubjid": f"s{n}", "sex": None} for n in range(101)),
        first_id=10,
        file_id=4,
        **SUBJECT,
    )
    incremental_dir = write_study_tables(tmp_path / "later", raw_dm=invalid_rows)
    for data_dir in (three_files, incremental_dir, incremental_dir):
        archive_df = validation.validation_report_archive(spark, data_dir, lake.root)
        rejected_df = validation.quarantine_records(spark, data_dir, lake.root)
    assert collect_sorted(archive_df.drop("domain", "usubjid")) == [
        (1, "passed", None, 0, None, None),
        (2, "passed_with_warnings", "DM_005", 1, 1, 2),
        (3, "failed", "DM_001", 2, 1, 3),
        (3, "failed", "DM_001", 2, 2, 4),
        *((4, "failed", "DM_004", 101, n + 1, n + 10) for n in range(100)),
    ]
    assert (
        rejected_df.count(),
        lake.atomic("quarantine/rejected/dm").read().count(),
    ) == (101, 103)


def test_quarantined_rows_are_resolved_by_next_valid_version(spark, inbox, lake):
    invalid_severity = {"aesev": "EXTREME"}
    rows = make_bronze_rows(
        {},
        invalid_severity,
        {"ingested_at": timestamp_at(days=1)},
        {"ingested_at": timestamp_at(minutes=2, seconds=1.9)},
        {**invalid_severity, "ingested_at": timestamp_at(days=1), "file_id": 2},
        {**invalid_severity, "aeseq": None},
        {"aeseq": None},
        **ADVERSE_EVENT,
    )
    notices = [notice(1, "landing/edc/ae/a+b.exe")] * 2
    data_dir = write_study_tables(inbox, raw_ae=rows, landing_files=notices)
    resolutions_df = validation.quarantine_resolution(spark, data_dir, lake.root)
    assert collect_sorted(resolutions_df.drop("domain", "usubjid", "failed_rules")) == [
        (2, "edc", "landing/edc/ae/a b.exe", "resolved", 4, 1),
        (5, None, None, "open", None, None),
        (6, "edc", "landing/edc/ae/a b.exe", "unidentified", None, None),
    ]
    remediation_df = lake.atomic(f"{REMEDIATION}/ae").read()
    assert collect_sorted(remediation_df, "row_id", "aesev") == [
        (5, "EXTREME"),
        (6, "EXTREME"),
    ]


def test_change_audit_ignores_equivalent_values_and_is_idempotent(spark, inbox, lake):
    rows = make_bronze_rows(
        {"vsstresn": 0.0},
        {"vsstresn": -0.0},
        {"vsstresn": math.nan, "visit": ""},
        {"vsstresn": math.inf, "visit": ""},
        {"vsseq": None},
        {"vsseq": None, "visit": "other"},
        **VITAL,
    )
    data_dir = write_study_tables(inbox, raw_vs=rows)
    for _ in range(2):
        changes_df = validation.record_change_audit(spark, data_dir, lake.root)
    columns = "row_id column_name previous_row_id old_text new_text old_number new_number".split()
    expected = [
        (3, "visit", 2, None, "", None, None),
        (3, "vsstresn", 2, None, None, 0.0, None),
    ]
    assert (
        collect_sorted(changes_df, *columns)
        == collect_sorted(lake.atomic(CHANGE_AUDIT).read(), *columns)
        == expected
    )
