"""Tests for schema contract enforcement on files and tables, and for the contract registry."""

import hashlib
import json
import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from cohortlake.domains import AE, DM
from cohortlake.operators.governance.table_contracts import (
    ColumnContract,
    TableContract,
    check_schema,
    validate_table,
)
from cohortlake.plans import contracts
from cohortlake.plans.contracts.enforcement import built_in_contract
from cohortlake.plans.contracts.store import CONTRACT_DOCUMENTS
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.schemas import SCHEMAS
from cohortlake.sources.schemas import SCHEMAS
from tests.support import (
    ADVERSE_EVENT,
    SUBJECT,
    make_arrow_table,
    make_bronze_rows,
    column,
    make_contract_version,
    write_input_tables,
    write_study_tables,
    make_df,
    read_json_lines,
    notice,
    records,
    run_sql_file,
    collect_sorted,
)


def test_gate_accepts_alerts_and_quarantines(spark, inbox, lake):
    def make_notification(file_id, dtype="int32", contract_id=1):
        schema = [{"name": "age", "dtype": dtype}]
        return notice(file_id, "a.parquet", contract_id=contract_id, file_schema=schema)

    ages = {1: [40], 2: [150] + [40] * 19, 3: [None] + [40] * 18, 4: [40], 5: [150]}
    rows = (
        {"file_id": file_id, "age": age} for file_id in ages for age in ages[file_id]
    )
    spec = {"name": "age", "dtype": "float64", "nullable": False, "max_value": 120.0}
    data_dir = write_study_tables(
        inbox,
        raw_dm=make_bronze_rows(*rows),
        landing_files=[
            make_notification(1),
            make_notification(2),
            make_notification(3),
            make_notification(4, "object"),
            make_notification(5, contract_id=None),
        ],
        contract_versions=[make_contract_version(spec)],
    )
    results_df = contracts.contract_gate_run(spark, data_dir, lake.root)

    actions = ["accept", "alert", "quarantine", "quarantine"]
    assert collect_sorted(results_df, "file_id", "action") == list(
        enumerate(actions, start=1)
    )
    assert column(lake.atomic("promoted/dm").read(), "file_id") == [1, *[2] * 20, 5]
    assert column(lake.atomic("quarantine/contract/dm").read(), "file_id") == [
        *[3] * 19,
        4,
    ]
    (alert,) = read_json_lines(lake.path("metadata/contracts/alerts"))
    assert alert["column_checks"] == [
        {"column_name": "age", "check_name": "max_value", "failed_count": 1},
        {"column_name": "age", "check_name": "not_null", "failed_count": 0},
    ]
    results = {
        r["file_id"]: r
        for r in read_json_lines(lake.path("metadata/contracts/results"))
    }
    assert [change["new_value"] for change in results[4]["changes"]] == ["string"]


def test_registry_round_trips_settings_and_hashes_any_column_name(spark, inbox, lake):
    specs = [
        {
            "name": 'größe "😀"',
            "dtype": "int64",
            "nullable": False,
            "max_value": math.inf,
        },
        {
            "name": None,
            "allowed_values": ["", None],
            "is_unique": True,
            "pattern": "\\d",
        },
    ]
    data_dir = write_study_tables(
        inbox, contract_versions=[make_contract_version(*specs)]
    )
    schema_json = json.dumps(
        [[s["name"], s.get("dtype"), s.get("nullable")] for s in specs]
    )
    registry_df = contracts.contract_registry(spark, data_dir, lake.root)
    assert column(registry_df, "schema_hash") == [
        hashlib.md5(schema_json.encode()).hexdigest()[:8]
    ]
    reloaded_df = lake.read(CONTRACT_DOCUMENTS, SCHEMAS["contract_versions"], "json")
    assert records(reloaded_df) == records(
        Inputs(spark, data_dir).read("contract_versions")
    )


@pytest.mark.parametrize(
    ("mode", "breaking"),
    [("backward", ["gone"]), ("forward", ["extra"]), ("full", ["gone"]), ("none", [])],
)
def test_compatibility_mode_determines_breaking_changes(spark, mode, breaking):
    types = {
        "gone": "string",
        "widened": "float64",
        "day": "datetime64",
        "retyped": "int64",
    }
    contract = TableContract(
        "c", "1", "DM", [ColumnContract(*c) for c in types.items()], mode
    )
    df = make_df(spark, "extra string, widened int, day date, retyped double", [])
    changes_df = check_schema(df, contract)
    assert column(changes_df, "column_name") == ["extra", "gone", "retyped"]
    assert column(changes_df.filter("is_breaking"), "column_name") == [
        *breaking,
        "retyped",
    ]


def test_table_with_missing_columns_and_invalid_values_is_quarantined(spark):
    df = make_df(
        spark, "usubjid string, age int, note string", [("a", 40, "x"), ("a", 150, "x")]
    )
    result_cols = (
        "schema_changes",
        "breaking_changes",
        "total_records",
        "failed_records",
        "action",
    )
    strict = built_in_contract(DM)
    assert collect_sorted(validate_table(df, strict), *result_cols) == [
        (14, 13, 2, 2, "quarantine")
    ]
    lenient = replace(strict, compatibility_mode="none")
    assert collect_sorted(validate_table(df.select("note"), lenient), *result_cols) == [
        (16, 0, 2, 0, "alert")
    ]


def test_contract_document_results_match_sql_checks(spark, study_data, tmp_path):
    contract_path = tmp_path / "contract.json"
    contract_path.write_text(json.dumps(built_in_contract(AE).to_document()))
    assert TableContract.from_document(
        json.loads(contract_path.read_text())
    ) == built_in_contract(AE)

    def count_failures(name):
        return sum(
            run_sql_file(f"contract_checks_{name}", study_data)[
                "failed_count"
            ].to_pylist()
        )

    expected = [
        ("standard_ae", 1, count_failures("adverse_events")),
        ("standard_dm", 3, count_failures("demographics")),
    ]
    result_cols = ("contract_name", "schema_changes", "failed_records")
    assert (
        collect_sorted(
            contracts.contract_table_verdicts(spark, study_data), *result_cols
        )
        == expected
    )
    results_df = contracts.contract_table_verdicts(
        spark, study_data, contract_files=[str(contract_path)]
    )
    assert collect_sorted(results_df, *result_cols) == expected[:1]


def test_gate_preserves_earlier_files_and_reroutes_file_when_action_changes(
    spark, tmp_path, lake
):
    def run_gate(file_id, max_value):
        schema = [{"name": "age", "dtype": "int64"}]
        data_dir = write_study_tables(
            tmp_path / f"{file_id}-{max_value}",
            raw_dm=make_bronze_rows({"file_id": file_id, "age": 130}, first_id=file_id),
            landing_files=[
                notice(file_id, "a.parquet", contract_id=1, file_schema=schema)
            ],
            contract_versions=[
                make_contract_version({**schema[0], "max_value": max_value})
            ],
        )
        contracts.contract_gate_run(spark, data_dir, lake.root)

    for file_id, max_value in [(1, 120.0), (2, 120.0), (2, 140.0)]:
        run_gate(file_id, max_value)
    results_df = lake.atomic("metadata/contracts/results").read()
    assert collect_sorted(results_df, "file_id", "action") == [
        (1, "quarantine"),
        (2, "accept"),
    ]
    assert column(lake.atomic("quarantine/contract/dm").read(), "file_id") == [1]
    assert column(lake.atomic("promoted/dm").read(), "file_id") == [2]


def test_table_validation_detects_schema_drift_across_files(spark, inbox):
    def validate_adverse_events():
        results_df = contracts.contract_table_verdicts(spark, str(inbox))
        result_cols = ("schema_changes", "breaking_changes", "total_records", "action")
        return collect_sorted(
            results_df.filter("contract_name = 'standard_ae'"), *result_cols
        )

    write_input_tables(inbox, raw_dm=make_bronze_rows(SUBJECT))
    valid_table = make_arrow_table(
        SCHEMAS["raw_ae"], make_bronze_rows(ADVERSE_EVENT, studyid="s", domain="AE")
    ).drop(["aeacn"])
    (inbox / "raw_ae.parquet").mkdir()
    pq.write_table(valid_table, inbox / "raw_ae.parquet" / "first.parquet")
    assert validate_adverse_events() == [(0, 0, 1, "accept")]
    drifted_table = valid_table.drop(["aedecod", "aebodsys", "aeseq"])
    drifted_table = drifted_table.append_column("aeseq", [["one"]]).append_column(
        "extra", [[1]]
    )
    pq.write_table(drifted_table, inbox / "raw_ae.parquet" / "second.parquet")
    assert validate_adverse_events() == [(4, 3, 2, "quarantine")]
