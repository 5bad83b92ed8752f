"""Tests for the governed refresh, file exports and submission packages."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cohortlake.domains import AE
from cohortlake.functions.hashing import checksum, row_hash
from cohortlake.operators.governance.lineage import build_edges
from cohortlake.plans import gold, publishing
from cohortlake.plans.publishing.exports import MANIFEST
from cohortlake.plans.publishing.governed_refresh import GovernedRefresh
from cohortlake.plans.publishing.submission import UNATTRIBUTED
from cohortlake.plans.silver import run_event_emission
from cohortlake.sources.formats import FILE_FORMATS
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.run_log import EMITTED_EVENTS_PATH
from cohortlake.sources.stage_log import read_stage_events
from tests.support import (
    ADVERSE_EVENT,
    SUBJECT,
    VITAL,
    assert_same_rows,
    timestamp_at,
    make_bronze_rows,
    column,
    make_contract_version,
    write_input_tables,
    write_study_tables,
    read_json_lines,
    notice,
    records,
    run_message,
    run_sql_file,
    collect_sorted,
    capture_write_plans,
)


def test_interrupted_refresh_resumes_without_duplicates_or_new_rows(
    spark, inbox, lake, monkeypatch
):
    subjects = make_bronze_rows(
        {"file_id": 1, "usubjid": "held with its file"},
        {"file_id": 2, "usubjid": "held by a rule", "sex": "X"},
        {"file_id": 2},
        {"file_id": 3, "age": None},
        **SUBJECT,
    )
    data_dir = write_study_tables(
        inbox,
        raw_dm=subjects,
        raw_ae=make_bronze_rows(
            {}, {"usubjid": "held by a rule"}, file_id=4, **ADVERSE_EVENT
        ),
        landing_files=[notice(1, "a.parquet", contract_id=1, file_schema=[])],
        contract_versions=[make_contract_version({"name": "age"})],
    )
    write_silver = GovernedRefresh.write_silver

    def fail_after_write(refresh):
        write_silver(refresh)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(GovernedRefresh, "write_silver", fail_after_write)
        publishing.governed_refresh_run(spark, data_dir, lake.root)
    write_input_tables(
        inbox, raw_dm=make_bronze_rows({"usubjid": "came later"}, first_id=9, **SUBJECT)
    )
    monkeypatch.setattr(
        GovernedRefresh, "gate_files", lambda _: pytest.fail("gated twice")
    )
    reconciliation_df = publishing.governed_refresh_run(spark, data_dir, lake.root)

    assert collect_sorted(reconciliation_df)[:2] == [
        ("AE", 2, 0, 0, 0, 2, 1),
        ("DM", 4, 1, 1, 1, 1, 0),
    ]
    assert collect_sorted(
        lake.read("quarantine/refresh/*/dm/*"), "row_id", "outcome", "reason"
    ) == [
        (1, "held_by_contract", "contract 1: 1 breaking changes, 0 failing cells"),
        (2, "held_by_rules", "DM_004"),
        (3, "superseded", "replaced by row 4"),
    ]
    assert column(lake.read("silver_governed/dm"), "row_id") == [4]
    stage_events_df = read_stage_events(lake)
    stages = [
        stage
        for _, stage in collect_sorted(
            stage_events_df, "event_time", "transformation_logic"
        )
    ]
    assert stages == ["contract_gate", "rules", "deduplication", "silver", "gold"]
    assert lake.path("gold/dim_subject") in column(
        build_edges(stage_events_df), "target_location"
    )
    event_counts = Counter(
        event["eventType"] for event in read_json_lines(lake.path(EMITTED_EVENTS_PATH))
    )
    assert (event_counts["START"], event_counts["FAIL"], event_counts["COMPLETE"]) == (
        2,
        1,
        1,
    )


def test_subject_surrogate_keys_are_stable_across_jobs(spark, inbox, lake):
    def collect_keys(df):
        return set(collect_sorted(df, "usubjid", "subject_key"))

    rows = make_bronze_rows({}, {"file_id": 2, "age": 41}, **SUBJECT)
    data_dir = write_study_tables(
        inbox,
        raw_dm=rows,
        raw_ae=make_bronze_rows(ADVERSE_EVENT),
        raw_vs=make_bronze_rows(VITAL),
    )
    publishing.governed_refresh_run(spark, data_dir, lake.root)
    assert (
        collect_keys(spark.table("dim_subject"))
        == collect_keys(gold.dim_subject(spark, data_dir))
        == {("a", 1)}
    )
    late_row = {"file_id": 4, "ingested_at": timestamp_at(days=-1)}
    write_input_tables(
        inbox, raw_dm=make_bronze_rows({"file_id": 3}, late_row, first_id=9, **SUBJECT)
    )
    publishing.governed_refresh_run(spark, data_dir, lake.root)
    assert collect_keys(spark.table("dim_subject")) == {("a", 1)}
    for job in (gold.fact_adverse_events, gold.fact_vital_signs, gold.dim_subject):
        assert collect_keys(job(spark, data_dir, lake.root)) == {("a", 1)}


def test_refresh_does_not_shuffle_on_row_id(spark, odd_data, lake):
    with capture_write_plans(spark) as plans:
        publishing.governed_refresh_run(spark, odd_data, lake.root)
    assert any("silver_governed" in path for path in plans)
    assert not [
        path for path, plan in plans.items() if re.search(r"partitioning\(row_id", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        publishing.governed_refresh_run,
        publishing.landing_to_gold_run,
        run_event_emission,
    ],
)
def test_run_with_missing_input_emits_fail_event(spark, inbox, lake, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(inbox), lake.root)
    event_counts = Counter(
        event["eventType"] for event in read_json_lines(lake.path(EMITTED_EVENTS_PATH))
    )
    assert (
        event_counts.keys() == {"START", "FAIL"}
        and event_counts["START"] == event_counts["FAIL"]
    )


def test_similar_study_ids_get_distinct_folders_and_unattributed_runs_are_counted(
    spark, inbox
):
    rows = make_bronze_rows(
        *({"studyid": study_id} for study_id in ("ST/1", "ST 1", "ST_1")), **SUBJECT
    )
    data_dir = write_study_tables(
        inbox, raw_dm=rows, run_events=[run_message(1, "START")]
    )
    manifest_df = publishing.regulatory_audit_package(spark, data_dir).filter(
        "record_count > 0"
    )
    assert len(set(column(manifest_df.filter("item = 'dataset_dm'"), "folder"))) == 3
    assert (None, UNATTRIBUTED, 1) in collect_sorted(
        manifest_df, "studyid", "item", "record_count"
    )


def test_exports_round_trip_in_all_formats(spark, odd_data, lake):
    publishing.export_domain_files(spark, odd_data, lake.root)
    source_df = Inputs(spark, odd_data).read(AE.table)
    for file_format in FILE_FORMATS:
        exported_df = lake.read(
            f"export/{file_format}/ae", source_df.schema, file_format
        )
        assert_same_rows(exported_df.toArrow(), source_df.toArrow())
    (manifest,) = read_json_lines(lake.path(MANIFEST))
    assert manifest["row_counts"]["AE"] == source_df.count() and manifest["exported_at"]


def test_text_exports_are_gzip_compressed(spark, inbox, lake):
    rows = make_bronze_rows(*({"vsseq": seq} for seq in range(500)), **VITAL)
    publishing.export_domain_files(
        spark, write_study_tables(inbox, raw_vs=rows), lake.root
    )
    for file_format, prefix, line_count in (
        ("csv", b"row_id,", 501),
        ("json", b'{"row_id":', 500),
    ):
        (file,) = Path(lake.path(f"export/{file_format}/vs")).glob("part-*")
        assert file.name.endswith(f".{file_format}.gz")
        text = gzip.decompress(file.read_bytes())
        assert text.startswith(prefix) and len(text.splitlines()) == line_count
        assert file.stat().st_size < len(text) / 4


def test_audit_package_contains_all_evidence_per_study(spark, study_data, lake):
    manifest_df = publishing.regulatory_audit_package(spark, study_data, lake.root)
    study_items_df = manifest_df.filter(
        f"record_count > 0 AND item != '{UNATTRIBUTED}'"
    )
    study_items_df = study_items_df.select("studyid", "item", "record_count")
    assert_same_rows(
        study_items_df.toArrow(), run_sql_file("evidence_per_study", study_data)
    )

    (package_dir,) = Path(lake.path("submissions")).iterdir()
    for entry in records(
        manifest_df.filter("item = 'dataset_ae' AND record_count > 0")
    ):
        df = spark.read.parquet(str(package_dir / entry["folder"]))
        assert df.agg(checksum(row_hash(df.columns))).first()[0] == entry["checksum"]


def test_single_study_audit_package_excludes_other_studies(spark, odd_data):
    manifest_df = publishing.regulatory_audit_package(spark, odd_data, study="ST-2")
    all_evidence = run_sql_file("evidence_per_study", odd_data).to_pylist()
    expected = sorted(
        tuple(row.values()) for row in all_evidence if row["studyid"] == "ST-2"
    )
    study_items_df = manifest_df.filter(
        f"item != '{UNATTRIBUTED}' AND record_count > 0"
    )
    assert collect_sorted(study_items_df, "studyid", "item", "record_count") == expected
