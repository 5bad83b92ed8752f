"""Tests for pseudonymization, the token vault and subject erasure."""

import hmac
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortlake import streaming
from cohortlake.domains import ALL_DOMAINS, DM
from cohortlake.plans import gold, privacy, publishing, silver, validation
from cohortlake.plans.privacy.deidentify import SECRET_SETTING
from cohortlake.plans.privacy.erasure import ERASURE_AUDIT
from cohortlake.plans.silver.load import silver_table
from cohortlake.sources.inputs import HIDE_ERASED_SETTING, Inputs
from tests.support import (
    SUBJECT,
    VITAL,
    assert_same_rows,
    timestamp_at,
    make_bronze_rows,
    column,
    make_contract_version,
    write_input_tables,
    write_study_tables,
    get_executed_plan,
    read_json_lines,
    make_lineage_event,
    notice,
    settings,
    run_sql_file,
    collect_sorted,
)

# Dummy secret used only in tests.
SECRET = "not a real secret"
ERASURE_REQUEST = {"erasure_id": 1, "usubjid": "a", "requested_at": timestamp_at()}


def test_tokens_are_hmacs_and_subject_ids_are_stored_only_in_vault(
    spark, odd_data, lake, tmp_path
):
    def compute_token(usubjid):
        if usubjid is None:
            return None
        return hmac.digest(SECRET.encode(), usubjid.encode(), "sha256").hex()

    with settings(spark, {SECRET_SETTING: SECRET}):
        options = {"environment": "prod", "vault_root": str(tmp_path / "safe")}
        tokens_df = privacy.pseudonymize_subjects(spark, odd_data, lake.root, **options)

    bronze_rows = run_sql_file("bronze_rows", odd_data).to_pylist()
    expected = sorted(
        (row["domain"], row["row_id"], compute_token(row["usubjid"]))
        for row in bronze_rows
    )
    assert collect_sorted(tokens_df, "domain", "row_id", "subject_token") == expected
    counts = tokens_df.drop("subject_token").toArrow()
    assert_same_rows(counts, run_sql_file("rows_per_subject_id", odd_data))
    vault_df = spark.read.parquet(str(tmp_path / "safe" / "restricted" / "token_vault"))
    subject_ids = sorted({row["usubjid"] for row in bronze_rows} - {None})
    assert collect_sorted(vault_df, "usubjid", "subject_token") == [
        (usubjid, compute_token(usubjid)) for usubjid in subject_ids
    ]
    assert not lake.exists("restricted")
    for domain in ALL_DOMAINS:
        assert not {"usubjid", "subjid"} & set(
            lake.read(f"deidentified/{domain.name}").columns
        )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_vault_join_avoids_sort_and_broadcast(spark, inbox, threshold):
    rows = make_bronze_rows({}, {}, {"usubjid": "b"}, {"usubjid": None}, **VITAL)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        tokens_df = privacy.pseudonymize_subjects(
            spark, write_study_tables(inbox, raw_vs=rows)
        )
        plan = get_executed_plan(tokens_df)
    assert "Sort" not in plan and "Broadcast" not in plan
    assert collect_sorted(tokens_df, "row_id", "token_rows") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, None),
    ]


def test_secret_is_required_in_prod_or_with_lake_root(spark, odd_data, lake):
    for options in ({"environment": "prod"}, {"lake_root": lake.root}):
        with pytest.raises(ValueError, match=SECRET_SETTING):
            privacy.pseudonymize_subjects(spark, odd_data, **options)


def find_folders_with_subject(lake, usubjid):
    """Return top-level lake folders whose Parquet files, current or stale, contain the subject."""
    tables = (
        (path, pq.ParquetFile(path).read())
        for path in Path(lake.root).rglob("*.parquet")
    )
    return {
        path.relative_to(lake.root).parts[0]
        for path, table in tables
        if "usubjid" in table.column_names and usubjid in table["usubjid"].to_pylist()
    }


def test_erasure_survives_reruns_and_does_not_publish_quarantined_rows(
    spark, inbox, lake
):
    overrides = [
        {},
        {"file_id": 2},
        {"usubjid": "b"},
        {"usubjid": "held", "rfstdtc": "UNK"},
    ]
    data_dir = write_study_tables(
        inbox,
        raw_dm=make_bronze_rows(*overrides, **SUBJECT),
        raw_vs=make_bronze_rows(VITAL),
        erasure_requests=[ERASURE_REQUEST],
    )
    jobs = [
        silver.bronze_to_silver_run,
        streaming.stream_bronze_to_silver,
        validation.quarantine_records,
        publishing.governed_refresh_run,
        gold.fact_vital_signs,
    ]
    for job in jobs:
        job(spark, data_dir, lake.root)
    assert find_folders_with_subject(lake, "a") >= {
        "silver",
        "silver_governed",
        "gold",
        "quarantine",
    }
    privacy.subject_erasure(spark, data_dir, lake.root)
    assert find_folders_with_subject(lake, "a") == {"restricted"}
    assert column(lake.read("silver_governed/dm"), "usubjid") == ["b"]
    assert collect_sorted(spark.table("dim_subject"), "usubjid", "subject_key") == [
        ("b", 3)
    ]

    write_input_tables(
        inbox,
        raw_dm=make_bronze_rows(SUBJECT, first_id=9),
        raw_vs=make_bronze_rows(VITAL, first_id=9),
    )
    for job in (*jobs, gold.dim_subject):
        job(spark, data_dir, lake.root)
    assert find_folders_with_subject(lake, "a") == {"restricted"}


def test_refresh_with_erasure_purges_previous_runs_and_validates_entire_files(
    spark, inbox, lake
):
    rows = make_bronze_rows(
        {"age": None}, {"usubjid": "b"}, {"usubjid": "c", "file_id": 2}, **SUBJECT
    )
    schema = [{"name": "age", "dtype": "int64"}]
    data_dir = write_study_tables(
        inbox,
        raw_dm=rows,
        erasure_requests=[ERASURE_REQUEST],
        landing_files=[notice(1, "a.parquet", contract_id=1, file_schema=schema)],
        contract_versions=[make_contract_version({**schema[0], "nullable": False})],
    )
    publishing.governed_refresh_run(spark, data_dir, lake.root)
    reconciliation_df = publishing.governed_refresh_with_erasure(
        spark, data_dir, lake.root
    )
    assert ("DM", 3, 1, 1, 1, 0, 0, 1, 0) in collect_sorted(reconciliation_df)
    assert find_folders_with_subject(lake, "a") == {"restricted"}
    (audit_record,) = read_json_lines(lake.path(ERASURE_AUDIT))
    assert audit_record["domains"][0]["erased"] == 1


def test_erasure_purges_older_partitions_and_preserves_bronze(spark, inbox, lake):
    subjects = make_bronze_rows({}, {}, {"usubjid": "A"}, **SUBJECT)
    data_dir = write_study_tables(
        inbox,
        raw_dm=subjects,
        raw_vs=make_bronze_rows(VITAL),
        erasure_requests=[ERASURE_REQUEST] * 2,
    )
    silver.bronze_to_silver_run(
        spark, data_dir, lake.root, processing_date="2024-05-01"
    )
    counts_df = privacy.subject_erasure(spark, data_dir, lake.root)

    assert ("DM", 3, 2, 1, 1) in collect_sorted(counts_df)
    assert column(silver_table(lake, DM).read(date(2024, 5, 1)), "usubjid") == ["A"]
    assert column(lake.read("silver/dm"), "usubjid") == ["A", "A"]
    assert lake.read("silver/vs").count() == 0
    assert Inputs(spark, data_dir).read(DM.table).count() == 3
    (audit_record,) = read_json_lines(lake.path(ERASURE_AUDIT))
    assert audit_record["domains"][0]["rows_erased"] == 2


def test_erased_subjects_are_hidden_from_all_jobs_except_erasure(spark, inbox):
    overrides = [{}, {"usubjid": "b"}, {"usubjid": None}]
    data_dir = write_study_tables(
        inbox,
        raw_dm=make_bronze_rows(*overrides, **SUBJECT),
        raw_vs=make_bronze_rows(*overrides, **VITAL),
        erasure_requests=[
            ERASURE_REQUEST,
            {**ERASURE_REQUEST, "erasure_id": 2, "usubjid": None},
        ],
    )
    with settings(spark, {HIDE_ERASED_SETTING: "true"}):
        assert column(gold.dim_subject(spark, data_dir), "usubjid") == ["b"]
        assert collect_sorted(streaming.stream_bronze_to_silver(spark, data_dir)) == [
            (1, 1, 1, 1)
        ]
        assert ("DM", 2, 1, 1, 1) in collect_sorted(
            privacy.subject_erasure(spark, data_dir)
        )


def test_erasure_impact_traces_lineage_beyond_ten_hops(spark, inbox):
    locations = ["s3://drop/a b.csv", *(f"t{n}" for n in range(12))]
    data_dir = write_study_tables(
        inbox,
        raw_cm=make_bronze_rows({"usubjid": "a"}),
        erasure_requests=[ERASURE_REQUEST],
        landing_files=[notice(1, "a+b.csv")],
        lineage_events=[
            make_lineage_event(*edge)
            for edge in zip(locations, [*locations[1:], locations[0]])
        ],
    )
    impact_df = privacy.erasure_impact(spark, data_dir)
    assert collect_sorted(impact_df, "hops", "location") == list(enumerate(locations))
