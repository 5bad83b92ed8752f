"""Tests for loading bronze through gold from a landing folder or notifications with file bodies."""

import io
import json
import os
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlake.domains import VS
from cohortlake.operators.warehouse.deliveries import read_records
from cohortlake.operators.warehouse.landing import MAX_FILE_BYTES
from cohortlake.plans import ingestion, publishing
from cohortlake.plans.gold.tables import GoldTables
from cohortlake.plans.ingestion.landing import DEAD_LETTERS, INGESTION_LINEAGE
from cohortlake.plans.ingestion.records import malformed_archive
from cohortlake.sources import text_segments
from cohortlake.sources.landing_zone import read_text_documents
from cohortlake.sources.run_log import EMITTED_EVENTS_PATH
from cohortlake.sources.stage_log import read_stage_events
from tests.support import (
    SUBJECT,
    VITAL,
    assert_same_rows,
    timestamp_at,
    make_bronze_rows,
    column,
    write_input_tables,
    write_study_tables,
    get_executed_plan,
    make_df,
    read_json_lines,
    notice,
    settings,
    run_sql_file,
    collect_sorted,
    capture_write_plans,
)


def write_landing_file(inbox, name, content=b"", minute=0):
    path = inbox / "landing" / "edc" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, dict):
        pq.write_table(pa.table(content), path)
    else:
        path.write_bytes(content)
    os.utime(path, (timestamp_at(minutes=minute).timestamp(),) * 2)
    return path


def test_files_are_validated_by_metadata_and_valid_files_are_copied_unchanged(
    spark, inbox, lake
):
    valid_files = [
        write_landing_file(inbox, "dm/a b.csv", b"AGE\n\xff4\n"),
        write_landing_file(inbox, "dm/_b.parquet", {"age": [4]}),
    ]
    write_landing_file(inbox, "dm/empty.csv")
    # Use a sparse file to avoid consuming disk space.
    os.truncate(write_landing_file(inbox, "dm/huge.csv"), MAX_FILE_BYTES + 1)
    for _ in range(2):
        results_df = ingestion.ingest_landing_to_bronze(spark, str(inbox), lake.root)

    assert Counter(column(results_df, "status")) == {"success": 2, "error": 2}
    assert collect_sorted(
        DEAD_LETTERS.read(lake, "filename string, reason string")
    ) == [
        ("empty.csv", "Empty file"),
        ("huge.csv", "File too large"),
    ]
    lineage = read_json_lines(lake.path(INGESTION_LINEAGE.table))
    bronze_paths = {
        r["filename"]: Path(r["bronze_location"].removeprefix("file:")) for r in lineage
    }
    assert len(lineage) == 2
    assert all(
        bronze_paths[file.name].read_bytes() == file.read_bytes()
        for file in valid_files
    )


def test_all_formats_load_to_gold_despite_malformed_files(spark, inbox, lake):
    write_landing_file(
        inbox, "dm/1.csv", b"\xef\xbb\xbfUSUBJID,AGE,SEX\na,40,F\nb,old,M\n"
    )
    write_landing_file(
        inbox,
        "dm/2.parquet",
        {"USUBJID": ["b"], "age": [50.0], "sex": ["m"], "x": [[1]]},
        1,
    )
    write_landing_file(
        inbox,
        "ae/3.parquet",
        {"usubjid": ["a", "z"], "aeterm": ["Rash", ""], "aeseq": ["1", "x"]},
    )
    write_landing_file(
        inbox, "vs/4.json", b'[{"USUBJID": "b", "VSSTRESN": 1e-7, "VISITNUM": 2}]'
    )
    write_landing_file(
        inbox,
        "lb/5.xml",
        b"<rows><row><USUBJID>a</USUBJID><LBSEQ>7</LBSEQ></row></rows>",
    )
    # These two files are intentionally malformed.
    write_landing_file(inbox, "vs/6.parquet", b"no Parquet")
    write_landing_file(inbox, "vs/7.json", b'[{"USUBJID": "b"}, {')
    summary_df = publishing.landing_to_gold_run(
        spark, str(inbox), lake.root, source_system="edc"
    )

    assert collect_sorted(summary_df.drop("file_id", "status")) == [
        *[(0, 0, 0, 0, 0)] * 2,
        *[(1, 1, 0, 1, 0)] * 2,
        (1, 1, 1, 0, 0),
        (2, 1, 1, 0, 0),
        (2, 2, 0, 2, 1),
    ]
    tables = GoldTables(lake)
    subject_keys = dict(
        collect_sorted(tables.read("dim_subject"), "usubjid", "subject_key")
    )
    vitals = collect_sorted(
        tables.read("fact_vital_signs"), "subject_key", "result_value", "visit_number"
    )
    assert vitals == [(subject_keys["b"], 1e-7, 2)]
    assert (
        collect_sorted(malformed_archive(VS).read(lake, "problem string"))
        == [("malformed file",)] * 2
    )
    assert column(read_stage_events(lake), "transformation_logic") == [
        "admission",
        "bronze",
        "gold",
        "silver",
    ]
    complete_event = read_json_lines(lake.path(EMITTED_EVENTS_PATH))[-1]
    stats = complete_event["run"]["facets"]["processingStats"]
    assert (
        stats["rowsRead"] == 7 and stats["bytesRead"] > 0 and stats["bytesWritten"] > 0
    )
    assert complete_event["inputs"][0]["facets"]["lineageInfo"]["sourceSystem"] == "edc"

    adverse_events = collect_sorted(
        tables.read("fact_adverse_events"), "row_id", "ae_sequence"
    )
    write_landing_file(
        inbox, "dm/0.csv", b"USUBJID,AGE,SEX\nz,60,F\na,41,F\n", minute=5
    )
    publishing.landing_to_gold_run(spark, str(inbox), lake.root)
    subjects_df = tables.read("dim_subject")
    assert collect_sorted(subjects_df, "usubjid", "age") == [
        ("a", 41),
        ("b", 50),
        ("z", 60),
    ]
    assert (
        subject_keys.items()
        < dict(collect_sorted(subjects_df, "usubjid", "subject_key")).items()
    )
    assert (
        collect_sorted(tables.read("fact_adverse_events"), "row_id", "ae_sequence")
        == adverse_events
    )


def test_timestamp_ties_prefer_inline_rows_then_file_id_in_any_load_order(
    spark, inbox, lake
):
    def make_notification(file_id, *ages):
        text = "USUBJID,SEX,AGE\n" + "".join(f"a,F,{age}\n" for age in ages)
        return notice(file_id, "landing/s/dm/f.csv", body=text)

    data_dir = write_study_tables(
        inbox,
        raw_dm=make_bronze_rows(
            SUBJECT, first_id=900, file_id=9, ingested_at=timestamp_at()
        ),
        raw_vs=make_bronze_rows(
            {"file_id": 9}, {"file_id": 8}, {"file_id": 77}, **VITAL
        ),
        landing_files=[
            make_notification(5, 51, 52),
            make_notification(5, 51, 52),
            notice(9, "a.parquet"),
            notice(8, "a.exe"),
        ],
    )
    publishing.landing_to_gold_run(spark, data_dir, lake.root)
    write_input_tables(
        inbox,
        landing_files=[
            make_notification(4, 44),
            {**make_notification(6, 66), "head_status": 500},
        ],
    )
    assert collect_sorted(
        publishing.landing_to_gold_run(spark, data_dir, lake.root)
    ) == [
        (4, "success", 1, 1, 0, 0, 0),
        (5, "success", 2, 2, 1, 0, 0),
        (6, "error", 0, 0, 0, 0, 0),
        (8, "error", 0, 0, 0, 0, 0),
        (9, "success", 2, 2, 0, 1, 0),
    ]
    assert collect_sorted(GoldTables(lake).read("dim_subject"), "age") == [(52,)]


def test_row_file_and_subject_tables_are_not_broadcast(spark, inbox, lake, monkeypatch):
    monkeypatch.setattr(
        "cohortlake.plans.ingestion.records._BROADCAST_FILE_IDS", 1, raising=False
    )
    data_dir = write_study_tables(
        inbox,
        raw_vs=make_bronze_rows(
            *({"file_id": file_id} for file_id in (2, 2, 3, 77, None)), **VITAL
        ),
        landing_files=[
            notice(1, "landing/s/dm/f.csv", body="USUBJID,SEX,AGE\na,F,40\n"),
            notice(2, "a.parquet"),
            notice(3, "a.exe"),
        ],
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    with capture_write_plans(spark) as plans, settings(spark, broadcast_conf):
        summary_df = publishing.landing_to_gold_run(spark, data_dir, lake.root)
        assert "BroadcastHashJoin [row_id" not in get_executed_plan(summary_df)
    large_tables = [
        path
        for path in plans
        if re.search("/bronze/records/|/silver/|/gold/fact_", path)
    ]
    assert large_tables and not [
        path for path in large_tables if "BroadcastHashJoin" in plans[path]
    ]
    assert collect_sorted(summary_df) == [
        (1, "success", 1, 1, 1, 0, 0),
        (2, "success", 2, 2, 0, 2, 0),
        (3, "error", 0, 0, 0, 0, 0),
    ]
    assert column(GoldTables(lake).read("fact_vital_signs"), "row_id") == [1, 2]


def test_load_summary_matches_sql_for_files_without_bodies(spark, odd_data):
    summary_df = publishing.landing_to_gold_run(spark, odd_data)
    assert_same_rows(
        summary_df.toArrow(), run_sql_file("files_without_bodies_in_gold", odd_data)
    )


def test_segmented_reads_match_whole_file_reads(spark, inbox):
    values = ["plain", 'a,"b"\r\nc', "", "<&>", "é]}"] * 1700
    quoted = ('"' + value.replace('"', '""') + '"' for value in values)
    escaped = (value.replace("&", "&amp;").replace("<", "&lt;") for value in values)
    json_body = json.dumps([{"USUBJID": value} for value in values], indent=1)
    xml_body = (
        "<r>"
        + "".join(f"<row><USUBJID>{value}</USUBJID></row>\n" for value in escaped)
        + "</r>"
    )
    bodies = [
        ("csv", "\nUSUBJID\r\n" + "\n\n".join(quoted) + "\nbare\rreturn\ntoo,many")
    ]
    # The last three files are intentionally malformed.
    bodies += [("json", json_body), ("xml", xml_body)]
    bodies += [
        ("json", json_body[:-3]),
        ("json", json_body + "[]"),
        ("xml", xml_body[:-1]),
    ]
    paths = [
        write_landing_file(inbox, str(file_id), text.encode())
        for file_id, (_, text) in enumerate(bodies)
    ]
    rows = [
        (file_id, bodies[file_id][0], path.as_uri())
        for file_id, path in enumerate(paths)
    ]
    files_df = make_df(spark, "file_id long, file_format string, path string", rows)
    whole_files_df, segments_df = (
        read_text_documents(files_df, limit) for limit in (1 << 30, 0)
    )
    results = [
        collect_sorted(read_records(df, {"usubjid": "string"}).drop("text"))
        for df in (whole_files_df, segments_df)
    ]
    assert (whole_files_df.count(), segments_df.count()) == (6, 12)
    assert results[0] == results[1] and len(results[0]) == 3 * len(values) + 2 + 3


@pytest.mark.parametrize(
    "text", ["", "[", "[{},]", "[{} {}]", "[{}, 1]", '[{"a": NaN}]', "{}"]
)
def test_split_json_requires_valid_array_of_objects(text):
    with pytest.raises(text_segments.PARSE_ERRORS):
        list(text_segments.split_json(io.StringIO(text)))


def test_split_json_handles_objects_spanning_read_boundaries(monkeypatch):
    monkeypatch.setattr(text_segments, "_READ_CHARACTERS", 3)
    segments = text_segments.split_json(io.StringIO(' [ {"a": "},{"} ,\n{"b": [1]} ] '))
    assert list(segments) == ['[{"a": "},{"},{"b": [1]}]']
