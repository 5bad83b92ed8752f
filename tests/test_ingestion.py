"""Tests for landing file validation, dead letters, catalog crawls and text file parsing."""

import csv
import io
import json
import re
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from cohortlake.domains import VS
from cohortlake.operators.warehouse.deliveries import extract_documents, read_records
from cohortlake.plans import ingestion
from cohortlake.plans.ingestion.landing import (
    BRONZE_FILES,
    DEAD_LETTERS,
    INGESTION_LINEAGE,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    column,
    write_input_tables,
    make_df,
    read_json_lines,
    notice,
    records,
    settings,
    run_sql_file,
    collect_sorted,
)


def test_files_are_rejected_with_first_matching_reason(spark, inbox, lake):
    notifications = [
        notice(
            1,
            "landing/edc+system/dm/Demo.v2.CSV",
            body=" A\r\n",
            size_bytes=5 * 1024**3,
        ),
        notice(2, "big.exe", size_bytes=5 * 1024**3 + 1, head_status=404),
        notice(3, "empty.exe", size_bytes=None),
        notice(4, "tool.exe", head_status=404),
        notice(5, "landing/short.xml", head_status=None),
    ]
    data_dir = write_input_tables(inbox, landing_files=notifications * 2)
    for _ in range(2):
        results_df = ingestion.ingest_landing_to_bronze(
            spark, data_dir, lake.root, environment="qa"
        )

    reasons = [
        "File too large",
        "Empty file",
        "Invalid file type",
        "Cannot access file",
    ]
    assert collect_sorted(results_df, "file_id", "reason") == list(
        enumerate([None, *reasons], start=1)
    )
    assert "bronze/edc system/dm/year=2024/month=01/day=01/" in column(
        results_df, "bronze_folder"
    )
    dead_letters_df = DEAD_LETTERS.read(lake, "file_id long, reason string")
    assert collect_sorted(dead_letters_df) == list(enumerate(reasons, start=2))
    assert collect_sorted(
        BRONZE_FILES.read(lake, "body string, environment string")
    ) == [(" A\r\n", "qa")]
    (lineage,) = read_json_lines(lake.path(INGESTION_LINEAGE.table))
    assert lineage["source_location"] == "s3://drop/landing/edc system/dm/Demo.v2.CSV"
    assert list(Path(lineage["bronze_location"]).glob("*.parquet"))


def test_only_a_strictly_later_upload_resolves_a_dead_letter(spark, inbox, lake):
    notifications = [
        notice(1, "a+b.csv", head_status=500),
        notice(2, "a b.csv"),
        notice(4, "a%20b.csv", event_time=timestamp_at(seconds=1.9)),
        notice(3, "a b.csv", event_time=timestamp_at(seconds=1.9)),
        notice(5, "a b.csv", head_status=500, bucket="other"),
        notice(6, "c.csv", head_status=500, size_bytes=0),
    ]
    data_dir = write_input_tables(inbox, landing_files=notifications * 2)
    triage_df = ingestion.dead_letter_retry(spark, data_dir, lake.root)
    assert collect_sorted(triage_df.drop("source_key")) == [
        (1, "resolved", 3, 1),
        (5, "retry", None, None),
        (6, "rejected", None, None),
    ]
    assert column(lake.read("landing/retry_notices"), "file_id") == [5]


def test_later_crawl_updates_types_and_retains_dropped_columns(spark, tmp_path, lake):
    for day, columns in enumerate(
        [{"age": "int32", "old": "object"}, {"age": "float64"}]
    ):
        schema = [{"name": name, "dtype": dtype} for name, dtype in columns.items()]
        notification = notice(
            day,
            "landing/edc/dm/a.parquet",
            event_time=timestamp_at(days=day),
            file_schema=schema,
        )
        data_dir = write_input_tables(
            tmp_path / f"day-{day}", landing_files=[notification]
        )
        catalog_df = ingestion.catalog_crawl(spark, data_dir, lake.root)
    entries = collect_sorted(catalog_df, "column_name", "dtype", "is_missing")
    assert entries == [("age", "float64", False), ("old", "object", True)]
    (log_entry,) = read_json_lines(lake.path("metadata/catalog_log"))
    assert log_entry["column_name"] == "old"


def test_incremental_crawls_match_full_crawl(spark, odd_data, tmp_path, lake):
    notifications = pq.read_table(Path(odd_data, "landing_files.parquet")).to_pylist()
    for batch_id, batch in enumerate(
        [notifications[:70], notifications[60:], notifications[:1]]
    ):
        data_dir = write_input_tables(tmp_path / str(batch_id), landing_files=batch)
        catalog_df = ingestion.catalog_crawl(spark, data_dir, lake.root)
    assert_same_rows(catalog_df.toArrow(), run_sql_file("catalog_crawl", odd_data))


def test_large_file_is_distributed_across_partitions(spark):
    body = "USUBJID\n" + "".join(f"{n}\n" for n in range(50_000))
    notifications_df = make_df(
        spark, "landing_files", [notice(1, "landing/s/vs/f.csv", body=body)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = read_records(
            extract_documents(notifications_df, VS), {"usubjid": "string"}
        )
        sizes = dict(collect_sorted(df.groupBy(spark_partition_id()).count())).values()
    assert (
        max(sizes) < sum(sizes) / 3
        and df.filter("usubjid = position").count() == 50_000
    )


def test_malformed_records_and_files_are_quarantined(spark, inbox, lake):
    # The file bodies are synthetic, and the last eight are intentionally malformed.
    bodies = [
        (
            "CSV",
            '\r\nVSSTRESN,X,"USUBJID"\r\n-1.5,,"a,""b""\r\nc"\r\n\r\n1e3,, d \r\n1,2\n7,,""',
        ),
        (
            "json",
            '[{"VSSTRESN": 1e3, "USUBJID": ""}, {"VSSTRESN": "1e3", "usubjid": "no"}]',
        ),
        (
            "json",
            '[{"VSSTRESN": "36.60", "USUBJID": 12}, {"VSSTRESN": true, "X": [1]}]',
        ),
        (
            "xml",
            '<?xml version="1.0"?><r><row><USUBJID> &lt; </USUBJID></row></r><!-- end -->',
        ),
        (
            "xml",
            '<r><row><VSSTRESN unit="C">5</VSSTRESN><usubjid>no</usubjid></row><other/></r>',
        ),
        ("json", "[]"),
        ("xml", "<rows/>"),
        ("csv", ""),
        ("json", '[{"USUBJID": "a"}, {"USUB'),
        ("json", '[{"USUBJID": "a"}] tail'),
        ("json", '[{"USUBJID": "a"}],"x":1'),
        ("json", '{"USUBJID": "a"}'),
        ("json", '[{"USUBJID": "a"}, 3]'),
        ("xml", "<rows><row><USUBJID>a</USUBJID></row>"),
        ("xml", "<rows><row><USUBJID>a</USUBJID></row></rows><rows/>"),
        ("xml", ""),
    ]
    files = [
        notice(n, f"landing/s/vs/f.{ext}", body=body)
        for n, (ext, body) in enumerate(bodies)
    ]
    other_domain_file = notice(99, "landing/s/lb/f.csv", body="USUBJID\na")
    data_dir = write_input_tables(
        inbox, landing_files=[*files, *files, other_domain_file]
    )
    df = ingestion.landing_vitals_multi_format(spark, data_dir, lake.root)

    assert collect_sorted(df, "file_id", "usubjid", "vsstresn") == [
        (0, None, 7.0),
        (0, " d ", None),
        (0, 'a,"b"\r\nc', -1.5),
        (1, None, None),
        (1, None, 1000.0),
        (2, None, None),
        (2, "12", 36.6),
        (3, " < ", None),
        (4, None, 5.0),
    ]
    malformed = [(n, body) for n, (_, body) in enumerate(bodies)][-8:]
    quarantine_df = lake.read("quarantine/vs_text_deliveries")
    assert collect_sorted(quarantine_df, "file_id", "text") == [(0, "1,2"), *malformed]


def test_csv_demographics_are_cast_and_filtered(spark, inbox, lake):
    body = (
        "SEX,AGE,USUBJID\nf, +120.9 ,a\nM,-0.5,b\nM,59 y,c\nM,121,d\nX,5,e\nM,5,\nM,5\n"
    )
    data_dir = write_input_tables(
        inbox, landing_files=[notice(1, "landing/s/dm/f.csv", body=body)]
    )
    df = ingestion.silver_demographics_from_csv(spark, data_dir, lake.root)
    assert collect_sorted(df, "usubjid", "age", "sex") == [
        ("a", 120, "F"),
        ("b", 0, "M"),
    ]
    assert Counter(column(lake.read("quarantine/dm_csv"), "problem")) == {
        "invalid_age": 2,
        "invalid_sex": 1,
        "missing_subject": 1,
        "wrong field count": 1,
    }


def read_source_records(data_dir, domain):
    """Yield (file_id, format, record) from a domain's text files using standard library parsers."""
    notifications = pq.read_table(Path(data_dir, "landing_files.parquet")).to_pylist()
    pattern = rf"landing/[^/]*/{domain}/.*\.(?i:(csv|json|xml))"
    for file in {row["file_id"]: row for row in notifications if row["body"]}.values():
        if match := re.fullmatch(pattern, file["object_key"]):
            file_format = match[1].lower()
            yield from (
                (file["file_id"], file_format, r)
                for r in parse_records(file_format, file["body"])
            )


def parse_records(file_format, body):
    if file_format == "csv":
        header, *lines = filter(None, csv.reader(io.StringIO(body, newline="")))
        return [dict(zip(header, line)) for line in lines if len(line) == len(header)]
    try:
        if file_format == "json":
            return json.loads(body)
        return [
            {field.tag: field.text for field in row}
            for row in ElementTree.fromstring(body)
        ]
    except (ValueError, ElementTree.ParseError):
        return []


def test_vital_sign_ingestion_matches_stdlib_parsers(spark, larger_study_data):
    def cast_field(record, name):
        value = record.get(name)
        if name == "VSSTRESN":
            return float(value) if re.fullmatch(r"-?\d+(\.\d+)?", str(value)) else None
        return value or None

    df = ingestion.landing_vitals_multi_format(spark, larger_study_data)
    expected = [
        (
            file_id,
            file_format,
            *(cast_field(record, name.upper()) for name in df.columns[2:]),
        )
        for file_id, file_format, record in read_source_records(larger_study_data, "vs")
    ]
    assert expected and Counter(collect_sorted(df)) == Counter(expected)


def test_demographics_ingestion_matches_stdlib_parsers(spark, larger_study_data):
    df = ingestion.silver_demographics_from_csv(spark, larger_study_data)
    expected = Counter()
    for file_id, _, record in read_source_records(larger_study_data, "dm"):
        row = {name: record.get(name.upper()) or None for name in df.columns}
        row |= {name: row[name] and row[name].upper() for name in ("sex", "race")}
        age_match = re.fullmatch(r" *([+-]?\d+)(\.\d+)? *", row["age"] or "")
        if (
            row["usubjid"]
            and age_match
            and 0 <= int(age_match[1]) <= 120
            and row["sex"] in ("M", "F", "U")
        ):
            row |= {"file_id": file_id, "domain": "DM", "age": int(age_match[1])}
            expected[tuple(row.values())] += 1
    assert expected and Counter(tuple(row.values()) for row in records(df)) == expected
