"""Tests for column functions against Python's standard library and hand-calculated values."""

import csv
import hmac
import io
import json
import math
import re
from datetime import UTC, date, datetime
from random import Random
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col, get, lit, size, transform

from cohortlake.functions import csv_text, dates, hashing, json_text, numbers, paths
from tests.support import make_df, records, two_sided_t_p_value


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = make_df(spark, f"position int, x {data_type}", enumerate(values))
        results = records(
            df.select("position", expression.alias("result")).orderBy("position")
        )
        return [row["result"] for row in results]

    return evaluate


def random_texts(tokens, count=400, longest=8):
    rng = Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_parse_date_accepts_only_complete_dates(apply):
    cases = {
        "2024-03-05": date(2024, 3, 5),
        "2024-3-5": date(2024, 3, 5),
        "2024-02-29T08:30": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid_dates = [
        "2024-03",
        "2023-02-29",
        "05/03/2024",
        "2024-3-5T08",
        " 2024-3-5",
        "2024-3-5\n",
    ]
    invalid_dates += ["0000-01-01", "24-03-05", "２０２４-03-05", "UNK", "", None]
    assert apply(dates.parse_date("x"), cases) == list(cases.values())
    assert apply(dates.parse_date("x"), invalid_dates) == [None] * len(invalid_dates)


def test_parse_timestamp_requires_timezone(apply):
    tz_aware = [
        "2024-03-05T08:30:00Z",
        "2024-03-05T10:30+02:00",
        "2024-03-05T03:00:00,25-0530",
    ]
    tz_aware += [
        "2024-03-05T09:30:00.123456789+01",
        "20240101T000000Z",
        "20240101T0830+0100",
    ]
    assert apply(dates.parse_timestamp("x"), tz_aware) == list(
        map(datetime.fromisoformat, tz_aware)
    )
    invalid = [
        "2024-03-05T08:30:00",
        "2024-03-05",
        "2024-03-05T25:00:00Z",
        "yesterday",
        None,
    ]
    assert apply(dates.parse_timestamp("x"), invalid) == [None] * len(invalid)


def test_utc_date_and_minute_handle_pre_epoch_timestamps(apply):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
    ]
    assert apply(dates.utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(dates.utc_minute_of_day("x"), timestamps, "timestamp") == [1439, 0]


def test_leap_day_age_increments_on_march_first(apply):
    days = [date(2000, 2, 28), date(2000, 2, 29), date(2023, 2, 28), date(2023, 3, 1)]
    age = dates.completed_years(lit(date(2000, 2, 29)), "x")
    assert apply(age, days, "date") == [None, 0, 22, 23]


def test_rounds_half_away_from_zero(apply):
    assert apply(numbers.percent("x", lit(2000), 1), [57, -57, 1], "long") == [
        2.9,
        -2.9,
        0.1,
    ]
    assert apply(numbers.ratio(lit(1), "x", 2), [8, 0], "long") == [0.13, None]
    means = [7.249999999999999, 7.249]
    assert apply(numbers.round_statistic("x", 1), means, "double") == [7.3, 7.2]


def test_parses_numeric_strings(apply):
    texts = [
        "36.6",
        "-0",
        " 59 ",
        "+7.9",
        "-0.5",
        "1e2",
        "36,6",
        "5.",
        "NaN",
        "9" * 30,
        "7\n",
    ]
    assert apply(numbers.parse_plain_decimal("x"), texts[:7]) == [
        36.6,
        0,
        None,
        None,
        -0.5,
        None,
        None,
    ]
    assert apply(numbers.parse_integer_part("x"), texts) == [
        36,
        0,
        59,
        7,
        0,
        *[None] * 6,
    ]


@pytest.mark.parametrize("degrees_of_freedom", [1.0, 2.5, 30.0, 1e7])
def test_p_value_matches_integrated_t_density(apply, degrees_of_freedom):
    t_statistics = [0.0, -0.4, 1.96, 6.0]
    p_value = numbers.student_t_p_value(col("x"), lit(degrees_of_freedom))
    expected = [two_sided_t_p_value(t, degrees_of_freedom) for t in t_statistics]
    assert apply(p_value, t_statistics, "double") == pytest.approx(expected, abs=1e-6)
    assert apply(p_value, [None], "double") == [None]


def test_finite_and_range_checks_treat_nan_as_null(apply):
    values = [1.5, math.nan, math.inf, None]
    assert apply(numbers.finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
    ]
    assert apply(numbers.is_out_of_range("x", 0, 1.5), values, "double") == [
        False,
        None,
        True,
        None,
    ]


def test_decode_key_matches_unquote_plus(apply):
    tokens = "% + a 4 ü 😀 %2B %25 %C3 %bc %E6%A4 %9C %ED %A0 %80 %F0%9F %F4%90 %FF %-1 %00".split()
    keys = random_texts(tokens)
    assert apply(paths.decode_key("x"), keys) == list(map(unquote_plus, keys))


def test_extension_is_extracted_from_basename(apply):
    keys = ["a/b.tar.CSV", "a.csv/b", "a/.json", "a/b.", ""]
    assert apply(paths.extension("x"), keys) == ["csv", "", "json", "", ""]


def test_folder_names_are_length_limited_sanitized_and_unique(apply):
    edge_cases = [
        "ST/1",
        "ST 1",
        "ST_1",
        "a=b\0ü",
        "",
        "..",
        "x" * 999,
        "x" * 998,
        "none",
        "~null",
        None,
    ]
    safe_name, *names = apply(
        paths.safe_folder_name("x"), ["core-lab_1.0", *edge_cases]
    )
    assert safe_name == "core-lab_1.0" and len(set(names)) == len(edge_cases)
    assert all(re.fullmatch(r"[\w.~-]{1,145}", name, re.ASCII) for name in names)


def test_json_document_must_contain_exactly_one_value(spark):
    # All but the first two documents are intentionally malformed.
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ',"document":[]',
        ',"is_complete":true}',
        "}",
        " []",
        ",",
    ]
    json_df = make_df(
        spark, "x string", [('[{"a":1}]' + suffix,) for suffix in suffixes]
    )
    parsed_df = json_df.select(
        "x", json_text.parse_json_document("x", "array<struct<a: int>>")
    )
    assert [row.x for row in parsed_df.filter("is_complete").collect()] == [
        '[{"a":1}]',
        '[{"a":1}] \n',
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_matches_csv_module(apply, line_end):
    fields = random_texts(
        ['"', ",", "\n", "\r\n", " ", "a", "😀", "\\"], count=600, longest=4
    )
    tables = [[fields[i : i + 3], fields[i + 3 : i + 6]] for i in range(0, 600, 6)]

    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows([table[0], [], table[1]])
        return buffer.getvalue()

    parsed = transform(
        csv_text.split_records("x"),
        lambda line: transform(csv_text.split_fields(line), csv_text.unquote),
    )
    assert apply(parsed, map(to_csv, tables)) == tables


def test_long_csv_records_do_not_cause_stack_overflow(apply):
    line = '"' + 'a""' * 200_000 + '"' + ",b" * 200_000
    first_record = get(csv_text.split_records("x"), 0)
    assert apply(size(csv_text.split_fields(first_record)), [line]) == [200_001]
    assert apply(csv_text.is_well_quoted("x"), [line, '5"', '"a', '"a"b']) == [
        1,
        1,
        0,
        0,
    ]


def test_json_string_escaping_matches_json_dumps(apply):
    texts = [
        *random_texts(['"', "\\", "/", "\n", "\x01", "\x7f", "a", "É", " ", "😀"]),
        None,
    ]
    assert apply(json_text.ascii_json_string(col("x")), texts) == list(
        map(json.dumps, texts)
    )


@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, apply, secret):
    # Both secrets are dummy test values.
    texts = ["ST-1-01", "", "Ünï"]
    expected = [
        hmac.digest(secret.encode(), text.encode(), "sha256").hex() for text in texts
    ]
    token = hashing.hmac_sha256(spark, secret, "x")
    assert apply(token, [*texts, None]) == [*expected, None]
    query_execution = (
        spark.range(1).selectExpr("string(id) AS x").select(token)._jdf.queryExecution()
    )
    assert not re.search("(?i)3636|5C5C", query_execution.toString())


def test_checksum_ignores_row_order_and_detects_content_changes(spark):
    def compute_checksum(*rows):
        df = make_df(spark, "a string, b string", rows)
        return df.agg(hashing.checksum(hashing.row_hash(df.columns))).first()

    rows = [("x", None), ("y", "z")]
    assert compute_checksum(*rows) == compute_checksum(*reversed(rows))
    assert compute_checksum(*rows) != compute_checksum((None, "x"), rows[1])
    assert compute_checksum(*rows) != compute_checksum(*rows, rows[0], rows[0])
