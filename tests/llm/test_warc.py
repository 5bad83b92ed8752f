"""Round-trip tests for WARC archives with payloads that look like WARC records."""

import base64
import gzip
import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from cohortlake.llm.warc import read_warc, resolve_revisits, write_warc
from cohortlake.llm.warc.reader import find_chain_ends, mark_reachable
from cohortlake.llm.warc.records import format_record
from tests.llm.corpora import generate_text
from tests.support import column, make_df, records, collect_sorted

# A synthetic, well-formed record to embed in payloads.
DECOY_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)

PAGES = [
    (1, "http://example.com/a b\r\nPage-ID: 666", "<p>é 🙂</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/copy", "<p>é 🙂</p>"),
    (5, "http://example.com/nested", "\r\n\r\n" + DECOY_RECORD.decode() * 40),
    (6, "http://example.com/ends-like-its-host", DECOY_RECORD.decode()[:-4]),
    (7, "http://example.com/long", generate_text(1, 20_000)),
    (8, "http://example.com/overrun", "WARC/1.0\r\nContent-Length: 99999999\r\n\r\n"),
    (-9, "http://example.com/first", "<p>é 🙂</p>"),
]
EDGE_CASE_PAGES = [
    PAGES[0],
    (7, "http://example.com/same-id", ""),
    (None, "http://example.com/", "no id"),
]


def make_pages_df(spark, rows):
    extra_columns = dict.fromkeys(["payload", "key", "first_id"], lit("extra"))
    return make_df(spark, "page_id long, url string, html string", rows).withColumns(
        extra_columns
    )


@given(st.dictionaries(st.integers(0, 40), st.integers(1, 5)), st.integers(0, 5))
def test_pointer_jumping_matches_sequential_traversal(steps, start):
    def traverse(offset):
        return (
            [offset, *traverse(offset + steps[offset])] if offset in steps else [offset]
        )

    offsets = np.array(list(steps), np.int64)
    successors = offsets + np.array(list(steps.values()), np.int64)
    assert (
        sorted(offsets[mark_reachable(offsets, successors, start)])
        == traverse(start)[:-1]
    )
    assert find_chain_ends(offsets, successors).tolist() == [
        traverse(offset)[-1] for offset in steps
    ]


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 257), (True, 257), (True, 1 << 20)]
)
def test_pages_round_trip_regardless_of_split_size(
    spark, tmp_path, compress, split_bytes
):
    archive_dir = str(tmp_path / "an archive")
    pages_df = make_pages_df(spark, PAGES + EDGE_CASE_PAGES)
    manifest_df = write_warc(
        pages_df, archive_dir, compress=compress, max_file_bytes=3000
    )
    records_df = read_warc(spark, archive_dir, split_bytes=split_bytes)
    assert manifest_df.count() > 1 and sum(column(manifest_df, "n_records")) == len(
        PAGES
    )

    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    revisit_targets = {1: -9, 3: 2, 4: -9}
    expected = [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            revisit_targets.get(page_id),
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert collect_sorted(resolve_revisits(records_df).drop("url")) == expected
    stored_payloads = {
        int(dict(row["fields"])["page-id"]): row["payload"]
        for row in records(records_df)
    }
    assert stored_payloads == payloads | dict.fromkeys(revisit_targets, b"")


def test_writes_standard_warc_and_skips_dedup_for_small_payloads(spark, tmp_path):
    write_warc(
        make_pages_df(spark, PAGES[:4]).coalesce(1),
        str(tmp_path / "new"),
        min_revisit_bytes=1,
    )
    (file,) = Path(tmp_path, "new").iterdir()
    content = gzip.decompress(file.read_bytes())
    assert file.name.endswith(".warc.gz") and content.startswith(
        b"WARC/1.1\r\nWARC-Type: response"
    )
    assert content.count(b"WARC-Type: revisit") == 1
    assert (
        b"WARC-Refers-To-Target-URI: http://example.com/a%20b%0D%0APage-ID:%20666\r\n"
        in content
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES), str(tmp_path / "new"))


def test_gzip_members_embedded_in_payload_are_not_parsed_as_records(spark, tmp_path):
    payload = gzip.compress(DECOY_RECORD) * 30
    outer_record = format_record(
        {"WARC-Type": "resource", "X-Folded": "a\r\n b"}, payload, compress=False
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(outer_record, compresslevel=0) * 2
    )
    result = records(read_warc(spark, str(tmp_path), split_bytes=100))
    assert [(row["payload"], dict(row["fields"])["x-folded"]) for row in result] == [
        (payload, "a b")
    ] * 2


def test_corrupt_archive_raises_if_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    # Both archives are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(DECOY_RECORD * 2 + DECOY_RECORD[:-9])
    (tmp_path / "headless.warc").write_bytes(b"junk" + DECOY_RECORD)
    for name, offset in (("cut.warc", 2 * len(DECOY_RECORD)), ("headless.warc", 0)):
        with pytest.raises(PythonException, match=f"no valid record at byte {offset}"):
            read_warc(spark, str(tmp_path / name)).count()
    assert column(read_warc(spark, str(tmp_path), strict=False), "offset") == [
        0,
        len(DECOY_RECORD),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "new")).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path / "new"))).count() == 0
