"""Test the extendible hash index: duplicate groups, directory and collision chains."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import inline, length, size, xxhash64

from cohortlake.llm import exact_dedup
from cohortlake.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
)
from tests.support import column, get_executed_plan, records, collect_sorted

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"text {n % 170}") for n in range(300)),
    *((n, "a hot text") for n in range(300, 500)),
    *enumerate(
        [LONG_TEXT, LONG_TEXT + " ", LONG_TEXT, "Text 1", "text 1 ", "é", "é"],
        start=500,
    ),
]


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in expected_documents(rows).items():
        ids_by_text[text].append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], text)
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    HashIndex.build(
        make_corpus_df(spark, ROWS), path, bucket_keys=12, page_documents=16
    )
    return path


def test_reopened_index_returns_groups_without_python_udfs(spark, folder):
    groups_df = HashIndex(spark, folder).groups()
    assert collect_sorted(groups_df) == expected_groups(ROWS)
    assert "Python" not in get_executed_plan(groups_df)


def test_splits_only_overflowing_buckets(spark, folder):
    index = HashIndex(spark, folder)
    slots = collect_sorted(index.directory)
    key_buckets = set(collect_sorted(index.buckets, "key", "bucket"))
    global_depth = len(slots).bit_length() - 1
    assert [slot for slot, _, _ in slots] == list(range(2**global_depth))
    assert all(
        slots[key % 2**64 >> 64 - global_depth][1] == bucket
        for key, bucket in key_buckets
    )
    assert max(Counter(bucket for _, bucket in key_buckets).values()) <= 12
    assert (
        len({local_depth for _, _, local_depth in slots}) > 1
        and max(local_depth for *_, local_depth in slots) == global_depth
    )
    for (bucket, local_depth), n_pointers in Counter(
        slot[1:] for slot in slots
    ).items():
        parent_prefix = bucket >> global_depth - local_depth + 1
        assert n_pointers == 2 ** (global_depth - local_depth)
        assert (
            sum(
                key % 2**64 >> 65 - local_depth == parent_prefix
                for key, _ in key_buckets
            )
            > 12
        )


def test_hot_key_is_split_across_pages(spark, folder):
    chain_entries = records(HashIndex(spark, folder).buckets.select(inline("chain")))
    page_sizes = [
        len(entry["doc_ids"])
        for entry in chain_entries
        if entry["text"] == "a hot text"
    ]
    assert sum(page_sizes) == 200 and max(page_sizes) < 40


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    def weak_hash(text):
        return xxhash64(length(text) % 3)

    index = HashIndex.build(
        make_corpus_df(spark, ROWS), str(tmp_path), bucket_keys=1, key_of=weak_hash
    )
    assert max(column(index.buckets.select(size("chain").alias("n")), "n")) > 10
    assert collect_sorted(index.groups()) == expected_groups(ROWS)
    matches_df = index.probe(
        make_corpus_df(spark, {1: "text 5", 2: "text x", 3: None, 4: "a hot text"})
    )
    assert collect_sorted(matches_df) == [(1, 175), (2, None), (3, -7), (4, 499)]


@pytest.mark.parametrize(("named_buckets", "is_pruned"), [(3, True), (1, False)])
def test_probe_prunes_buckets_or_falls_back_to_full_scan(
    spark, folder, monkeypatch, named_buckets, is_pruned
):
    monkeypatch.setattr(exact_dedup, "_NAMED_BUCKETS", named_buckets)
    index = HashIndex(spark, folder)
    matches_df = index.probe(
        make_corpus_df(spark, {1: "text 5", 2: "text x", 3: "a hot text"})
    )
    assert collect_sorted(matches_df) == [(1, 175), (2, None), (3, 499)]
    assert (
        bool(re.search(r"PushedFilters: \[In\(bucket", get_executed_plan(matches_df)))
        == is_pruned
    )


def test_probe_finds_all_indexed_texts_and_handles_empty_input(spark, folder):
    index = HashIndex(spark, folder)
    assert collect_sorted(index.probe(make_corpus_df(spark, ROWS))) == [
        row[:2] for row in expected_groups(ROWS)
    ]
    assert collect_sorted(index.probe(make_corpus_df(spark, []))) == []


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    expected = [
        (*group, sha256(text.encode()).hexdigest())
        for *group, text in expected_groups(rows)
    ]
    assert (
        collect_sorted(find_exact_duplicates(make_corpus_df(spark, rows))) == expected
    )
