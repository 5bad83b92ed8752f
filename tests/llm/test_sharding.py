"""Tests for shard balance, assignment stability and slot map versioning."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlake.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
)
from tests.support import records, collect_sorted

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n % 1500, 5 + n % 1500 % 90)) for n in range(2000)),
]


def measure_shard_skew(assignments):
    bytes_by_shard = Counter()
    for row in assignments:
        bytes_by_shard[row["shard"]] += row["size"]
    return max(bytes_by_shard.values()) / min(bytes_by_shard.values()), sorted(
        bytes_by_shard
    )


def test_shards_are_balanced_with_contiguous_positions_and_colocated_duplicates(
    spark, tmp_path
):
    docs_df = make_corpus_df(spark, ROWS)
    texts = expected_documents(ROWS)
    assignments_df = assign_shards(docs_df, 8, str(tmp_path / "map"))
    assignments = records(assignments_df)
    positions = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assignments:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        positions[row["shard"]].append(row["position"])
        shards_by_text[data].add(row["shard"])
    assert measure_shard_skew(assignments) == (
        pytest.approx(1, abs=0.01),
        list(range(8)),
    )
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "text") == list(texts.items())
    assert collect_sorted(written_df, "doc_id", "shard") == collect_sorted(
        assignments_df, "doc_id", "shard"
    )


def test_rebalancing_updates_slot_map_and_retains_previous_versions(spark, tmp_path):
    docs_df = make_corpus_df(spark, ROWS)
    map_dir = str(tmp_path)
    initial, rerun, scaled_out = (
        records(assign_shards(docs_df, num_shards, map_dir)) for num_shards in (8, 8, 9)
    )
    initial_shards = {row["doc_id"]: row["shard"] for row in initial}
    assert all(initial_shards[row["doc_id"]] == row["shard"] for row in rerun)
    moved_bytes = sum(
        row["size"]
        for row in scaled_out
        if initial_shards[row["doc_id"]] != row["shard"]
    )
    assert moved_bytes / sum(row["size"] for row in scaled_out) == pytest.approx(
        1 / 9, abs=0.01
    )
    assert measure_shard_skew(scaled_out) == (
        pytest.approx(1, abs=0.01),
        list(range(9)),
    )
    oldest = SlotMap.load(spark, map_dir, version=1)
    latest = SlotMap.load(spark, map_dir)
    assert (oldest.shards, latest.version, latest.shards) == (8, 3, 9)
    assert all(
        latest.shard_of_slot[row["virtual_slot"]] == row["shard"] for row in scaled_out
    )


def test_removing_a_shard_moves_only_its_slots():
    weights = np.random.default_rng(0).integers(0, 100, 4096)
    before = np.array(rebalance_slots(weights, 5))
    after = np.array(rebalance_slots(weights, 4, before.tolist()))
    assert np.array_equal(before != after, before == 4) and after.max() == 3


def test_splits_duplicate_group_larger_than_a_shard(spark, tmp_path):
    rows = ROWS + [(n, generate_text(1, 50)) for n in range(2000, 3000)]
    assignments = records(assign_shards(make_corpus_df(spark, rows), 8, str(tmp_path)))
    assert measure_shard_skew(assignments) == (
        pytest.approx(1, abs=0.01),
        list(range(8)),
    )


def test_handles_large_document_and_empty_corpus_and_rejects_zero_shards(
    spark, tmp_path
):
    assignments_df = assign_shards(
        make_corpus_df(spark, {1: "x" * 3_000_000}), 8, str(tmp_path)
    )
    assert collect_sorted(assignments_df, "size", "position") == [(3_000_001, 0)]
    assert assign_shards(make_corpus_df(spark, []), 8, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="shards"):
        assign_shards(make_corpus_df(spark, []), 0, str(tmp_path))
