"""Test token pieces against direct tokenizer output, and best-two-fit bin-packing invariants."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortlake.llm import tokenization
from cohortlake.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from cohortlake.llm.tokenization import TOKEN_DTYPE, tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
)
from tests.support import env_path_or_skip, records, settings, collect_sorted

FRAGMENTS = [*" \n\t  \x85\x1fa1.é日🙂'", "  ", "'s", " the", "<|endoftext|>"]


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return env_path_or_skip("TOKENIZER_DIR", filename)


def pack_into_bins(lengths, capacity):
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(
        zip(*best_two_fit(np.array(lengths), capacity), lengths)
    ):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    return list(bins.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_full_text_token_ids(spark, name):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (600, generate_text(1, 30_000)),
        (601, " a" * 63),
        (602, " a" * 64),
    ]
    token_ids_by_doc = defaultdict(list)
    for doc_id, piece_index, start, length, token_bytes in collect_sorted(
        tokenize_into_pieces(
            make_corpus_df(spark, rows), get_tokenizer_path(name), capacity=64, end_id=7
        )
    ):
        assert (start, length) == (len(token_ids_by_doc[doc_id]), len(token_bytes) // 4)
        assert length == 64 if piece_index else 0 < length <= 64
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for doc_id, text in expected_documents(rows).items()
    }


def test_pieces_are_independent_of_batch_size(spark, monkeypatch):
    docs = make_corpus_df(
        spark, [*EDGE_CASE_ROWS, *((n, generate_text(n, n)) for n in range(100))]
    )
    expected = collect_sorted(
        tokenize_into_pieces(docs, get_tokenizer_path(), capacity=64)
    )
    monkeypatch.setattr(tokenization, "_BYTES_AT_ONCE", 2000)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "500"}):
        assert (
            collect_sorted(
                tokenize_into_pieces(docs, get_tokenizer_path(), capacity=64)
            )
            == expected
        )


def test_swapping_smallest_item_for_two_reduces_bin_count():
    # Greedy packing without the swap needs three bins: 5+4, 4+3+2 and 2.
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_skips_swap_without_tighter_fit_or_for_single_item_bin():
    assert pack_into_bins([5, 4, 2, 2], 10) == [[5, 4], [2, 2]]
    assert pack_into_bins([9, 5, 5], 10) == [[9], [5, 5]]
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_into_bins([11], 10)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_every_item_is_packed_and_at_most_one_bin_is_half_empty(lengths):
    bins = pack_into_bins(lengths, 30)
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert (
        max(map(sum, bins)) <= 30 and sum(sum(contents) <= 15 for contents in bins) <= 1
    )


def test_multi_pool_packing_preserves_pieces_with_high_utilization(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n * 7 % 150)) for n in range(400))]
    pieces_df = tokenize_into_pieces(
        make_corpus_df(spark, rows), get_tokenizer_path(), capacity=128
    )
    conflicting_columns_df = pieces_df.withColumns(
        dict.fromkeys(["pool", "offset", "sequence_id"], lit("extra"))
    )
    packed_df = pack_pieces(conflicting_columns_df, capacity=128, pool_pieces=300)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    packed_pieces = records(packed_df)
    assert collect_sorted(packed_df, *pieces_df.columns) == collect_sorted(pieces_df)
    for piece in packed_pieces:
        token_bytes = sequences[piece["sequence_id"]]["ids"]
        assert len(token_bytes) <= 4 * 128 and token_bytes[
            4 * piece["offset"] :
        ].startswith(piece["ids"])
    assert (
        len(sequences) <= 1.03 * sum(piece["length"] for piece in packed_pieces) / 128
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_corpus_df(spark, []), get_tokenizer_path())
        ).count()
        == 0
    )
