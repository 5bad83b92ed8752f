"""Tests for deep-shallow suffix sorting and span deduplication against brute-force references."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlake.llm.span_dedup import remove_repeated_spans
from cohortlake.llm.span_dedup.deep_shallow import iter_blind_trie_leaves, rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
    replace_words,
)
from tests.support import records

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=20
).map(b"".join)


def expected_span_dedup(rows, length):
    seen_windows, expected = set(), {}
    for doc_id, text in expected_documents(rows).items():
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                removed_mask[start : start + length] = True
            seen_windows.add(data[start : start + length])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        expected[doc_id] = (
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return expected


def run_span_dedup(spark, rows, length, **options):
    result = records(
        remove_repeated_spans(make_corpus_df(spark, rows), length, **options)
    )
    return {
        row["doc_id"]: ([[*span.values()] for span in row["removed"]], row["kept"])
        for row in result
    }


@given(REPETITIVE_BYTES, st.integers(1, 60), st.sampled_from([7, 21]))
def test_rank_equals_number_of_smaller_suffixes(text, max_length, shallow_depth):
    starts = np.arange(len(text))
    suffixes = [text[start : start + max_length] for start in starts]
    ranks = rank_suffixes(
        text, starts, np.minimum(max_length, len(text) - starts), shallow_depth
    )
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


@given(st.lists(REPETITIVE_BYTES, min_size=1))
def test_blind_trie_groups_equal_strings_in_sorted_order(strings):
    expected = [
        [i for i, s in enumerate(strings) if s == key] for key in sorted(set(strings))
    ]
    assert list(iter_blind_trie_leaves(strings)) == expected


def test_removed_spans_meet_min_length_and_do_not_cross_document_boundaries(spark):
    passage = generate_text(1, 60)[:100]
    rows = [(1, passage), (2, f"<{passage[:99]}>"), (3, f"[{passage}]")]
    rows += [(4, passage[:50]), (5, passage[50:])]
    result = run_span_dedup(spark, rows, 100)
    assert result.pop(3) == ([[1, 101]], b"[]")
    assert not any(spans for spans, _ in result.values())


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(100, 512), (100, 3), (13, 40), (1, 5)]
)
def test_span_dedup_matches_sliding_window_reference(spark, length, hot_anchor):
    original = generate_text(2, 400)
    shared_line = generate_text(3, 25)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, f"{generate_text(n, 30)}\n{shared_line}\n{generate_text(n % 7, 9)}")
            for n in range(10, 90)
        ),
        *((n, replace_words(original, n, 3 * n)) for n in range(100, 110)),
        (5, original),
        (200, original),
        (201, "é" * 3000 + "abc" * 500),
        (202, generate_text(4, 20_000) + original[100:700] + generate_text(4, 300)),
    ]
    assert run_span_dedup(
        spark, rows, length, hot_anchor=hot_anchor
    ) == expected_span_dedup(rows, length)


def test_empty_corpus_returns_no_rows(spark):
    assert run_span_dedup(spark, [], 100) == {}
