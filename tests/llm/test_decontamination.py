"""Test benchmark overlap detection against a brute-force sliding-window comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from cohortlake.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
    replace_words,
)
from tests.support import column, collect_sorted

BENCHMARK_ITEM = " ".join(f"word{n}" for n in range(13))


def make_benchmark_df(spark, rows):
    return make_corpus_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def expected_overlaps(rows, items):
    starts_by_alignment = {}
    for doc_id, text in expected_documents(rows).items():
        doc_tokens = re.findall(r"\w+", text.lower())
        for item_id, item_text in expected_documents(items).items():
            item_tokens = re.findall(r"\w+", item_text.lower())
            for doc_start in range(len(doc_tokens) - 12):
                for item_start in range(len(item_tokens) - 12):
                    pairs = zip(
                        doc_tokens[doc_start : doc_start + 13],
                        item_tokens[item_start : item_start + 13],
                    )
                    if sum(a != b for a, b in pairs) <= 2:
                        starts_by_alignment.setdefault(
                            (doc_id, item_id, doc_start - item_start), []
                        ).append(doc_start)
    return sorted(
        (doc_id, item_id, starts[0], starts[0] - offset, starts[-1] - starts[0] + 13)
        for (doc_id, item_id, offset), starts in starts_by_alignment.items()
    )


def test_tolerates_at_most_two_substitutions(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = {
        n: replace_words(BENCHMARK_ITEM, *positions)
        for n, positions in enumerate(substitutions)
    }
    flags_df = flag_contamination(
        make_corpus_df(spark, docs), make_benchmark_df(spark, {1: BENCHMARK_ITEM})
    )
    expected = [(n, len(positions) <= 2) for n, positions in enumerate(substitutions)]
    assert collect_sorted(flags_df, "doc_id", "contaminated") == expected


def test_overlaps_match_brute_force(spark):
    rng = Random(3)
    items = [(n, generate_text(n, 20 + 5 * n, 40)) for n in range(4)] + [
        (4, "la " * 15)
    ]
    rows = [(100, "la " * 20)]
    for doc_id in range(40):
        passage = replace_words(
            items[doc_id % 4][1], *rng.sample(range(35), doc_id % 9)
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 50, doc_id, 40)} {passage[doc_id:]} {generate_text(9, 5)}",
            )
        )
    overlaps = collect_sorted(
        find_benchmark_overlaps(
            make_corpus_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    assert len(overlaps) > 20 and overlaps == expected_overlaps(rows, items)


def test_handles_case_punctuation_length_ties_and_edge_case_rows(spark):
    short_item = "ärger eins zwei drei vier fünf sechs sieben"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 300_000)}.{BENCHMARK_ITEM.upper().replace(' ', ', ')}"),
        (2, f"x {short_item.upper()}"),
        (3, replace_words(short_item, 7)),
        (4, BENCHMARK_ITEM[:41]),
        (5, BENCHMARK_ITEM[41:]),
    ]
    items = [
        *EDGE_CASE_ROWS,
        (8, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (9, short_item),
    ]
    flags_df = flag_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert column(flags_df, "doc_id") == list(expected_documents(rows))
    assert collect_sorted(flags_df.filter("contaminated")) == [
        (1, True, 2, 7, 13),
        (2, True, 1, 9, 8),
    ]


def test_empty_tables(spark):
    docs = make_corpus_df(spark, {1: BENCHMARK_ITEM})
    benchmark_df = make_benchmark_df(spark, {1: BENCHMARK_ITEM})
    assert collect_sorted(flag_contamination(docs, benchmark_df.limit(0))) == [
        (1, False, 0, None, 0)
    ]
    assert collect_sorted(flag_contamination(docs.limit(0), benchmark_df)) == []


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask tolerates"):
        OverlapRule(masks=("1111111",))
    with pytest.raises(ValueError, match="begins and ends"):
        OverlapRule(masks=("0110",))
