"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from cohortlake.llm import jaccard_join
from cohortlake.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
    replace_words,
    words,
)
from tests.support import collect_sorted


def build_shingle_sets(rows, shingle_size):
    def build_shingles(tokens):
        starts = range(max(len(tokens) - shingle_size + 1, 1))
        return frozenset(
            tuple(tokens[start : start + shingle_size]) for start in starts if tokens
        )

    return {
        doc_id: build_shingles(words(text))
        for doc_id, text in expected_documents(rows).items()
    }


def expected_similar_pairs(shingle_sets, threshold):
    return [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and Fraction(n_shared, len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
        >= Fraction(str(threshold))
    ]


def expected_components(shingle_sets, links):
    root_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in links:
        min_root, max_root = sorted((root_by_id[a], root_by_id[b]))
        root_by_id = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in root_by_id.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), root_by_id[doc_id])
        for doc_id in shingle_sets
    ]


def make_varied_rows():
    rng = Random(1)
    boilerplate = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, replace_words(long_text, 7)),
        (3, "ONE"),
        (4, "a b a b a b a"),
    ]
    for cluster in range(1, 5):
        base_text = generate_text(cluster + 10, 60 * cluster)
        for variant in range(25):
            positions = rng.sample(
                range(0, 60 * cluster, 7), rng.randrange(2 * cluster + 1)
            )
            rows.append(
                (
                    100 * cluster + variant,
                    replace_words(base_text, *positions, tag=variant % 3),
                )
            )
    sliding_window_tokens = [f"w{n}" for n in range(260)]
    rows += [
        (1000 + 7 * step % 20, " ".join(sliding_window_tokens[8 * step :][:100]))
        for step in range(20)
    ]
    return rows + [
        (2000 + n, f"{boilerplate} {generate_text(n + 50, n)}") for n in range(4, 30)
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=2, threshold=0.9, orders=1)],
)
def test_components_and_links_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    rows = make_varied_rows()
    shingle_sets = build_shingle_sets(rows, similarity.shingle_words)
    links = expected_similar_pairs(shingle_sets, similarity.threshold)
    join = JaccardJoin(make_corpus_df(spark, rows), similarity)
    assert collect_sorted(join.components()) == expected_components(shingle_sets, links)
    duplicate_ids = {b for _, b, jaccard in links if jaccard == 1}
    assert collect_sorted(join.links()) == [
        link for link in links if not duplicate_ids & set(link[:2])
    ]
    members = collect_sorted(join.members())
    assert {
        doc_id for doc_id, _, canonical_id in members if doc_id != canonical_id
    } == duplicate_ids


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{n}" for n in range(14)]
    docs = {1: " ".join(tokens), 2: " ".join(tokens[:12]), 3: " ".join(tokens[3:])}
    assert collect_sorted(JaccardJoin(make_corpus_df(spark, docs)).components()) == [
        (1, 10, 1),
        (2, 8, 1),
        (3, 7, 3),
    ]


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def count_and_verify(join, candidates_df):
        candidate_counts.append(
            candidates_df.select("a.doc_id", "b.doc_id").distinct().count()
        )
        return original_verify(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    docs = {
        n: replace_words(generate_text(1, 150), n % 150, tag=n) for n in range(1000)
    }
    components_df = JaccardJoin(make_corpus_df(spark, docs)).components()
    assert set(collect_sorted(components_df, "component_id")) == {(0,)}
    assert sum(candidate_counts) < 5 * len(docs)


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(make_corpus_df(spark, []))
    assert join.components().count() == join.links().count() == 0
