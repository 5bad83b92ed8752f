"""Test the pipeline on a synthetic corpus with low-quality, duplicate and contaminated texts."""

from collections import Counter

import pytest

import corpus_pipeline
from cohortlake.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
    replace_words,
)
from tests.support import column, make_df, collect_sorted

BENCHMARK_PASSAGE = generate_text(999, 30)
CLEAN_TEXTS = {n: generate_text(n, 150 + n) for n in range(60)}
LOW_QUALITY_TEXTS = {
    n: generate_text(n, n).upper().replace(" ", "!! ") for n in range(100, 120)
}
DUPLICATE_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: replace_words(CLEAN_TEXTS[2], 9),
    202: replace_words(CLEAN_TEXTS[2], 70),
}
CONTAMINATED_TEXTS = {
    300: f"{generate_text(300, 80)} {replace_words(BENCHMARK_PASSAGE, 4, 19)} {generate_text(301, 60)}"
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS
DROPPED_IDS_BY_STAGE = [
    set(LOW_QUALITY_TEXTS),
    {1},
    {201, 202},
    set(CONTAMINATED_TEXTS),
    set(),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_corpus_df(spark, TEXTS),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            [(n, int(n not in LOW_QUALITY_TEXTS)) for n in TEXTS],
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, BENCHMARK_PASSAGE), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    docs = make_corpus_df(spark, TEXTS)
    expected_ids = set(TEXTS)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, DROPPED_IDS_BY_STAGE, strict=True
    ):
        assert docs.dtypes == make_corpus_df(spark, []).dtypes
        docs = materialize(stage(spark, docs, data_dir))
        expected_ids = expected_ids - dropped_ids
        assert column(docs, "doc_id") == sorted(expected_ids), name


def test_run_packs_documents_that_pass_all_filters(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    sequence_lengths = Counter()
    assert column(packed_df, "doc_id") == sorted(
        set(TEXTS).difference(*DROPPED_IDS_BY_STAGE)
    )
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [*EDGE_CASE_ROWS, (5000, generate_text(1, 100_000))]
    dropped_ids = {
        "exact_dedup": {-(2**63)},
        "ngram_jaccard_join": {2**63 - 1},
    }.get(name, set())
    result_df = stage(spark, make_corpus_df(spark, rows), data_dir)
    first_pieces_df = (
        result_df.filter("piece = 0") if name == "best_fit_packing" else result_df
    )
    assert column(first_pieces_df, "doc_id") == sorted(
        expected_documents(rows).keys() - dropped_ids
    )
    assert stage(spark, make_corpus_df(spark, []), data_dir).count() == 0
