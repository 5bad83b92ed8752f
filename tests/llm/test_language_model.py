"""Test Gibbs sampling against exact enumeration and scores against a reference Pitman-Yor model."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cohortlake.llm.language_model import (
    Prior,
    Settings,
    fit_pitman_yor,
    score_documents,
)
from cohortlake.llm.language_model.records import Channels
from cohortlake.llm.language_model.seating import (
    make_exact_log_ratio,
    make_saddle_point_log_ratio,
    sample_tables,
)
from cohortlake.llm.support.corpus import Corpus, to_text_batch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
    words,
)
from tests.support import make_arrow_table, records

PRIOR = Prior(discount=0.6, strength=2.0)
END_TOKEN = b" end "


def generate_markov_text(seed, n_words):
    """Generate synthetic text in which each word largely determines the next."""
    return " ".join(
        f"{word} {word}s" for word in generate_text(seed, n_words // 2, 3000).split()
    )


TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_markov_text(n, 400)) for n in range(60)),
    (60, "la " * 50_000),
]
HELD_OUT_ROWS = [(n, generate_markov_text(n, 400)) for n in range(100, 110)] + [
    (110, "never seen before la")
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pitman_yor(
        make_corpus_df(spark, TRAINING_ROWS),
        Settings(burn_in=1, samples=2, common_words=1500),
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    scores_df = score_documents(
        make_corpus_df(spark, TRAINING_ROWS + HELD_OUT_ROWS), model
    )
    return {row["doc_id"]: row for row in records(scores_df)}


@pytest.fixture(scope="module")
def seating(model):
    """Return token records by ID, and each bigram's count and Chinese restaurant table counts."""
    channels = Channels(*model.exchange.channels)
    tokens, singleton_bigrams, repeated_bigrams = (
        model.exchange.collect(getattr(model, name), getattr(channels, name), np.copy)
        for name in ("words", "singles", "dishes")
    )
    bigrams = {
        (row["context"], row["word"]): (1, np.ones(2, int)) for row in singleton_bigrams
    }
    bigrams |= {
        (row["context"], row["word"]): (row["count"], row["tables"])
        for row in repeated_bigrams
    }
    return {row["word"]: row for row in tokens}, bigrams


def sample_table_counts(n_customers, n_other_tables, parent_prob, n_samples=40_000):
    inputs = (
        np.full(n_samples, value)
        for value in (n_customers, n_other_tables, parent_prob)
    )
    return sample_tables(*inputs, PRIOR, np.random.default_rng(5))


def test_sampled_table_counts_match_chinese_restaurant_process():
    weights = Counter()

    def enumerate_seatings(table_sizes, weight):
        if sum(table_sizes) == 6:
            weights[len(table_sizes)] += weight
            return
        for table, size in enumerate(table_sizes):
            enumerate_seatings(
                (*table_sizes[:table], size + 1, *table_sizes[table + 1 :]),
                weight * (size - 0.6),
            )
        enumerate_seatings(
            (*table_sizes, 1), weight * (2.0 + 0.6 * (4 + len(table_sizes))) * 0.2
        )

    enumerate_seatings((), 1.0)
    expected = [weights[n_tables] / weights.total() for n_tables in range(7)]
    assert np.bincount(sample_table_counts(6, 4, 0.2)) / 40_000 == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("parent", [1e-6, 0.01, 0.5])
def test_large_count_approximation_matches_exact_distribution(parent):
    table_counts = np.arange(1, 1500)
    exact_log_ratios = make_exact_log_ratio(0.6, 1500)(1500, table_counts)
    assert make_saddle_point_log_ratio(0.6)(
        np.array(1500), table_counts
    ) == pytest.approx(exact_log_ratios, abs=0.02)
    log_weights = np.append(
        0,
        np.cumsum(
            exact_log_ratios + np.log(PRIOR.new_table(3000 + table_counts) * parent)
        ),
    )
    weights = np.exp(log_weights - log_weights.max())
    expected_mean = np.average(np.arange(1, 1501), weights=weights)
    assert sample_table_counts(1500, 3000, parent, 2000).mean() == pytest.approx(
        expected_mean, rel=0.02
    )


def test_table_sampling_scales_to_a_billion_observations():
    assert np.all(
        (1 < sample_table_counts(10**9, 10**6, 0.3, 5))
        & (sample_table_counts(10**9, 10**6, 0.3, 5) < 10**9)
    )


def test_bigram_table_counts_match_unigram_customer_counts(model, seating):
    tokens, bigrams = seating
    tables_by_context = Counter()
    tables_by_word = Counter()
    for (context, word), (count, table_counts) in bigrams.items():
        assert np.all((1 <= table_counts) & (table_counts <= count))
        tables_by_context[context] += table_counts
        tables_by_word[word] += table_counts
    for token_id, token in tokens.items():
        assert list(token["opened"]) == list(tables_by_context[token_id])
        assert list(token["serve"]) == list(tables_by_word[token_id])
        assert np.all((1 <= token["tables"]) & (token["tables"] <= token["serve"]))
    assert list(model.totals["serve"]) == list(sum(tables_by_word.values()))
    assert any(
        first_sample != second_sample
        for _, (first_sample, second_sample) in bigrams.values()
    )


def test_scores_match_averaged_predictive_probabilities(model, seating, scores):
    tokens, bigrams = seating
    oov_stats = {"count": 0, "opened": 0, "serve": 0, "tables": 0}
    total_customers, total_tables = (
        sum(token[name] for token in tokens.values()) for name in ("serve", "tables")
    )

    def predict_probability(context, word):
        context_stats = tokens.get(context, oov_stats)
        word_stats = tokens.get(word, oov_stats)
        base_mass = (10 + 0.7 * total_tables) / (len(tokens) + 1)
        parent_prob = (word_stats["serve"] - 0.7 * word_stats["tables"] + base_mass) / (
            10 + total_customers
        )
        count, table_counts = bigrams.get((context, word), (0, 0))
        weight = (
            count
            - 0.8 * table_counts
            + (10 + 0.8 * context_stats["opened"]) * parent_prob
        )
        return np.mean(weight / (10 + context_stats["count"]))

    assert sum(
        predict_probability(0, word) for word in [*tokens, None]
    ) == pytest.approx(1)
    for doc_id, text in expected_documents(TRAINING_ROWS[:20] + HELD_OUT_ROWS).items():
        (batch,) = make_arrow_table(
            "doc_id long, text string", [(doc_id, text)]
        ).to_batches()
        (encoded_bigrams,) = model.lexicon.bigrams([to_text_batch(batch)])
        expected = sum(
            map(
                math.log10,
                map(
                    predict_probability,
                    encoded_bigrams["context"],
                    encoded_bigrams["word"],
                ),
            )
        )
        assert scores[doc_id]["score"] == pytest.approx(expected, rel=1e-5)


def test_counts_and_baseline_cover_all_tokens(seating, scores):
    tokenized_docs = [
        [*words(text), END_TOKEN] for text in expected_documents(TRAINING_ROWS).values()
    ]
    unigram_counts = Counter(token for tokens in tokenized_docs for token in tokens)
    bigram_counts = Counter(
        bigram for tokens in tokenized_docs for bigram in pairwise([END_TOKEN, *tokens])
    )
    assert sorted(count for count, _ in seating[1].values()) == sorted(
        bigram_counts.values()
    )
    assert scores.keys() == expected_documents(TRAINING_ROWS + HELD_OUT_ROWS).keys()
    for doc_id, text in expected_documents(TRAINING_ROWS + HELD_OUT_ROWS).items():
        token_counts = np.array(
            [unigram_counts[token] for token in [*words(text), END_TOKEN]]
        )
        row = scores[doc_id]
        base_score = np.log10(
            (token_counts + 0.5)
            / (unigram_counts.total() + 0.5 * (len(unigram_counts) + 1))
        ).sum()
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            unigram_counts.total(),
            pytest.approx(base_score),
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / len(token_counts))
        )


def test_outperforms_unigram_baseline_on_held_out_text(scores):
    assert all(
        scores[n]["score"] > 0.8 * scores[n]["base_score"] for n in range(100, 110)
    )


def test_repartitioning_small_model_for_large_corpus_preserves_scores(spark):
    small_model = fit_pitman_yor(
        make_corpus_df(spark, HELD_OUT_ROWS[:1]), Settings(burn_in=0, samples=1)
    )
    large_corpus_df = make_corpus_df(spark, TRAINING_ROWS + HELD_OUT_ROWS)
    assert (
        small_model.spread_for(Corpus(large_corpus_df)).exchange.partitions
        > small_model.exchange.partitions
    )
    (single_doc_row,) = records(
        score_documents(make_corpus_df(spark, HELD_OUT_ROWS[1:2]), small_model)
    )
    (large_corpus_row,) = records(
        score_documents(large_corpus_df, small_model).filter("doc_id = 101")
    )
    assert large_corpus_row == pytest.approx(single_doc_row, rel=1e-5)


def test_handles_empty_scoring_and_training_input(spark, model):
    assert score_documents(make_corpus_df(spark, []), model).count() == 0
    empty_model = fit_pitman_yor(
        make_corpus_df(spark, []), Settings(burn_in=0, samples=1)
    )
    (row,) = records(score_documents(make_corpus_df(spark, {1: "a b"}), empty_model))
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
