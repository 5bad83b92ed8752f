"""Tests for Bradley-Terry ranking on synthetic text and deliberately corrupted copies of it."""

import math

import numpy as np
import pytest

from cohortlake.llm.quality import Ranker, classify_by_preferences, classify_quality
from cohortlake.llm.support.corpus import Corpus
from cohortlake.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
)
from tests.support import column, make_df, records, collect_sorted

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text.split()[0]} " * len(text.split()),
]


def is_low_quality(doc_id):
    return doc_id % 5 == 0


TEXTS = {
    n: (
        TEXT_CORRUPTIONS[n % 3](generate_text(n, 30 + n % 200))
        if is_low_quality(n)
        else generate_text(n, 30 + n % 200)
    )
    for n in range(500)
}
LABELS = [(n, int(not is_low_quality(n))) for n in range(250)]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, label int, features string", rows)


def test_extracts_features_from_short_text(spark):
    ((_, values),) = collect_sorted(
        extract_text_features(Corpus(make_corpus_df(spark, {1: "Go go go go #1!\n"})))
    )
    char_counts = {
        "symbols": 1,
        "letters": 7,
        "capitals": 1,
        "digits": 1,
        "spaces": 4,
        "line_breaks": 1,
    }
    expected = dict.fromkeys(FEATURES, 0) | {
        name: count / 16 for name, count in char_counts.items()
    }
    expected |= {
        "exclamations": 1 / 16,
        "log_words": math.log(6),
        "log_word_length": math.log(3.2),
    }
    expected |= dict.fromkeys(
        ["doubled_words", "repeated_words", "commonest_word"], 0.6
    )
    expected |= {"short_words": 1, "repeated_phrases": 0.2}
    assert dict(zip(FEATURES, values)) == pytest.approx(expected)


def test_strength_difference_equals_log_odds_of_winning():
    weak = np.zeros(len(FEATURES), np.float32)
    strong = np.ones(len(FEATURES), np.float32)
    ranker = Ranker.fit(
        np.array([strong] * 3 + [weak]), np.array([weak] * 3 + [strong])
    )
    low, high = ranker.strengths(np.array([weak, strong]))
    assert high - low == pytest.approx(math.log(3), abs=0.01)


def test_classifies_unlabelled_documents_with_capped_training_sample(spark):
    rows = [*TEXTS.items(), *EDGE_CASE_ROWS, (501, generate_text(1, 200_000))]
    edge_case_labels = [
        (None, 1),
        (251, None),
        (252, 7),
        (253, 0),
        (253, 1),
        (9999, 0),
        *LABELS[:9],
    ]
    labels_df = make_labels_df(spark, LABELS + edge_case_labels)
    result = records(
        classify_quality(make_corpus_df(spark, rows), labels_df, max_examples=150)
    )
    accepted = {row["doc_id"]: row["accepted"] for row in result}
    assert (
        len(result) == len(accepted)
        and accepted.keys() == expected_documents(rows).keys()
    )
    assert all(accepted[n] != is_low_quality(n) for n in range(250, 500))
    assert all(
        0 < row["score"] < 1 and row["accepted"] == (row["score"] >= 0.5)
        for row in result
    )


def test_threshold_is_corpus_quantile_and_does_not_split_ties(spark):
    texts = TEXTS | dict.fromkeys(range(500, 1000), TEXTS[1])
    preferences_df = make_df(
        spark, "winner_id long, loser_id long", [(n + 1, n) for n in range(0, 300, 5)]
    )
    result_df = classify_by_preferences(
        make_corpus_df(spark, texts), preferences_df, reject_share=0.1
    )
    assert column(result_df.filter("NOT accepted"), "doc_id") == list(range(0, 500, 5))
    assert len(set(column(result_df.filter("doc_id >= 500"), "score"))) == 1


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_accepts_all_documents_without_training_pairs(spark, known):
    result_df = classify_quality(
        make_corpus_df(spark, TEXTS), make_labels_df(spark, known), reject_share=0.5
    )
    assert set(column(result_df, "accepted")) == {True}


def test_empty_corpus_returns_no_rows(spark):
    assert (
        classify_quality(
            make_corpus_df(spark, []), make_labels_df(spark, LABELS)
        ).count()
        == 0
    )
