"""Tests for word hashing, packed shuffles, duplicate keys, components and scratch tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlake.llm.support.components import connected_components
from cohortlake.llm.support.corpus import Corpus, iter_text_batches
from cohortlake.llm.support.exchange import Channel, Exchange, partition_by_field
from cohortlake.llm.support.repeats import DuplicateKeyFinder
from cohortlake.llm.support.words import split_words
from cohortlake.llm.support.workspace import Workspace
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, expected_documents, words
from tests.support import get_executed_plan, make_df, collect_sorted


def test_corpus_deduplicates_by_id_and_skips_shuffle_for_unique_ids(spark):
    assert collect_sorted(Corpus(make_corpus_df(spark, EDGE_CASE_ROWS)).rows) == list(
        expected_documents(EDGE_CASE_ROWS).items()
    )
    assert "Exchange" not in get_executed_plan(
        Corpus(make_corpus_df(spark, expected_documents(EDGE_CASE_ROWS))).rows
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*"aA \n\0é", "a" * 15]), max_size=12).map("".join)
    )
)
def test_hashes_match_if_and_only_if_words_match(texts):
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.record_batch({"doc_id": ids, "text": pa.array(texts, pa.string())})
    tokenized = [split_words(chunk) for chunk in iter_text_batches([batch], 40)]
    assert [count for chunk in tokenized for count in chunk.counts] == [
        len(words(t)) for t in texts
    ]
    hashes = [value for chunk in tokenized for value in chunk.hashes.tolist()]
    expected = [word for text in texts for word in words(text)]
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@pytest.mark.parametrize("fan_out", [100, 3])
def test_exchange_routes_records_to_partitions_directly_or_via_relays(spark, fan_out):
    channel = Channel(
        "pairs", np.dtype([("key", "i8"), ("value", "i2")]), partition_by_field("key")
    )
    exchange = Exchange((channel,), partitions=11, fan_out=fan_out)

    def emit_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield channel, channel.records(key=ids % 100, value=ids)

    def sum_by_key(inbox):
        records = inbox.all(channel)
        assert (channel.route(records) % 11 == inbox.partition).all()
        keys = np.unique(records["key"])
        yield pa.record_batch(
            {"key": keys, "sum": np.bincount(records["key"], records["value"])[keys]}
        )

    sent_df = exchange.send(spark.range(1000), emit_records)
    totals_df = exchange.receive(sum_by_key, "key long, sum double", sent_df)
    assert collect_sorted(totals_df) == [
        (key, sum(range(key, 1000, 100))) for key in range(100)
    ]


def test_duplicate_key_counts_are_exact_with_hot_keys(spark):
    lengths = {doc_id: 1 if doc_id % 3 else doc_id // 9 for doc_id in range(600)} | {
        600: 999
    }
    finder = DuplicateKeyFinder()

    def count_duplicates(documents, duplicates_per_doc):
        counts = pa.array(
            [int(duplicates["count"].sum()) for duplicates in duplicates_per_doc],
            pa.int64(),
        )
        yield pa.record_batch({"doc_id": documents["doc_id"], "count": counts})

    counts_df = finder.run(
        Corpus(
            make_corpus_df(
                spark, {doc_id: "x" * length for doc_id, length in lengths.items()}
            )
        ),
        lambda texts: finder.occurrences(key=texts.lengths, doc_id=texts.ids),
        count_duplicates,
        "doc_id long, count long",
        Workspace(spark),
    )
    expected_counts = Counter(lengths.values()) - Counter([999])
    assert collect_sorted(counts_df) == [
        (doc_id, expected_counts[length]) for doc_id, length in lengths.items()
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 140)),
        (900, 900),
        (500, 100),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), Workspace(spark)
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 140), 500)
    ]
    assert collect_sorted(components_df) == expected


def test_workspace_deletes_only_its_own_tables(spark):
    workspace = Workspace(spark)
    retained_df, discarded_df = (workspace.store(spark.range(5)) for _ in range(2))
    discarded_file = Path(urlparse(discarded_df.inputFiles()[0]).path)
    workspace.discard(discarded_df)
    assert not discarded_file.parent.exists() and retained_df.count() == 5
    with pytest.raises(KeyError):
        Workspace(spark).discard(retained_df)
