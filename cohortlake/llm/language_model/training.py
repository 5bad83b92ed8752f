"""Train the language model by distributed Gibbs sampling in the Chinese restaurant franchise.

Dishes are partitioned by bigram, so no restaurant has to fit in a single task. Each sweep has two
steps. First, the table counts of all context restaurant dishes are resampled in parallel, each
conditioned on its restaurant's other tables and a sample of the parent distribution. The table
count deltas are then shuffled to each token's partition, which resamples the parent restaurant and
responds with the updated statistics.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from cohortlake.llm.language_model.lexicon import CHUNK_BYTES, Lexicon, is_rare
from cohortlake.llm.language_model.records import Channels
from cohortlake.llm.language_model.seating import Prior, sample_tables
from cohortlake.llm.support.arrays import (
    Groups,
    lookup_indexes,
    make_index_lookup,
    hash_pairs,
)
from cohortlake.llm.support.corpus import Batches, Corpus, iter_text_batches
from cohortlake.llm.support.exchange import Exchange, PartitionReader, OutgoingRecords
from cohortlake.llm.support.workspace import Workspace


@dataclass(frozen=True)
class Settings:
    """Training settings: priors for both levels, burn-in sweeps, retained samples and random seed.

    ``common_words`` caps how many tokens have broadcast statistics and only affects performance.
    """

    context_prior: Prior = Prior(discount=0.8, strength=10.0)
    parent_prior: Prior = Prior(discount=0.7, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    common_words: int = 1 << 18

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and samples must be positive"
            )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model whose DataFrames of packed records are in the shared checkpoint directory.

    ``totals`` has one record per retained Gibbs sample, newest first.
    """

    settings: Settings
    lexicon: Lexicon
    exchange: Exchange
    words: DataFrame
    singles: DataFrame
    dishes: DataFrame
    totals: np.ndarray

    def spread_for(self, corpus: Corpus) -> Self:
        """Return the model, repartitioned if ``corpus`` is much larger than the training corpus."""
        channels = Channels(*self.exchange.channels)
        new_exchange = Exchange.sized_for(corpus, *channels)
        if new_exchange.partitions <= 2 * self.exchange.partitions:
            return self
        return replace(
            self,
            exchange=new_exchange,
            words=new_exchange.adopt(self.words, channels.words),
            singles=new_exchange.adopt(self.singles, channels.singles),
            dishes=new_exchange.adopt(self.dishes, channels.dishes),
        )


def fit_pitman_yor(docs: DataFrame, settings: Settings = Settings()) -> PitmanYorModel:
    """Fit a model on each document's words, with A-Z lowercased, followed by an end-of-text token.

    Nothing is pruned. Training is deterministic for a given input, partitioning and seed. A null or
    empty text is a single end-of-text token. Rows without an id are dropped, rows are deduplicated
    by id, other columns are ignored, and empty input produces a model with only the unknown word.
    """
    corpus = Corpus(docs)
    workspace = Workspace(docs.sparkSession)
    channels = Channels.keeping(settings.samples)
    exchange = Exchange.sized_for(corpus, *channels)
    sampler = _Sampler(settings, channels)
    lexicon = Lexicon.of(corpus, settings.common_words, workspace)

    def collect_totals(parent_df: DataFrame) -> np.ndarray:
        return _sum_totals(exchange.collect(parent_df, channels.totals, _sum_totals))

    counts = exchange.send(corpus.rows, partial(sampler.count, lexicon))
    context_df = workspace.store(exchange.step(sampler.seat, counts))
    updates = exchange.only(context_df, channels.tallies)
    parent_df = workspace.store(exchange.step(sampler.seat_parent, updates))
    singletons = workspace.store(exchange.only(context_df, channels.singles))
    totals = collect_totals(parent_df)
    for sweep in range(1, settings.burn_in + settings.samples + 1):
        stale_dfs = context_df, parent_df
        context_df = workspace.store(
            exchange.step(
                partial(sampler.reseat, sweep, totals[0]),
                exchange.only(context_df, channels.dishes),
                exchange.only(parent_df, channels.quotes),
            )
        )
        parent_df = workspace.store(
            exchange.step(
                partial(sampler.reseat_parent, sweep, totals[0]),
                exchange.only(parent_df, channels.words),
                exchange.only(context_df, channels.tallies),
            )
        )
        totals = np.concatenate([collect_totals(parent_df), totals])[: settings.samples]
        workspace.discard(*stale_dfs)
    words = exchange.only(parent_df, channels.words)
    repeated = exchange.only(context_df, channels.dishes)
    return PitmanYorModel(
        settings, lexicon, exchange, words, singletons, repeated, totals
    )


def parent_probability(
    weight: np.ndarray, totals: np.ndarray, prior: Prior
) -> np.ndarray:
    """Return a token's probability in the parent restaurant, given the ``weight`` of its tables."""
    base_weight = prior.new_table(totals["tables"]) / (totals["distinct"] + 1)
    return (weight + base_weight) / (prior.strength + totals["serve"])


@dataclass(frozen=True)
class _Sampler:
    """Per-partition functions for each training step."""

    settings: Settings
    channels: Channels

    def count(self, lexicon: Lexicon, batches: Batches) -> OutgoingRecords:
        """Count the bigrams in each text chunk."""
        channel = self.channels.counts
        for tokens in lexicon.bigrams(iter_text_batches(batches, CHUNK_BYTES)):
            bigrams = channel.records(
                context=tokens["context"], word=tokens["word"], count=1
            )
            yield channel, _merge_bigram_counts(bigrams)

    def seat(self, reader: PartitionReader) -> OutgoingRecords:
        """Aggregate bigram counts and initialise table counts to typical values for each size."""
        singletons = self.channels.singles
        repeated = self.channels.dishes
        bigrams = _merge_bigram_counts(reader.all(self.channels.counts))
        context, word, count = (bigrams[name] for name in ("context", "word", "count"))
        tables = np.rint(count**self.settings.context_prior.discount).astype(np.int64)
        is_singleton = count == 1
        yield singletons, singletons.records(
            context=context[is_singleton], word=word[is_singleton]
        )
        columns = {
            "context": context,
            "word": word,
            "count": count,
            "tables": tables[:, None],
        }
        yield repeated, repeated.records(
            **{name: values[~is_singleton] for name, values in columns.items()}
        )
        yield from self._tallies(reader.partition, bigrams, tables, count)

    def reseat(
        self, sweep: int, totals: np.void, reader: PartitionReader
    ) -> OutgoingRecords:
        """Resample the table counts of repeated bigrams in the context restaurants."""
        bigrams = reader.all(self.channels.dishes)
        token_stats = reader.all(self.channels.quotes)
        bigrams = bigrams.take(np.lexsort((bigrams["word"], bigrams["context"])))
        prev_tables = bigrams["tables"][:, 0].copy()
        find_token = make_index_lookup(token_stats["word"])
        weights = token_stats["weight"][find_token(bigrams["word"])].astype(np.float64)
        tables = sample_tables(
            bigrams["count"],
            token_stats["opened"][find_token(bigrams["context"])] - prev_tables,
            parent_probability(weights, totals, self.settings.parent_prior),
            self.settings.context_prior,
            self._random(reader, sweep, level=1),
        )
        _push_history(bigrams["tables"], tables)
        yield self.channels.dishes, bigrams
        yield from self._tallies(
            reader.partition, bigrams, tables - prev_tables, np.zeros_like(tables)
        )

    def seat_parent(self, reader: PartitionReader) -> OutgoingRecords:
        """Aggregate each token's statistics and initialise its parent table count to one."""
        updates = reader.all(self.channels.tallies)
        by_token = Groups(updates["word"])
        count, context_tables, parent_customers = (
            by_token.sum(updates[name]) for name in ("count", "opened", "serve")
        )
        words = self.channels.words.records(
            word=by_token.keys,
            count=count,
            opened=context_tables[:, None],
            serve=parent_customers[:, None],
            tables=1,
        )
        yield from self._publish(words, updates, self._random(reader, 0, level=0))

    def reseat_parent(
        self, sweep: int, totals: np.void, reader: PartitionReader
    ) -> OutgoingRecords:
        """Apply the deltas from the context restaurants and resample the parent's table counts."""
        words = reader.all(self.channels.words)
        updates = reader.all(self.channels.tallies)
        words = words.take(np.argsort(words["word"]))
        word_idx = lookup_indexes(words["word"], updates["word"])
        for name in ("opened", "serve"):
            delta = np.bincount(word_idx, updates[name], len(words)).astype(np.int64)
            _push_history(words[name], words[name][:, 0] + delta)
        rng = self._random(reader, sweep, level=0)
        tables = sample_tables(
            words["serve"][:, 0],
            totals["tables"] - words["tables"][:, 0],
            np.full(len(words), 1 / (totals["distinct"] + 1)),
            self.settings.parent_prior,
            rng,
        )
        _push_history(words["tables"], tables)
        yield from self._publish(words, updates, rng)

    def _tallies(
        self,
        partition: int,
        bigrams: np.ndarray,
        table_deltas: np.ndarray,
        count_deltas: np.ndarray,
    ) -> OutgoingRecords:
        """Emit per-token deltas and request statistics for the tokens of repeated bigrams."""
        by_token = Groups(np.concatenate([bigrams["context"], bigrams["word"]]))
        zeros = np.zeros_like(table_deltas)
        needs_stats = by_token.sum(np.tile(bigrams["count"] - 1, 2)) > 0
        updates = self.channels.tallies.records(
            word=by_token.keys,
            asker=np.where(needs_stats, partition, -1),
            count=by_token.sum(np.concatenate([zeros, count_deltas])),
            opened=by_token.sum(np.concatenate([table_deltas, zeros])),
            serve=by_token.sum(np.concatenate([zeros, table_deltas])),
        )
        yield self.channels.tallies, updates

    def _publish(
        self, words: np.ndarray, updates: np.ndarray, rng: np.random.Generator
    ) -> OutgoingRecords:
        """Emit the token records, responses to statistics requests, and partition totals."""
        response_channel = self.channels.quotes
        totals_channel = self.channels.totals
        context_tables, parent_customers, tables = (
            words[name][:, 0] for name in ("opened", "serve", "tables")
        )
        # The context restaurants are independent given a sample of the parent distribution.
        weights = rng.standard_gamma(
            self.settings.parent_prior.old_tables(parent_customers, tables)
        )
        requesters, tokens = (
            updates[name][updates["asker"] >= 0] for name in ("asker", "word")
        )
        idx = lookup_indexes(words["word"], tokens)
        responses = response_channel.records(
            word=tokens,
            asker=requesters,
            opened=context_tables[idx],
            weight=weights[idx],
        )
        sums = {
            "count": words["count"].sum(),
            "serve": parent_customers.sum(),
            "tables": tables.sum(),
        }
        yield self.channels.words, words
        yield response_channel, responses
        yield totals_channel, totals_channel.records(distinct=[len(words)], **sums)

    def _random(
        self, reader: PartitionReader, sweep: int, level: int
    ) -> np.random.Generator:
        return np.random.default_rng(
            [self.settings.seed, sweep, level, reader.partition]
        )


def _merge_bigram_counts(bigrams: np.ndarray) -> np.ndarray:
    """Sum the counts by bigram and sort the result for better compression."""
    by_bigram = Groups(hash_pairs(bigrams["context"], bigrams["word"]))
    order = np.argsort(bigrams["context"][by_bigram.first])
    order = order[
        np.argsort(is_rare(bigrams["word"])[by_bigram.first[order]], kind="stable")
    ]
    merged = bigrams.take(by_bigram.first[order])
    merged["count"] = by_bigram.sum(bigrams["count"])[order]
    return merged


def _sum_totals(totals: np.ndarray) -> np.ndarray:
    return np.array(
        [tuple(totals[name].sum() for name in totals.dtype.names)], totals.dtype
    )


def _push_history(history: np.ndarray, latest: np.ndarray) -> None:
    history[:, 1:] = history[:, :-1]
    history[:, 0] = latest
