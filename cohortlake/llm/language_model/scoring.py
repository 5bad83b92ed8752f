"""Score documents with a model that is too large to broadcast.

For one Gibbs sample, with c customers and t tables for word w in restaurant u,

    P(w | u) = (c - discount * t + (strength + discount * tables of u) * P_parent(w))
               / (strength + customers of u).

Only the numerator varies between samples, and a text's contexts are a permutation of its tokens.
Averaging over samples therefore needs only the table counts from u; everything else is stored with
the word or the bigram. Statistics for the most frequent tokens and their bigrams are broadcast.
Other tokens are shuffled to their bigram's partition, via their context's partition if the context
is rare.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlake.llm.language_model.lexicon import Lexicon, is_rare
from cohortlake.llm.language_model.records import Channels
from cohortlake.llm.language_model.training import (
    PitmanYorModel,
    Settings,
    parent_probability,
)
from cohortlake.llm.support.arrays import (
    Groups,
    make_index_lookup,
    hash_pairs,
    take_or_zero,
)
from cohortlake.llm.support.corpus import Batches, Corpus, iter_text_batches
from cohortlake.llm.support.exchange import PartitionReader, OutgoingRecords
from cohortlake.llm.support.workspace import Workspace

# Number of most frequent tokens whose bigram weights are broadcast as a dense matrix.
_NUM_TOP_TOKENS = 1024
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def score_documents(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Score the full text of each document. All logarithms are base 10.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (baseline log probability under an add-half unigram model), ``score``
    (log probability under the averaged predictive probabilities) and ``perplexity``.

    A null or empty text is a single end-of-text token, and identical texts get the same score up
    to rounding. Rows without an id are dropped, rows are deduplicated by id, other columns are
    ignored, and empty input produces an empty result.
    """
    corpus = Corpus(docs)
    scorer = _build_scorer(model)
    model = model.spread_for(corpus)
    exchange = model.exchange
    rows = corpus.rows
    store = Workspace(corpus.spark).store

    def score_lookups(lookups: DataFrame) -> DataFrame:
        model_dfs = model.words, model.singles, model.dishes
        return store(exchange.step(scorer.look_up, *model_dfs, lookups))

    # Process common and rare contexts sequentially so that only one group is on disk at a time.
    common_scores = score_lookups(exchange.send(rows, scorer.submit_lookups))
    rare_contexts = exchange.send(rows, scorer.submit_detours)
    rare_scores = score_lookups(
        exchange.step(scorer.add_contexts, model.words, rare_contexts)
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return exchange.receive(scorer.finish, schema, common_scores, rare_scores).select(
        *("doc_id", "n_tokens", "n_known"),
        lit(int(model.totals["count"][0])).cast("long").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Scorer:
    """Per-partition functions for each scoring step, along with the broadcast model data."""

    settings: Settings
    channels: Channels
    totals: np.ndarray
    common_hashes: Broadcast
    common_figures: Broadcast
    commonest_bigrams: Broadcast

    def submit_detours(self, batches: Batches) -> OutgoingRecords:
        """Route tokens with a rare context to that context's partition."""
        channel = self.channels.detours
        for tokens in self._tokens(batches):
            yield channel, channel.records(
                **_select_tokens(tokens, is_rare(tokens["context"]))
            )

    def submit_lookups(self, batches: Batches) -> OutgoingRecords:
        """Score broadcast bigrams locally and emit lookups for others with a common context."""
        channel = self.channels.lookups
        for tokens in self._tokens(batches):
            is_local = np.maximum(tokens["context"], tokens["word"]) < _NUM_TOP_TOKENS
            needs_lookup = ~is_local & ~is_rare(tokens["context"])
            yield channel, channel.records(**_select_tokens(tokens, needs_lookup))
            local = _select_tokens(tokens, is_local)
            weights = self.commonest_bigrams.value[local["context"], local["word"]]
            context_tables = self._common(local["context"])["opened"]
            yield from self._score(
                local["doc_id"], context_tables, self._common(local["word"]), weights
            )

    def add_contexts(self, reader: PartitionReader) -> OutgoingRecords:
        """Attach the table counts of each token's rare context and emit its bigram lookup."""
        words = reader.all(self.channels.words)
        channel = self.channels.lookups
        find_word = make_index_lookup(words["word"])
        for tokens in reader.pieces(self.channels.detours):
            context_tables = take_or_zero(words["opened"], find_word(tokens["context"]))
            columns = {name: tokens[name] for name in tokens.dtype.names}
            yield channel, channel.records(**columns, opened=context_tables)

    def look_up(self, reader: PartitionReader) -> OutgoingRecords:
        """Score the tokens whose bigrams belong to this partition.

        Their contexts must be either all rare or all common.
        """
        words = reader.all(self.channels.words)
        singletons = reader.all(self.channels.singles)
        repeated = reader.all(self.channels.dishes)
        context, word, weights = _compute_bigram_weights(
            singletons, repeated, self.settings
        )
        find_word = make_index_lookup(words["word"])
        find_bigram = make_index_lookup(hash_pairs(context, word))
        local_stats = _build_token_stats(words, self.totals, self.settings)
        for tokens in reader.pieces(self.channels.lookups):
            rare = is_rare(tokens["word"])
            context_tables = tokens["opened"]
            stats = self._common(np.where(rare, 0, tokens["word"]))
            stats.put(
                np.flatnonzero(rare), local_stats.take(find_word(tokens["word"][rare]))
            )
            if not is_rare(tokens["context"]).any():
                context_tables = self._common(tokens["context"])["opened"]
            bigram_idx = find_bigram(hash_pairs(tokens["context"], tokens["word"]))
            yield from self._score(
                tokens["doc_id"],
                context_tables,
                stats,
                take_or_zero(weights, bigram_idx),
            )
        yield from reader.forward(self.channels.scores)

    def finish(self, reader: PartitionReader) -> Iterator[pa.RecordBatch]:
        """Aggregate the partial sums for each document."""
        partials = reader.all(self.channels.scores)
        by_doc = Groups(partials["doc_id"])
        sums = {
            name: by_doc.sum(
                partials[name].astype(np.promote_types(partials.dtype[name], np.int64))
            )
            for name in _SUM_COLUMNS
        }
        yield pa.record_batch({"doc_id": by_doc.keys, **sums})

    def _tokens(self, batches: Batches) -> Iterator[dict[str, np.ndarray]]:
        return Lexicon(self.common_hashes.value).bigrams(iter_text_batches(batches))

    def _common(self, ranks: np.ndarray) -> np.ndarray:
        return self.common_figures.value.take(ranks.astype(np.int64))

    def _score(
        self,
        doc_ids: np.ndarray,
        context_tables: np.ndarray,
        stats: np.ndarray,
        weights: np.ndarray,
    ) -> OutgoingRecords:
        """Sum token scores by document from context table counts, word stats and bigram weights."""
        prior = self.settings.context_prior
        count = stats["count"]
        totals = self.totals[0]
        backoff = np.einsum(
            "ij,ij->i", prior.new_table(context_tables), stats["parent"]
        )
        predictive = (weights + backoff / self.settings.samples) / (
            prior.strength + count
        )
        unigram = (count + 0.5) / (totals["count"] + 0.5 * (totals["distinct"] + 1))
        by_doc = Groups(doc_ids)
        sums = self.channels.scores.records(
            doc_id=by_doc.keys,
            n_tokens=by_doc.sizes,
            n_known=by_doc.sum(np.sign(count)),
            base_score=by_doc.sum(np.log10(unigram)),
            score=by_doc.sum(np.log10(predictive)),
        )
        yield self.channels.scores, sums


def _build_scorer(model: PitmanYorModel) -> _Scorer:
    channels = Channels(*model.exchange.channels)
    collect = model.exchange.collect

    def filter_common_words(words: np.ndarray) -> np.ndarray:
        return words.compress(~is_rare(words["word"]))

    def filter_top_bigrams(bigrams: np.ndarray) -> np.ndarray:
        return bigrams.compress(
            np.maximum(bigrams["context"], bigrams["word"]) < _NUM_TOP_TOKENS
        )

    words = collect(model.words, channels.words, filter_common_words)
    singletons = collect(model.singles, channels.singles, filter_top_bigrams)
    repeated = collect(model.dishes, channels.dishes, filter_top_bigrams)
    context, word, weights = _compute_bigram_weights(
        singletons, repeated, model.settings
    )
    matrix = np.zeros((_NUM_TOP_TOKENS, _NUM_TOP_TOKENS), np.float32)
    matrix[context, word] = weights
    by_rank = words.take(np.argsort(words["word"]))
    arrays = (
        model.lexicon.common,
        _build_token_stats(by_rank, model.totals, model.settings),
        matrix,
    )
    broadcast = model.words.sparkSession.sparkContext.broadcast
    return _Scorer(model.settings, channels, model.totals, *map(broadcast, arrays))


def _build_token_stats(
    words: np.ndarray, totals: np.ndarray, settings: Settings
) -> np.ndarray:
    """Build the token statistics for scoring: ``count``, and per-sample ``opened`` and ``parent``.

    An extra last row (index -1) represents the unknown word.
    """
    words = np.concatenate([words, np.zeros(1, words.dtype)])
    sample_shape = (settings.samples,)
    prior = settings.parent_prior
    fields = [
        ("count", "i8"),
        ("opened", "f4", sample_shape),
        ("parent", "f4", sample_shape),
    ]
    stats = np.empty(len(words), fields)
    stats["count"], stats["opened"] = words["count"], words["opened"]
    weights = prior.old_tables(words["serve"], words["tables"])
    stats["parent"] = parent_probability(weights, totals, prior)
    return stats


def _select_tokens(
    tokens: dict[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Filter tokens by ``mask``, grouping rare words so that their long codes compress better."""
    rare = is_rare(tokens["word"])
    indexes = np.concatenate(
        [np.flatnonzero(mask & ~rare), np.flatnonzero(mask & rare)]
    )
    return {name: values[indexes] for name, values in tokens.items()}


def _compute_bigram_weights(
    singletons: np.ndarray, repeated: np.ndarray, settings: Settings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram's context, word and discounted count, averaged over the samples."""
    ones = np.ones(len(singletons))
    customers = np.concatenate([ones, repeated["count"]])
    tables = np.concatenate([ones, repeated["tables"].mean(axis=1)])
    context, word = (
        np.concatenate([singletons[name], repeated[name]])
        for name in ("context", "word")
    )
    return context, word, settings.context_prior.old_tables(customers, tables)
