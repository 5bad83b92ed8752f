"""Record schemas and partition keys for the language model."""

from collections.abc import Callable
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
from numpy.typing import DTypeLike

from cohortlake.llm.language_model.lexicon import is_rare
from cohortlake.llm.support.arrays import hash_pairs
from cohortlake.llm.support.exchange import Channel, partition_by_field


def _bigram_partition_key(records: np.ndarray) -> np.ndarray:
    """Co-locate a bigram with its word if the word is rare; otherwise distribute it evenly."""
    return hash_pairs(records["context"] * ~is_rare(records["word"]), records["word"])


class Channels(NamedTuple):
    """The model's shuffle channels, in the order a task reads them.

    Fields with one value per retained Gibbs sample are ordered newest first.

    - ``words``: a token's ``count`` and its table counts: in its own restaurant (``opened``),
      serving it across all context restaurants (``serve``), and in the parent (``tables``).
    - ``singles``: bigrams that occur once and therefore always have one table.
    - ``dishes``: all other bigrams, with their ``count`` and ``tables``.
    - ``counts``: bigram counts for one text chunk.
    - ``tallies``: a partition's updates to a token's statistics; ``asker`` is the partition
      requesting a ``quotes`` response, or -1 if none is needed.
    - ``quotes``: a token's ``opened`` count and its sampled weight in the parent restaurant.
    - ``totals``: token statistics summed per partition.
    - ``detours`` and ``lookups``: tokens to score, partitioned by context and bigram respectively.
    - ``scores``: partial sums for a document.
    """

    words: Channel
    singles: Channel
    dishes: Channel
    counts: Channel
    tallies: Channel
    quotes: Channel
    totals: Channel
    detours: Channel
    lookups: Channel
    scores: Channel

    @classmethod
    def keeping(cls, samples: int) -> Self:
        """Create the channels for a model that retains ``samples`` Gibbs samples."""
        code = "u8"
        long = "i8"
        history = ("i8", (samples,))
        bigram = {"context": code, "word": code}
        by_word = partition_by_field("word")
        seating_fields = dict.fromkeys(("opened", "serve", "tables"), history)
        update_fields = dict.fromkeys(("asker", "count", "opened", "serve"), long)
        total_fields = dict.fromkeys(("distinct", "count", "serve", "tables"), long)
        response_fields = {"asker": long, "opened": long, "weight": "f4"}
        score_fields = {
            "n_tokens": long,
            "n_known": long,
            "base_score": "f8",
            "score": "f4",
        }
        return cls(
            _make_channel("words", by_word, word=code, count=long, **seating_fields),
            _make_channel("singles", _bigram_partition_key, **bigram),
            _make_channel(
                "dishes", _bigram_partition_key, **bigram, count=long, tables=history
            ),
            _make_channel("counts", _bigram_partition_key, **bigram, count=long),
            _make_channel("tallies", by_word, word=code, **update_fields),
            _make_channel("quotes", itemgetter("asker"), word=code, **response_fields),
            _make_channel("totals", partition_by_field("count"), **total_fields),
            _make_channel(
                "detours", partition_by_field("context"), doc_id=long, **bigram
            ),
            _make_channel(
                "lookups",
                _bigram_partition_key,
                doc_id=long,
                **bigram,
                opened=("u4", (samples,))
            ),
            _make_channel(
                "scores", partition_by_field("doc_id"), doc_id=long, **score_fields
            ),
        )


def _make_channel(
    name: str, key_func: Callable[[np.ndarray], np.ndarray], **fields: DTypeLike
) -> Channel:
    return Channel(name, np.dtype(list(fields.items())), key_func)
