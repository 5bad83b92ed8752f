"""Detect benchmark contamination in a corpus, allowing for word substitutions.

A spaced seed hashes only the words selected by a fixed mask. Benchmark and corpus seeds are joined
to find candidate matches, which are then verified by comparing the surrounding words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lower,
    min_by,
    shiftrightunsigned,
    struct,
)

from cohortlake.llm.support.arrays import to_list_array
from cohortlake.llm.support.corpus import Batches, Corpus, iter_text_batches
from cohortlake.llm.support.words import WordBatch, hash_patterns, split_words
from cohortlake.llm.support.workspace import Workspace

_SEED_SCHEMA = (
    "seed long, doc_id long, position long, n_words long, context array<long>"
)
_PADDING_WORD = 0
_HIT_BATCH_SIZE = 1 << 15
# The Bloom filter scales with the benchmark seed count, up to 2 ** 23 64-bit blocks (64 MB).
_MAX_FILTER_BITS = 23


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criterion: ``window`` consecutive words with at most ``substitutions`` mismatches.

    In a mask, 1 selects a word and 0 ignores it. To rule out false negatives, validation checks
    that every combination of substituted positions is avoided by at least one mask placement.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise ValueError("substitutions must be fewer than the words of a window")
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {shift + offset for offset in mask_offsets}
            for mask_offsets in self.places
            for shift in range(self.window - mask_offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask tolerates substitutions at {substituted}")

    @property
    def places(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents and benchmark items (``item_id``, ``text``).

    Text is tokenized into lowercase alphanumeric words. Returns one row per document-item
    alignment: ``doc_id``, ``item_id``, ``doc_start``, ``item_start`` and ``n_words``, the span from
    the start of the first matching window to the end of the last. Items shorter than a window must
    match exactly and in full; items shorter than every mask cannot be detected.

    In both inputs, null and empty texts never match, long texts are not truncated, rows with a
    null ID are dropped, rows are deduplicated by ID, and other columns are ignored.
    """
    workspace = Workspace(docs_df.sparkSession)
    items = Corpus(benchmark_df.select(col("item_id").alias("doc_id"), "text"))
    item_seeds_df = workspace.store(
        _extract_seeds(items, rule, lambda seeds: np.arange(len(seeds)))
    )
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(item_seeds_df)
    )
    doc_seeds_df = _extract_seeds(
        Corpus(docs_df), rule, lambda seeds: _passing(bloom_filter.value, seeds)
    )
    item_lookup_df = item_seeds_df.toDF(
        "seed", "item_id", "item_position", "item_words", "item_context"
    )
    # Materialize between seed extraction and verification so no task needs two Python workers.
    matches_df = (
        workspace.store(doc_seeds_df)
        .join(item_lookup_df, "seed")
        .mapInArrow(
            lambda batches: (_verify(candidates, rule) for candidates in batches),
            "doc_id long, item_id long, shift long, start long, end long",
        )
    )
    alignments_df = matches_df.groupBy("doc_id", "item_id", "shift").agg(
        F.min("start").alias("doc_start"),
        (F.min("start") - col("shift")).alias("item_start"),
        (F.max("end") - F.min("start")).alias("n_words"),
    )
    return workspace.finish(alignments_df.drop("shift"))


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Aggregate :func:`find_benchmark_overlaps` to one row per document.

    Returns ``doc_id``, ``contaminated``, ``n_items`` and the ``item_id`` and ``overlap_words`` of
    the longest overlap, breaking ties by smallest ``item_id``. An empty benchmark flags no
    documents, and an empty corpus returns no rows.
    """
    top_item_id = min_by("item_id", struct(-col("n_words"), "item_id"))
    overlaps_by_doc = find_benchmark_overlaps(docs_df, benchmark_df, rule).groupBy(
        "doc_id"
    )
    overlaps_by_doc = overlaps_by_doc.agg(
        count_distinct("item_id").alias("n_items"),
        top_item_id.alias("item_id"),
        F.max("n_words").alias("overlap_words"),
    )
    doc_ids_df = docs_df.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    return doc_ids_df.join(overlaps_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(overlap_words, 0) AS overlap_words",
    )


def _extract_seeds(
    corpus: Corpus,
    rule: OverlapRule,
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the spaced seeds chosen by ``select_indices``, each with its context words."""

    def extract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_batches(batches):
            words = split_words(texts, split_at_punctuation=True)
            for mask_offsets in rule.places:
                seeds = hash_patterns(words.hashes, mask_offsets)
                indices = select_indices(seeds)
                for starts in np.split(
                    indices, range(_HIT_BATCH_SIZE, len(indices), _HIT_BATCH_SIZE)
                ):
                    doc_idx = words.offsets.searchsorted(starts, "right") - 1
                    in_bounds = starts + mask_offsets[-1] < words.offsets[doc_idx + 1]
                    starts = starts[in_bounds]
                    doc_idx = doc_idx[in_bounds]
                    yield pa.record_batch(
                        {
                            "seed": seeds[starts].view(np.int64),
                            "doc_id": texts.ids[doc_idx],
                            "position": starts - words.offsets[doc_idx],
                            "n_words": words.counts[doc_idx],
                            "context": _extract_contexts(
                                words, starts, doc_idx, rule.window
                            ),
                        }
                    )

    return corpus.rows.withColumn("text", lower("text")).mapInArrow(
        extract_partition, _SEED_SCHEMA
    )


def _extract_contexts(
    words: WordBatch, starts: np.ndarray, doc_idx: np.ndarray, window: int
) -> pa.ListArray:
    """Return the word hashes within ``window - 1`` of each start, padded at document boundaries."""
    word_idx = starts[:, None] + np.arange(1 - window, window)
    in_bounds = (word_idx >= words.offsets[doc_idx, None]) & (
        word_idx < words.offsets[doc_idx + 1, None]
    )
    hashes = np.where(
        in_bounds,
        words.hashes.view(np.int64).take(word_idx, mode="clip"),
        _PADDING_WORD,
    )
    return to_list_array(hashes.ravel(), np.full(len(starts), word_idx.shape[1]))


def _build_seed_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that prunes nearly all corpus seeds before the join.

    A seed's high bits select a block, and its low 12 bits select two bits within that block.
    A benchmark too large for the filter only increases the false positive rate.
    """
    index_bits = min(seeds_df.count().bit_length() + 6, _MAX_FILTER_BITS)
    bitmask = expr(
        "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(seed >> 6 & 63)))"
    )
    blocks = (
        seeds_df.groupBy(shiftrightunsigned("seed", 64 - index_bits))
        .agg(bitmask)
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _passing(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom_filter.take(
        (seeds >> 65 - len(bloom_filter).bit_length()).view(np.int64)
    )
    nonzero_idx = np.flatnonzero(blocks)
    blocks = blocks[nonzero_idx]
    seeds = seeds[nonzero_idx]
    return nonzero_idx[blocks >> (seeds & 63) & blocks >> (seeds >> 6 & 63) & 1 == 1]


def _verify(candidates: pa.RecordBatch, rule: OverlapRule) -> pa.RecordBatch:
    """Return the span of each candidate's matching windows, dropping candidates with none."""
    context_size = 2 * rule.window - 1
    doc_ctx, item_ctx = (
        candidates[name].flatten().to_numpy().reshape(-1, context_size)
        for name in ("context", "item_context")
    )
    costs = np.where(
        (doc_ctx == _PADDING_WORD) | (item_ctx == _PADDING_WORD),
        rule.window,
        doc_ctx != item_ctx,
    )
    prefix_sums = np.pad(costs.cumsum(axis=1), ((0, 0), (1, 0)))
    width = np.minimum(candidates["item_words"].to_numpy(), rule.window)
    ends = np.arange(rule.window) + width[:, None]
    mismatches = (
        np.take_along_axis(prefix_sums, ends, axis=1) - prefix_sums[:, : rule.window]
    )
    is_match = (
        mismatches <= np.where(width == rule.window, rule.substitutions, 0)[:, None]
    )
    position = candidates["position"].to_numpy()
    spans = {
        "doc_id": candidates["doc_id"],
        "item_id": candidates["item_id"],
        "shift": position - candidates["item_position"].to_numpy(),
        "start": position + 1 - rule.window + is_match.argmax(axis=1),
        "end": position - is_match[:, ::-1].argmax(axis=1) + width,
    }
    return pa.record_batch(spans).filter(pa.array(is_match.any(axis=1)))
