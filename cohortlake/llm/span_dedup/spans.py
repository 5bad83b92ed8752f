"""Exact substring deduplication with a partitioned suffix array, sorted only to the match length.

Suffixes are partitioned by the anchor of their first window, so matching suffixes are co-located.
A suffix with a unique anchor cannot have a duplicate, so its bytes are never shuffled. Anchors
only determine partitioning; duplicates are detected by sorting the actual bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cohortlake.llm.span_dedup.anchors import iter_anchored_runs, max_run_length
from cohortlake.llm.span_dedup.deep_shallow import rank_suffixes
from cohortlake.llm.support.arrays import (
    Groups,
    to_list_array,
    mark_run_starts,
    segment_ids,
    concat_ranges,
    find_runs,
)
from cohortlake.llm.support.corpus import (
    Batches,
    Corpus,
    TextBatch,
    split_batches,
    to_text_batch,
)
from cohortlake.llm.support.exchange import (
    Channel,
    Exchange,
    PartitionReader,
    OutgoingRecords,
    partition_by_field,
)
from cohortlake.llm.support.repeats import DuplicateKeyFinder
from cohortlake.llm.support.words import hash_slices
from cohortlake.llm.support.workspace import Workspace

MIN_MATCH_BYTES = 100
HOT_ANCHOR_THRESHOLD = 512

_SPANS_SCHEMA = "removed array<struct<start: long, end: long>>"
_RANGE_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i8"), ("end", "i8")])
_SPAN_CHANNEL = Channel("span", _RANGE_DTYPE, partition_by_field("doc_id"))
_MARK_DTYPE = np.dtype(
    [("key", "u8"), ("start", "i4"), ("windows", "i4"), ("is_hot", "?")]
)
_SUFFIX_BATCH_SIZE = 1 << 17


def remove_repeated_spans(
    docs: DataFrame,
    length: int = MIN_MATCH_BYTES,
    *,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    document boundaries and are matched against the original input. Returns ``doc_id``, the maximal
    ``removed`` ranges and the ``kept`` bytes, which may end inside a UTF-8 character. Anchors that
    occur more than ``hot_anchor`` times are spread across tasks, which does not affect the result.

    Nothing is removed from null, empty or short texts. Rows with a null id are dropped, the rest
    are deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    spans_df = repeated_spans(corpus, length, hot_anchor)
    joined_df = corpus.rows.join(spans_df, "doc_id", "left")
    return joined_df.mapInArrow(
        _remove_spans, f"doc_id long, {_SPANS_SCHEMA}, kept binary"
    )


def repeated_spans(
    corpus: Corpus, length: int, hot_anchor: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return a checkpointed table of ``removed`` ranges for documents with duplicate spans."""
    if not 0 < length <= 1 << 16:
        raise ValueError("length must be between 1 and 65536")
    workspace = Workspace(corpus.spark)
    sorter = _RunSorter(length)
    marks_df = _mark_candidates(corpus, length, hot_anchor, workspace)
    exchange = Exchange.sized_for(corpus, sorter.channel, _SPAN_CHANNEL)
    # Sort for determinism, so a retried task deduplicates the same hot suffixes locally.
    candidates_df = corpus.rows.join(marks_df, "doc_id").sortWithinPartitions("doc_id")
    duplicates_df = exchange.step(
        sorter.sort, exchange.send(candidates_df, sorter.submit)
    )
    spans_df = workspace.store(
        exchange.receive(
            _group_spans_by_document, f"doc_id long, {_SPANS_SCHEMA}", duplicates_df
        )
    )
    workspace.discard(marks_df)
    return spans_df


def _mark_candidates(
    corpus: Corpus, length: int, hot_anchor: int, workspace: Workspace
) -> DataFrame:
    """Return packed ``marks`` for runs with a repeated anchor, one row per affected document."""
    finder = DuplicateKeyFinder(("start", "i4"), ("windows", "i4"))

    def extract_anchors(texts: TextBatch) -> np.ndarray:
        parts = (
            finder.occurrences(**columns)
            for columns in iter_anchored_runs(texts, length)
        )
        return np.concatenate([finder.occurrences(key=[]), *parts])

    def pack_marks(runs: np.ndarray) -> bytes:
        columns = (
            runs["key"],
            runs["start"],
            runs["windows"],
            runs["count"] > hot_anchor,
        )
        return (
            np.rec.fromarrays(columns, _MARK_DTYPE)
            .take(np.argsort(runs["start"]))
            .tobytes()
        )

    def build_batches(
        documents: np.ndarray, duplicates: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        doc_indexes = [i for i, runs in enumerate(duplicates) if len(runs)]
        marks = pa.array((pack_marks(duplicates[i]) for i in doc_indexes), pa.binary())
        yield pa.record_batch(
            {"doc_id": documents["doc_id"][doc_indexes], "marks": marks}
        )

    return finder.run(
        corpus, extract_anchors, build_batches, "doc_id long, marks binary", workspace
    )


class _RunSorter:
    """Shuffles and sorts runs (consecutive suffixes that share an anchor) with their bytes."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._width = length + max_run_length(length) - 1
        self._at_once = _SUFFIX_BATCH_SIZE // max_run_length(length)
        fields = [("key", "u8"), ("doc_id", "i8"), ("start", "i4"), ("windows", "i4")]
        dtype = np.dtype([*fields, ("data", "u1", (self._width,))])
        self.channel = Channel("run", dtype, partition_by_field("key"), holds_text=True)

    def submit(self, batches: Batches) -> OutgoingRecords:
        """Emit candidate runs keyed by anchor, splitting those with a hot anchor to avoid skew."""
        for batch in split_batches(batches):
            texts, packed_marks = to_text_batch(batch), batch["marks"].to_pylist()
            all_marks = np.frombuffer(b"".join(packed_marks), _MARK_DTYPE)
            all_doc_indexes = segment_ids(
                [len(marks) // _MARK_DTYPE.itemsize for marks in packed_marks]
            )
            slices = sliding_window_view(
                np.pad(texts.data, (0, self._width)), self._width
            )
            for is_hot in (False, True):
                mark_indexes = np.flatnonzero(all_marks["is_hot"] == is_hot)
                for offset in range(0, len(mark_indexes), self._at_once):
                    chunk_indexes = mark_indexes[offset : offset + self._at_once]
                    marks, doc_indexes = (
                        all_marks.take(chunk_indexes),
                        all_doc_indexes[chunk_indexes],
                    )
                    runs = self._runs(
                        slices[texts.offsets[doc_indexes] + marks["start"]],
                        doc_id=texts.ids[doc_indexes],
                        **{name: marks[name] for name in ("key", "start", "windows")},
                    )
                    yield from self._scatter(runs) if is_hot else [(self.channel, runs)]

    def sort(self, inbox: PartitionReader) -> OutgoingRecords:
        """Sort a partition's suffixes in batches of anchors and emit the duplicate spans."""
        runs = inbox.all(self.channel)
        anchor_groups = Groups(runs["key"])
        batch_ids = anchor_groups.spread(anchor_groups.sizes.cumsum() // self._at_once)
        order = np.lexsort((runs["start"], runs["doc_id"], batch_ids))
        for offset, count in zip(*find_runs(mark_run_starts(batch_ids[order]))):
            distinct_runs, spans = self._drop_equal_runs(
                runs.take(order[offset : offset + count])
            )
            yield _SPAN_CHANNEL, spans
            run_groups = Groups(distinct_runs["key"])
            yield _SPAN_CHANNEL, self._sort_suffixes(
                distinct_runs.compress(run_groups.spread(run_groups.sizes > 1))
            )[0]
        yield from inbox.forward(_SPAN_CHANNEL)

    def _scatter(self, hot_runs: np.ndarray) -> OutgoingRecords:
        """Deduplicate hot runs locally, then emit each remaining window keyed by its own hash."""
        distinct_runs, spans = self._drop_equal_runs(hot_runs)
        yield _SPAN_CHANNEL, spans
        spans, run_indexes, offsets = self._sort_suffixes(distinct_runs)
        yield _SPAN_CHANNEL, spans
        data = np.pad(distinct_runs["data"].ravel(), (0, self._width))
        starts = run_indexes * self._width + offsets
        single_window_runs = self._runs(
            sliding_window_view(data, self._width)[starts],
            key=hash_slices(data, starts, np.full(len(starts), self._length)),
            doc_id=distinct_runs["doc_id"][run_indexes],
            start=distinct_runs["start"][run_indexes] + offsets,
            windows=np.ones_like(run_indexes),
        )
        yield self.channel, single_window_runs

    def _runs(self, data: np.ndarray, **columns: np.ndarray) -> np.ndarray:
        is_used = (
            np.arange(self._width) < (columns["windows"] + self._length - 1)[:, None]
        )
        return self.channel.records(**columns, data=data * is_used)

    def _drop_equal_runs(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate whole runs by their bytes; return the distinct runs and duplicate spans."""
        lengths = runs["windows"] + self._length - 1
        is_duplicate = self._repeats(runs, np.arange(len(runs)) * self._width, lengths)
        doc_ids = runs["doc_id"][is_duplicate]
        starts = runs["start"][is_duplicate]
        return runs.compress(~is_duplicate), _merge_spans(
            doc_ids, starts, starts + lengths[is_duplicate]
        )

    def _sort_suffixes(
        self, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort all suffixes; return duplicate spans and the run indexes and offsets of the rest."""
        run_indexes = segment_ids(runs["windows"])
        offsets = concat_ranges(0, runs["windows"])
        lengths = np.full(len(run_indexes), self._length)
        is_duplicate = self._repeats(runs, run_indexes * self._width + offsets, lengths)
        doc_ids = runs["doc_id"][run_indexes[is_duplicate]]
        starts = (runs["start"][run_indexes] + offsets)[is_duplicate]
        return (
            _merge_spans(doc_ids, starts, starts + self._length),
            run_indexes[~is_duplicate],
            offsets[~is_duplicate],
        )

    @staticmethod
    def _repeats(
        runs: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag suffixes with the same rank as an earlier one. Input must be in corpus order."""
        text = runs["data"].ravel().tobytes()
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[Groups(rank_suffixes(text, starts, lengths)).first] = False
        return is_duplicate


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent ranges. Input must be sorted by document id and start."""
    doc_offsets = mark_run_starts(doc_ids).cumsum() << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends)
    first_indexes, counts = find_runs(
        doc_offsets + starts > np.concatenate([[-1], running_max_end])[:-1]
    )
    merged_ends = (running_max_end - doc_offsets)[first_indexes + counts - 1]
    return _SPAN_CHANNEL.records(
        doc_id=doc_ids[first_indexes], start=starts[first_indexes], end=merged_ends
    )


def _group_spans_by_document(inbox: PartitionReader) -> Iterator[pa.RecordBatch]:
    spans = inbox.all(_SPAN_CHANNEL)
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    spans = _merge_spans(spans["doc_id"], spans["start"], spans["end"])
    first_indexes, counts = find_runs(mark_run_starts(spans["doc_id"]))
    ranges = pa.StructArray.from_arrays(
        [spans["start"], spans["end"]], ["start", "end"]
    )
    yield pa.record_batch(
        {
            "doc_id": spans["doc_id"][first_indexes],
            "removed": to_list_array(ranges, counts),
        }
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        removed_spans = batch["removed"].fill_null([])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for i, spans in enumerate(removed_spans.to_pylist()):
            bounds = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                None,
            ]
            texts[i] = b"".join(
                texts[i][start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        deduped_texts = pa.array(texts, pa.binary())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "removed": removed_spans, "kept": deduped_texts}
        )
