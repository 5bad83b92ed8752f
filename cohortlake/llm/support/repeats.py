"""Find and count duplicate fingerprints in a corpus."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from cohortlake.llm.support.arrays import Groups, lookup_indexes
from cohortlake.llm.support.corpus import Batches, Corpus, TextBatch, iter_text_batches
from cohortlake.llm.support.exchange import (
    Channel,
    Exchange,
    PartitionReader,
    OutgoingRecords,
    partition_by_field,
)
from cohortlake.llm.support.workspace import Workspace
from cohortlake.sources.formats import Schema

_HOT_KEY_THRESHOLD = 8
_DOCUMENT_CHANNEL = Channel(
    "document",
    np.dtype([("doc_id", "i8"), ("n_keys", "i8")]),
    partition_by_field("doc_id"),
)


class DuplicateKeyFinder:
    """Computes exact counts of 64-bit keys and returns the duplicates grouped by document.

    An occurrence is a record of ``key``, ``doc_id``, ``count`` and any extra ``fields``. It is
    shuffled by key for counting, then by document. To avoid skew, a key that is hot within a batch
    is pre-aggregated into one representative (delegate) record. Its other occurrences are routed
    by the representative's document id and joined with the total count there, so a hot key's
    occurrences are never concentrated in one task.
    """

    def __init__(self, *fields: tuple[str, str]) -> None:
        dtype = np.dtype([("key", "u8"), ("doc_id", "i8"), ("count", "i8"), *fields])
        self._visitor = Channel("visitor", dtype, partition_by_field("key"))
        self._delegate = Channel("delegate", dtype, partition_by_field("doc_id"))
        self._waiting = Channel(
            "waiting",
            np.dtype([("at", "i8"), ("who", dtype)]),
            partition_by_field("at"),
        )
        self._counted = Channel("counted", dtype, partition_by_field("doc_id"))

    def occurrences(self, **columns: np.ndarray) -> np.ndarray:
        """Build occurrence records with an initial count of 1."""
        return self._visitor.records(**columns, count=1)

    def run(
        self,
        corpus: Corpus,
        extract_occurrences: Callable[[TextBatch], np.ndarray],
        build_batches: Callable[[np.ndarray, list[np.ndarray]], Batches],
        schema: Schema,
        workspace: Workspace,
    ) -> DataFrame:
        """Count the extracted keys and return the checkpointed output of ``build_batches``.

        ``build_batches`` receives a partition's documents, as records of ``doc_id`` and
        ``n_keys``, along with each document's occurrences of duplicate keys.
        """
        channels = (
            self._visitor,
            self._delegate,
            self._waiting,
            self._counted,
            _DOCUMENT_CHANNEL,
        )
        exchange = Exchange.sized_for(corpus, *channels)

        def emit_occurrences(batches: Batches) -> OutgoingRecords:
            for texts in iter_text_batches(batches):
                yield from self._submit(texts, extract_occurrences(texts))

        # Sort for determinism, so a retried task produces the same batches and representatives.
        occurrences_df = exchange.send(
            corpus.rows.sortWithinPartitions("doc_id"), emit_occurrences
        )
        counted_df = workspace.store(exchange.step(self._count, occurrences_df))
        output_df = exchange.receive(
            lambda reader: build_batches(*self._by_document(reader)),
            schema,
            exchange.only(counted_df, self._counted, _DOCUMENT_CHANNEL),
            exchange.step(
                self._inform, exchange.only(counted_df, self._delegate, self._waiting)
            ),
        )
        result_df = workspace.store(output_df)
        workspace.discard(counted_df)
        return result_df

    def _submit(self, texts: TextBatch, occurrences: np.ndarray) -> OutgoingRecords:
        n_keys = np.bincount(
            lookup_indexes(texts.ids, occurrences["doc_id"]), minlength=len(texts.ids)
        )
        yield _DOCUMENT_CHANNEL, _DOCUMENT_CHANNEL.records(
            doc_id=texts.ids, n_keys=n_keys
        )
        key_groups = Groups(occurrences["key"])
        is_hot = key_groups.sizes > _HOT_KEY_THRESHOLD
        is_pending = key_groups.spread(is_hot)
        is_pending[key_groups.first] = False
        occurrences["count"][key_groups.first[is_hot]] = key_groups.sizes[is_hot]
        yield self._visitor, occurrences.compress(~is_pending)
        representative_doc_ids = key_groups.spread(
            occurrences["doc_id"][key_groups.first]
        )[is_pending]
        yield self._waiting, self._waiting.records(
            at=representative_doc_ids, who=occurrences.compress(is_pending)
        )

    def _count(self, reader: PartitionReader) -> OutgoingRecords:
        occurrences = reader.all(self._visitor)
        is_representative = occurrences["count"] > 1
        key_groups = Groups(occurrences["key"])
        occurrences["count"] = key_groups.spread(key_groups.sum(occurrences["count"]))
        yield self._counted, occurrences.compress(occurrences["count"] > 1)
        yield self._delegate, occurrences.compress(is_representative)
        yield from reader.forward(self._waiting, _DOCUMENT_CHANNEL)

    def _inform(self, reader: PartitionReader) -> OutgoingRecords:
        representatives = reader.all(self._delegate)
        representatives = representatives.take(Groups(representatives["key"]).first)
        for pending in reader.pieces(self._waiting):
            occurrences = pending["who"].copy()
            occurrences["count"] = representatives["count"][
                lookup_indexes(representatives["key"], occurrences["key"])
            ]
            yield self._counted, occurrences

    def _by_document(
        self, reader: PartitionReader
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        duplicates, documents = reader.all(self._counted), reader.all(_DOCUMENT_CHANNEL)
        duplicates = duplicates.take(np.argsort(duplicates["doc_id"]))
        doc_ids = duplicates["doc_id"]
        bounds = (
            doc_ids.searchsorted(documents["doc_id"], side)
            for side in ("left", "right")
        )
        return documents, [duplicates[start:end] for start, end in zip(*bounds)]
