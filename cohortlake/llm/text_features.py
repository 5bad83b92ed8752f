"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.llm.support.arrays import (
    to_list_array,
    mark_run_starts,
    segment_ids,
    find_runs,
)
from cohortlake.llm.support.corpus import Batches, Corpus, TextBatch, iter_text_batches
from cohortlake.llm.support.words import hash_patterns, split_words

# Bytes not listed in any class count as symbols.
_BYTE_CLASSES = {
    "symbols": b"",
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
}

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
)


def extract_text_features(corpus: Corpus) -> DataFrame:
    """Return a ``features`` array per ``doc_id``. All but the ``log_*`` features are fractions."""

    def compute_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_batches(batches):
            matrix = np.column_stack(
                [_byte_class_fractions(texts), *_word_statistics(texts)]
            )
            lengths = np.full(len(matrix), len(FEATURES))
            features = to_list_array(matrix.astype(np.float32).ravel(), lengths)
            yield pa.record_batch({"doc_id": texts.ids, "features": features})

    return corpus.rows.mapInArrow(
        compute_features, "doc_id long, features array<float>"
    )


def to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert features from :func:`extract_text_features` to a matrix with one row per document."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), len(FEATURES))


def _byte_class_fractions(texts: TextBatch) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(_BYTE_CLASSES)
    bin_indexes = np.repeat(np.arange(len(texts.ids)) * n_classes, texts.lengths)
    bin_indexes += byte_to_class.take(texts.data)
    counts = np.bincount(bin_indexes, minlength=len(texts.ids) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(texts.lengths, 1)[:, None]


def _word_statistics(texts: TextBatch) -> list[np.ndarray]:
    words = split_words(texts)
    doc_indexes = segment_ids(words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(value_doc_indexes: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(value_doc_indexes, values, len(n_words)) / n_words

    term_doc_indexes, repeat_counts = _repeats(doc_indexes, words.hashes)
    max_repeat_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_repeat_counts, term_doc_indexes, repeat_counts)
    is_within_doc = doc_indexes[:-2] == doc_indexes[2:]
    trigram_hashes = hash_patterns(words.hashes, [0, 1, 2])
    return [
        np.log1p(words.counts),
        np.log1p(mean_per_word(doc_indexes, words.lengths)),
        mean_per_word(doc_indexes, words.lengths <= 3),
        mean_per_word(doc_indexes, words.lengths >= 12),
        mean_per_word(doc_indexes, ~mark_run_starts(doc_indexes, words.hashes)),
        mean_per_word(term_doc_indexes, repeat_counts),
        max_repeat_counts / n_words,
        mean_per_word(
            *_repeats(doc_indexes[:-2][is_within_doc], trigram_hashes[is_within_doc])
        ),
    ]


def _repeats(
    doc_indexes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and repeat count (occurrences - 1) per (document, hash) pair."""
    keys = np.sort(doc_indexes << 36 | (hashes >> 28).astype(np.int64))
    starts, lengths = find_runs(mark_run_starts(keys))
    return keys[starts] >> 36, lengths - 1
