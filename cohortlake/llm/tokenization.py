"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlake.llm.support.arrays import lengths_to_offsets, segment_ids, concat_ranges
from cohortlake.llm.support.corpus import (
    Batches,
    Corpus,
    TextBatch,
    iter_text_batches,
    flat_bytes,
)

TOKEN_DTYPE = np.dtype("<u4")

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BYTES_AT_ONCE = 24 << 20
_WORDS_PER_CALL = 100


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, and only their first piece may be shorter.
    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). ``tokenizer_path`` is a local file in the ``tokenizers`` library's JSON format.

    Null or empty text produces only ``end_id``. Rows with a null id are dropped, the rest are
    deduplicated by id, and extra columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _token_byte_lengths(tokenizer))
    )

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_tokenizer, token_byte_lengths = broadcast.value
        for text_batches in _coalesce_batches(
            iter_text_batches(batches), _BYTES_AT_ONCE
        ):
            if token_byte_lengths is None:
                encoded = _encode_documents(worker_tokenizer, text_batches)
            else:
                encoded = _encode_by_words(
                    worker_tokenizer, token_byte_lengths, text_batches
                )
            for batch, (ids, bounds) in zip(text_batches, encoded):
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch.ids, terminated_ids, np.diff(bounds) + 1, capacity
                )

    texts = Corpus(docs).rows.withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _coalesce_batches(
    batches: Iterable[TextBatch], n_bytes: int
) -> Iterator[list[TextBatch]]:
    """Group consecutive batches into lists of about ``n_bytes``, regardless of Spark's batch size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.data.nbytes + batch.ids.nbytes
        if buffered_bytes >= n_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _encode_documents(
    tokenizer: Tokenizer, batches: list[TextBatch]
) -> Iterator[EncodedBatch]:
    for batch in batches:
        ids = [
            _encode_bytes(tokenizer, batch.data[a:b])
            for a, b in pairwise(batch.offsets)
        ]
        yield np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))


def _encode_by_words(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, batches: list[TextBatch]
) -> Iterator[EncodedBatch]:
    """Yield the same ids as :func:`_encode_documents`, tokenizing each distinct word only once."""
    start_masks = (_mark_word_starts(batch.data, batch.offsets) for batch in batches)
    word_offsets = [np.flatnonzero(mask).astype(np.int32) for mask in start_masks]
    words = pa.chunked_array(
        map(_to_binary_array, (batch.data for batch in batches), word_offsets)
    )
    words = words.dictionary_encode().combine_chunks()
    # Tokenizing is fastest when the distinct words are concatenated into a few long strings.
    data, offsets = flat_bytes(words.dictionary)
    is_boundary = ~_mark_word_starts(data)[offsets] | (
        np.arange(len(offsets)) % _WORDS_PER_CALL == 0
    )
    id_chunks = (
        _encode_bytes(tokenizer, data[a:b]) for a, b in pairwise(offsets[is_boundary])
    )
    ids = np.concatenate([np.empty(0, TOKEN_DTYPE), *id_chunks])
    token_offsets = lengths_to_offsets(token_byte_lengths[ids]).searchsorted(offsets)
    indices_by_batch = np.split(
        words.indices.to_numpy(), np.cumsum([len(x) - 1 for x in word_offsets])
    )
    for batch, batch_word_offsets, word_indices in zip(
        batches, word_offsets, indices_by_batch
    ):
        lengths = token_offsets[word_indices + 1] - token_offsets[word_indices]
        bounds = lengths_to_offsets(lengths)[
            batch_word_offsets.searchsorted(batch.offsets)
        ]
        yield ids[concat_ranges(token_offsets[word_indices], lengths)], bounds


def _mark_word_starts(data: np.ndarray, boundaries: Sequence[int] = ()) -> np.ndarray:
    """Return a mask of ``boundaries`` and of every space that follows a visible character.

    No byte-level token spans these positions.
    """
    is_visible_end = (data > 0x20) & (data < 0x7F)
    # No two-byte UTF-8 character from U+00C0 upwards is whitespace.
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_visible_end[:-1] & (data[1:] == 0x20)
    mask.put(boundaries, True)
    return mask


def _encode_bytes(tokenizer: Tokenizer, data: np.ndarray) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [data.tobytes().decode()], add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_DTYPE)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or ``None`` if splitting text at spaces is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    if not (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    ):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.uint16)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at the byte offsets ``bounds``."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _split_into_pieces(
    doc_ids: np.ndarray, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_index = segment_ids(n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_index],
            "piece": piece_index.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _to_binary_array(
                ids, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            ),
        }
    )
