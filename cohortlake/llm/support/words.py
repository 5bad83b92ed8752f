"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import xxhash

from cohortlake.llm.support.arrays import GOLDEN_GAMMA, mix64
from cohortlake.llm.support.corpus import TextBatch

_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized documents; document i has the words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each document."""
        return np.diff(self.offsets)


def split_words(texts: TextBatch, *, split_at_punctuation: bool = False) -> WordBatch:
    """Lowercase A-Z, split on ASCII whitespace and hash each word to 64 bits.

    With ``split_at_punctuation``, every non-alphanumeric ASCII character is a delimiter.
    """
    data = texts.data | _in_byte_range(texts.data, "A", "Z").view(np.uint8) * np.uint8(
        32
    )
    if split_at_punctuation:
        is_word_byte = (
            _in_byte_range(data, "a", "z")
            | _in_byte_range(data, "0", "9")
            | (data > 127)
        )
    else:
        is_word_byte = ~(_in_byte_range(data, "\t", "\r") | (data == ord(" ")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return WordBatch(
        hash_slices(data, starts, lengths), lengths, starts.searchsorted(texts.offsets)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each slice's full contents."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_lane(rows: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            lanes[starts[rows] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[rows] - offset, 8)]
        )

    hashes = mix64(lengths.astype(np.uint64) * GOLDEN_GAMMA ^ read_lane(slice(None), 0))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(hashes[pending] ^ read_lane(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    long_slices = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in long_slices
    ]
    return hashes


def hash_patterns(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Hash the words at the ascending ``offsets`` within each full sliding window."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset, weight in zip(offsets, mix64(np.array(offsets)) | np.uint64(1)):
        combined += hashes[offset : offset + n_windows] * weight
    return combined


def _in_byte_range(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (data >= ord(min_char)) & (data <= ord(max_char))
