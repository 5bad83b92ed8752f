"""Pack document pieces into training sequences using best-two-fit (Friesen and Langston).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced with two unpacked pieces if that leaves less unused capacity.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortlake.llm.support.workspace import Workspace

PIECES_PER_POOL = 20_000

_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    ``pieces`` is the output of :func:`cohortlake.llm.tokenization.tokenize_into_pieces`, which
    defines how edge-case documents are handled. Only ``doc_id``, ``piece`` and ``length`` are
    required. Other columns are preserved, except that existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input returns no rows.

    Pieces are hash-partitioned into pools of about ``pool_pieces`` and each pool is packed
    independently. Each pool is a representative sample of lengths, so the overhead is about one
    sequence per pool. Ties on length are broken by id, which makes the result deterministic.
    """
    stored_pieces = Workspace(pieces.sparkSession).store(
        pieces.drop("sequence_id", "offset")
    )
    num_pools = max(-(-stored_pieces.count() // pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bin_ids, offsets = best_two_fit(pool["length"].to_numpy(), capacity)
        placement_columns = {
            "sequence_id": bin_ids * num_pools + pool["pool"][0].as_py(),
            "offset": offsets,
        }
        return pa.table(
            {"doc_id": pool["doc_id"], "piece": pool["piece"], **placement_columns}
        )

    pool_id = pmod(xxhash64("doc_id", "piece"), lit(num_pools)).alias("pool")
    lengths = stored_pieces.select("doc_id", "piece", "length", pool_id)
    placements = lengths.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    return stored_pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset within that bin."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    unpacked_items = _UnpackedItems(lengths, capacity)
    packed_items = []
    for bin_id, bin_lengths in enumerate(unpacked_items.fill_bins()):
        offset = 0
        for length in bin_lengths:
            packed_items.append((length, bin_id, offset))
            offset += length
    placements = np.empty((len(lengths), 3), np.int64)
    placements[np.argsort(lengths, kind="stable")] = np.reshape(
        sorted(packed_items), (-1, 3)
    )
    return placements[:, 1], placements[:, 2]


class _UnpackedItems:
    """Counts of unpacked items by length, keeping per-step cost independent of the item count."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._lengths = np.flatnonzero(self._counts).tolist()

    def fill_bins(self) -> Iterator[list[int]]:
        """Yield the item lengths in each bin until all items are packed."""
        while self._lengths:
            bin_lengths, free_space = [], self._capacity
            while num_fitting := bisect_right(self._lengths, free_space):
                bin_lengths.append(self._take(self._lengths[num_fitting - 1]))
                free_space -= bin_lengths[-1]
            if free_space and len(bin_lengths) > 1:
                pair = self._best_pair(free_space + bin_lengths[-1])
                if sum(pair) > bin_lengths[-1]:
                    self._put_back(bin_lengths.pop())
                    bin_lengths.extend(map(self._take, pair))
            yield bin_lengths

    def _best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two item lengths that best fill ``free_space``, or ``()`` if no pair fits.

        Ties go to the most balanced pair, which saves short items for small gaps.
        """
        lengths = np.flatnonzero(self._counts[:free_space])
        shorter = lengths[: lengths.searchsorted(free_space // 2, "right")][::-1]
        longer = lengths[lengths.searchsorted(free_space - shorter, "right") - 1]
        totals = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        if not totals.any():
            return ()
        best_index = totals.argmax()
        return int(longer[best_index]), int(shorter[best_index])

    def _take(self, length: int) -> int:
        self._counts[length] -= 1
        if self._counts[length] == 0:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return length

    def _put_back(self, length: int) -> None:
        if self._counts[length] == 0:
            insort(self._lengths, length)
        self._counts[length] += 1
