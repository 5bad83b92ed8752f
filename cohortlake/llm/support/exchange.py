"""Packed shuffles for records of a few bytes each, such as one record per word in a corpus.

As individual Spark rows, these records would take several times the corpus size on disk and most
of a job's CPU time. Instead, tasks pack the records for each target partition into compressed
blocks, and Spark shuffles the blocks.
"""

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlake.llm.support.arrays import mark_run_starts, mix64, find_runs
from cohortlake.llm.support.corpus import Batches, Corpus, estimate_num_partitions

_SHUFFLE_BLOCK_SCHEMA = "partition int, channel int, payload binary"
_BUFFER_BYTES = 16 << 20
_SHUFFLE_BLOCK_BYTES = 2 << 20
_PIECE_BYTES = 4 << 20
_MIN_TEXT_BYTES_PER_BLOCK = 8 << 10
_GC_FREEZE_THRESHOLD = 10_000


@dataclass(frozen=True)
class Channel:
    """A record type and its partitioner. Records with the same ``route`` value go to one task.

    Records are byte-transposed before compression, which groups the constant high bytes of small
    numbers together. Records that hold text compress better without transposing.
    """

    name: str
    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    holds_text: bool = False

    @property
    def byte_order(self) -> str:
        """The NumPy memory order used to serialize a byte matrix with one row per record."""
        return "C" if self.holds_text else "F"

    def records(self, **columns: np.ndarray | float) -> np.ndarray:
        """Build one record per value in the first column. Omitted fields default to zero."""
        records = np.zeros(len(next(iter(columns.values()))), self.dtype)
        for name, values in columns.items():
            records[name] = values
        return records


OutgoingRecords = Iterable[tuple[Channel, np.ndarray]]


def partition_by_field(field_name: str) -> Callable[[np.ndarray], np.ndarray]:
    """Return a routing function that hash-partitions records by one field."""
    return lambda records: mix64(records[field_name])


class PartitionReader:
    """Streams one partition's records. Channels must be read in the exchange's channel order."""

    def __init__(self, channels: tuple[Channel, ...], batches: Batches) -> None:
        self.partition = TaskContext.get().partitionId()
        self._numbers = {
            channel.name: channel_id for channel_id, channel in enumerate(channels)
        }
        self._parcels = (
            block
            for batch in batches
            for block in zip(batch["channel"].to_pylist(), batch["payload"])
        )
        self._next = next(self._parcels, None)

    def pieces(self, channel: Channel) -> Iterator[np.ndarray]:
        """Yield a channel's records in chunks of a few megabytes."""
        while len(records := self._take(channel, _PIECE_BYTES)):
            yield records

    def all(self, channel: Channel) -> np.ndarray:
        """Read all of a channel's records into memory. Use only for channels without hot keys."""
        return self._take(channel, np.inf)

    def forward(self, *channels: Channel) -> OutgoingRecords:
        """Forward the records of the given channels unchanged."""
        return (
            (channel, records)
            for channel in channels
            for records in self.pieces(channel)
        )

    def _take(self, channel: Channel, n_bytes: float) -> np.ndarray:
        record_size = channel.dtype.itemsize
        parts = []
        while (
            self._next and self._next[0] == self._numbers[channel.name] and n_bytes > 0
        ):
            decompressed = np.frombuffer(
                zstandard.decompress(self._next[1].as_py()), np.uint8
            )
            parts.append(
                decompressed.reshape(-1, record_size, order=channel.byte_order)
            )
            n_bytes -= len(decompressed)
            self._next = next(self._parcels, None)
        records = np.empty(sum(map(len, parts)), channel.dtype)
        if parts:
            np.concatenate(parts, out=records.view(np.uint8).reshape(-1, record_size))
        return records


@dataclass(frozen=True)
class Exchange:
    """Shuffles the records of a set of channels between consecutive stages.

    Each task writes to at most ``fan_out`` partitions, which keeps blocks large. With more
    partitions than that, records are routed through a multi-stage shuffle.
    """

    channels: tuple[Channel, ...]
    partitions: int
    fan_out: int = 8192

    @classmethod
    def sized_for(cls, corpus: Corpus, *channels: Channel) -> Self:
        """Create an exchange where each partition receives records for a bounded amount of text.

        The shuffle is all-to-all, so the partition count is capped for small corpora to keep
        blocks large enough to justify their overhead.
        """
        max_useful_partitions = isqrt(corpus.n_bytes // _MIN_TEXT_BYTES_PER_BLOCK) + 1
        return cls(
            channels,
            estimate_num_partitions(
                corpus.spark, corpus.n_bytes, max_useful_partitions
            ),
        )

    def send(
        self, df: DataFrame, producer: Callable[[Batches], OutgoingRecords]
    ) -> DataFrame:
        """Apply ``producer`` to each partition and pack its records into shuffle blocks."""
        return df.mapInArrow(
            lambda batches: self._pack(producer(batches)), _SHUFFLE_BLOCK_SCHEMA
        )

    def step(
        self,
        handler: Callable[[PartitionReader], OutgoingRecords],
        *block_dfs: DataFrame,
    ) -> DataFrame:
        """Shuffle blocks, apply ``handler`` to each partition and pack its output into blocks."""
        return self.receive(
            lambda reader: self._pack(handler(reader)),
            _SHUFFLE_BLOCK_SCHEMA,
            *block_dfs,
        )

    def receive(
        self,
        handler: Callable[[PartitionReader], Batches],
        schema: str,
        *block_dfs: DataFrame,
    ) -> DataFrame:
        """Shuffle blocks, apply ``handler`` to each partition and return the resulting rows."""
        blocks_df = reduce(
            self._relay, self._strides()[1:], reduce(DataFrame.union, block_dfs)
        )
        return self._shuffle(blocks_df, handler, schema)

    def adopt(self, blocks_df: DataFrame, channel: Channel) -> DataFrame:
        """Reroute one channel's blocks from an exchange with a different partition count."""
        return self.send(
            blocks_df,
            lambda batches: PartitionReader(self.channels, batches).forward(channel),
        )

    def only(self, blocks_df: DataFrame, *channels: Channel) -> DataFrame:
        """Filter blocks to the given channels."""
        return blocks_df.where(
            col("channel").isin([self._number(channel) for channel in channels])
        )

    def collect(
        self,
        blocks_df: DataFrame,
        channel: Channel,
        reducer: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Apply ``reducer`` to each chunk of a channel's records and collect them to the driver.

        The reduced output must be bounded in size.
        """

        def reduce_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for records in PartitionReader(self.channels, batches).pieces(channel):
                if len(reduced := reducer(records)):
                    yield pa.record_batch({"records": [reduced.tobytes()]})

        rows = (
            self.only(blocks_df, channel)
            .mapInArrow(reduce_partition, "records binary")
            .collect()
        )
        return np.frombuffer(b"".join(row.records for row in rows), channel.dtype)

    def _number(self, channel: Channel) -> int:
        return [ch.name for ch in self.channels].index(channel.name)

    def _strides(self) -> list[int]:
        """Return, per shuffle stage, the width of the partition range a record is routed to."""
        strides = [1]
        while strides[0] * self.fan_out < self.partitions:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, blocks_df: DataFrame, stride: int) -> DataFrame:
        return self._shuffle(
            blocks_df,
            lambda reader: self._pack(reader.forward(*self.channels), stride),
            _SHUFFLE_BLOCK_SCHEMA,
        )

    def _shuffle(
        self,
        blocks_df: DataFrame,
        handler: Callable[[PartitionReader], Batches],
        schema: str,
    ) -> DataFrame:
        repartitioned_df = blocks_df.repartitionById(self.partitions, "partition")
        return repartitioned_df.sortWithinPartitions("channel").mapInArrow(
            lambda batches: handler(PartitionReader(self.channels, batches)), schema
        )

    def _pack(
        self, outgoing: OutgoingRecords, stride: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        stride = stride or self._strides()[0]
        buffers = defaultdict(list)
        buffered_bytes = defaultdict(int)
        for channel, records in outgoing:
            channel_id = self._number(channel)
            buffers[channel_id].append(records)
            buffered_bytes[channel_id] += records.nbytes
            if buffered_bytes[channel_id] >= _BUFFER_BYTES:
                del buffered_bytes[channel_id]
                yield self._parcels(
                    channel_id, np.concatenate(buffers.pop(channel_id)), stride
                )
        for channel_id in list(buffers):
            yield self._parcels(
                channel_id, np.concatenate(buffers.pop(channel_id)), stride
            )
        _freeze_gc_objects()

    def _parcels(
        self, channel_id: int, records: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        channel = self.channels[channel_id]
        source_partition = TaskContext.get().partitionId()
        buckets = (channel.route(records) % self.partitions // stride).astype(np.int64)
        order = np.argsort(buckets.astype(np.uint16), kind="stable")
        is_size_boundary = (
            np.arange(len(order)) % (_SHUFFLE_BLOCK_BYTES // records.itemsize) == 0
        )
        compressor = zstandard.ZstdCompressor(level=1)
        partitions, payloads = [], []
        for start, length in zip(
            *find_runs(mark_run_starts(buckets[order]) | is_size_boundary)
        ):
            first_partition = buckets[order[start]] * stride
            partitions.append(
                first_partition
                + source_partition % min(stride, self.partitions - first_partition)
            )
            matrix = (
                records.take(order[start : start + length])
                .view(np.uint8)
                .reshape(length, -1)
            )
            payloads.append(compressor.compress(matrix.ravel(channel.byte_order)))
        return pa.record_batch(
            {
                "partition": pa.array(partitions, pa.int32()),
                "channel": pa.array([channel_id] * len(payloads), pa.int32()),
                "payload": pa.array(payloads, pa.binary()),
            }
        )


def _freeze_gc_objects() -> None:
    """Exclude long-lived objects from garbage collection.

    Workers run GC after every task, and traversing pandas objects can cost more than a short task.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
