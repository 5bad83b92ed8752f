"""Input normalization for document tables, and batched access to their text within tasks."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, max_by, octet_length, struct, to_json

from cohortlake.llm.support.arrays import mark_run_starts, find_runs

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 20

# Lower bound on the advisory partition size; any task can handle this much text.
_MIN_PARTITION_BYTES = 8 << 20


class Corpus:
    """A table of documents with an integer ``doc_id`` column and a ``text`` column.

    These rules apply to every operator:

    - Null text is treated as empty. Text is never truncated.
    - Rows with a null id are dropped.
    - Rows are deduplicated by id, keeping the lexicographically greatest text.
    - Other columns are ignored, regardless of their names.
    - Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        typed_df = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
        self.rows = deduplicate_by_id(typed_df)

    @cached_property
    def n_bytes(self) -> int:
        """The total UTF-8 size of all texts, plus 8 bytes per id."""
        return (
            self.rows.agg(F.sum(octet_length("text").cast("long") + 8)).first()[0] or 0
        )


def estimate_num_partitions(
    spark: SparkSession, n_bytes: int, max_useful_partitions: float = math.inf
) -> int:
    """Estimate the partition count needed to stay within the session's advisory partition size.

    Small corpora use the session's shuffle partition count, capped at ``max_useful_partitions``.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(n_bytes / max(advisory_bytes, _MIN_PARTITION_BYTES)),
        min(shuffle_partitions, max_useful_partitions),
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically greatest text per id.

    Checks for duplicate ids first, to avoid shuffling full rows when ids are already unique.
    """
    valid_df = df.filter(isnotnull(id_col))
    if (valid_df.groupBy(id_col).count().agg(F.max("count")).first()[0] or 0) < 2:
        return valid_df
    sort_key = struct(text_col, to_json(struct("*")).alias("tie_break"))
    return (
        valid_df.groupBy(id_col)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class TextBatch:
    """A batch of whole documents; document i is the UTF-8 ``data[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each document in bytes."""
        return np.diff(self.offsets)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat view of a column's bytes and the offsets of its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_text_batch(batch: pa.RecordBatch) -> TextBatch:
    """Return a view of the ``doc_id`` and ``text`` columns."""
    return TextBatch(batch["doc_id"].to_numpy(), *flat_bytes(batch["text"]))


def split_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches between documents into about ``chunk_bytes`` of text, to bound task memory."""
    for batch in batches:
        for start, length in zip(
            *find_runs(
                mark_run_starts(to_text_batch(batch).offsets[:-1] // chunk_bytes)
            )
        ):
            yield batch.slice(start, length)


def iter_text_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[TextBatch]:
    """Iterate over a task's documents in batches of about ``chunk_bytes`` of text."""
    return map(to_text_batch, split_batches(batches, chunk_bytes))
