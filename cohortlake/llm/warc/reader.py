"""Read WARC archives in splits, validating record boundaries by following the record chain.

A task cannot identify record boundaries from its split alone, because a payload may contain the
magic bytes or even an entire archive. Each task therefore lists every candidate record with its
successor's offset, and only candidates reachable from the start of the file count as records.
Reachability is computed by pointer jumping at two levels: within a split, each chain is compressed
to a single link that exits the split; across a file, those links are followed. No step processes
more than one split's candidates or one file's splits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.support.arrays import lookup_indexes
from cohortlake.llm.support.corpus import Batches
from cohortlake.llm.support.workspace import Workspace
from cohortlake.llm.warc.records import (
    BLANK_LINE,
    open_split,
    parse_record,
    payload_digest,
)
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.sources.scratch import materialize

SPLIT_BYTES = 32 << 20

_BATCH_BYTES = 4 << 20
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        **dict.fromkeys(("offsets", "successors", "exits"), pa.list_(pa.int64())),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read uncompressed or per-record gzipped WARC archives from a file, directory or glob.

    Returns ``path``, ``offset``, ``length``, the header ``fields`` keyed by lowercase name,
    ``payload`` (the raw body for HTTP messages, otherwise the content block) and ``payload_digest``.
    If the record chain breaks before the end of a file, ``strict`` mode raises an error; otherwise
    the records before the break are returned. Empty files and directories produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    workspace = Workspace(spark)
    archives = workspace.store(
        spark.read.load(path, "binaryFile").select("path", "length")
    )
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        -(-total_bytes // SPLIT_BYTES), spark.sparkContext.defaultParallelism
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.select("path", explode(split_starts).alias("start"))
    splits = splits.withColumn("end", col("start") + split_bytes).repartition(
        n_partitions
    )
    candidates = workspace.store(
        splits.mapInArrow(_scan_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )
    splits_with_entry = candidates.join(
        _find_entry_offsets(candidates, archives, strict), ["path", "start"]
    )
    return splits_with_entry.repartition(n_partitions).mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for responses and revisits, resolving each revisit to its response.

    Only responses store the full payload. Returns ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` and, for revisits, the original response's page id as
    ``refers_to``. The last three are null if the original response is missing.
    """
    metadata = materialize(
        records.selectExpr(
            "try_cast(fields['page-id'] AS long) AS page_id",
            "fields['warc-target-uri'] AS url",
            "fields['warc-type'] AS record_type",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "fields[if(fields['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS id",
        )
    )
    responses = metadata.where("record_type = 'response'")
    payload_info = struct(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = (
        responses.dropna(subset="id")
        .groupBy("id")
        .agg(F.min(payload_info).alias("original"))
    )
    revisits = lookup_join(metadata.where("record_type = 'revisit'"), originals, ["id"])
    resolved = revisits.select("page_id", "url", "record_type", "original.*")
    return responses.drop("id").unionByName(resolved, allowMissingColumns=True)


def find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return, for each candidate, the first offset in its chain that is not itself a candidate."""
    pointers = _links(offsets, successors)
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def mark_reachable(
    offsets: np.ndarray, successors: np.ndarray, start: int
) -> np.ndarray:
    """Return a mask of the candidates reachable from ``start``.

    Uses pointer jumping, so each iteration doubles the visited part of the chain.
    """
    pointers = _links(offsets, successors)
    is_reachable = offsets == start
    while not is_reachable[targets := pointers[is_reachable]].all():
        is_reachable[targets] = True
        pointers = pointers[pointers]
    return is_reachable


def _links(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index; the last candidate in a chain points to itself."""
    successor_indices = lookup_indexes(offsets, successors)
    return np.where(successor_indices < 0, np.arange(len(offsets)), successor_indices)


def _scan_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_split(**row) as split:
            offsets, successors = (
                np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
            )
        exits = find_chain_ends(offsets, successors)
        row |= {"offsets": offsets, "successors": successors, "exits": exits}
        yield pa.RecordBatch.from_pylist([row], _CANDIDATE_SCHEMA)


def _find_entry_offsets(
    candidates: DataFrame, archives: DataFrame, strict: bool
) -> DataFrame:
    """Return the offset of the first valid record (``entry``) for each split that has one."""
    links = candidates.select("path", "start", inline(arrays_zip("offsets", "exits")))
    root_links = archives.selectExpr(
        "path", "-1L AS start", "-1L AS offsets", "0L AS exits"
    )
    targets = candidates.select(
        "path", explode(array_distinct("exits")).alias("offsets")
    )
    targets = targets.union(root_links.select("path", "exits"))
    cross_split_links = links.join(
        targets, ["path", "offsets"], "left_semi"
    ).unionByName(root_links)
    links_by_file = cross_split_links.join(archives, "path").groupBy("path")
    schema = "path string, start long, entry long"
    return links_by_file.applyInArrow(
        lambda table: _follow_record_chain(table, strict), schema
    )


def _follow_record_chain(links: pa.Table, strict: bool) -> pa.Table:
    offsets = links["offsets"].to_numpy()
    exits = links["exits"].to_numpy()
    is_reachable = mark_reachable(offsets, exits, start=-1)
    if strict and (end := exits[is_reachable].max()) != links["length"][0].as_py():
        raise ValueError(f"{links['path'][0]} has no valid record at byte {end}")
    entries = links.filter(pa.array(is_reachable)).select(["path", "start", "offsets"])
    return entries.rename_columns(["path", "start", "entry"])


def _read_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for index in range(len(batch)):
            for row in _records(
                **batch.slice(index, 1).drop_columns("exits").to_pylist()[0]
            ):
                rows.append(row)
                n_bytes += row["length"] + len(row["payload"])
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _records(
    path: str,
    start: int,
    end: int,
    offsets: list[int],
    successors: list[int],
    entry: int,
) -> Iterator[dict]:
    is_record = mark_reachable(np.array(offsets), np.array(successors), entry)
    with open_split(path, start, end) as split:
        for index in np.flatnonzero(is_record).tolist():
            offset, length = offsets[index], successors[index] - offsets[index]
            fields, payload = parse_record(split.read(offset, length))
            if fields.get("content-type", "").startswith("application/http"):
                payload = payload.partition(BLANK_LINE)[2]
            metadata = {
                "path": path,
                "offset": offset,
                "length": length,
                "fields": fields,
            }
            yield metadata | {
                "payload": payload,
                "payload_digest": payload_digest(payload),
            }
