"""List and read landing zone files for stores that do not send file notifications."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from io import TextIOWrapper

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    floor,
    isnotnull,
    lit,
    replace,
    substr,
    timestamp_seconds,
    unix_seconds,
    url_encode,
    when,
    xxhash64,
)

from cohortlake.functions.columns import alias_columns
from cohortlake.functions.numbers import lenient_cast
from cohortlake.sources import files, object_store
from cohortlake.sources.schemas import FILE_SCHEMA
from cohortlake.sources.text_segments import (
    PARSE_ERRORS,
    RECORDS_PER_SEGMENT,
    SPLITTERS,
)

# Larger text files are split into segments at record boundaries; the parsed records are the same.
MAX_WHOLE_FILE_BYTES = 8 << 20


def list_landed_files(spark: SparkSession, store_root: str) -> DataFrame:
    """Build one ``landing_files`` notification for each file under ``<store_root>/landing``.

    Files are not opened, so ``body`` is null. The file ID is a hash of the object key and
    modification time, so relisting a file produces the same notification and re-uploading it
    produces a new one. Files that landed in the same minute share a request ID.
    """
    root = files.qualify_path(spark, store_root).rstrip("/")
    key = substr("path", lit(len(root) + 2))
    landed_at = coalesce("modified", timestamp_seconds(lit(0)))
    notification_cols = alias_columns(
        file_id=xxhash64(key, landed_at),
        request_id=floor(unix_seconds(landed_at) / 60),
        event_time=landed_at,
        bucket=lit(root.rpartition("/")[2]),
        object_key=replace(url_encode(key), lit("%2F"), lit("/")),
        size_bytes="size",
        head_status=lit(200),
        contract_id=lit(None).cast("long"),
        file_schema=lit(None).cast(FILE_SCHEMA),
        body=lit(None).cast("string"),
    )
    return object_store.list_files(spark, f"{root}/landing").select(*notification_cols)


def read_text_documents(
    files_df: DataFrame, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``body`` of each text file, given its ``file_id``, ``file_format`` and ``path``.

    Large files produce one row per segment, with its starting record offset in ``first_position``.
    """
    return object_store.flat_map_rows(
        files_df.select("file_id", "file_format", "path"),
        partial(_read_documents, whole_file_bytes),
        "file_id long, file_format string, first_position long, body string",
        batch_rows=8,
    )


def read_parquet_records(
    files_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Read Parquet files with differing schemas into the schema used for parsed text records.

    Column names are matched case-insensitively, and values that cannot be cast become null. A
    corrupt file produces a single row with ``problem`` set and none of its records.
    """
    column_names = list(column_types)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_parquet_batches(
                file["file_id"], file["path"], column_names
            )

    columns_ddl = ", ".join(f"{name} string" for name in (*column_names, "text"))
    paths_df = object_store.spread(files_df.select("file_id", "path"))
    return paths_df.mapInArrow(
        read_partition, f"file_id long, position long, {columns_ddl}"
    ).select(
        "file_id",
        lit("parquet").alias("file_format"),
        "position",
        *(
            lenient_cast(name, dtype).alias(name)
            for name, dtype in column_types.items()
        ),
        when(isnotnull("text"), "malformed file").alias("problem"),
        "text",
    )


def _read_documents(
    whole_file_bytes: int, file_id: int, file_format: str, path: str
) -> Iterator[dict]:
    def iter_segments() -> Iterator[str]:
        file = object_store.open_file(path)
        with TextIOWrapper(file, "utf-8-sig", "replace", newline="") as text:
            is_small = file.size() <= whole_file_bytes
            yield from [text.read()] if is_small else SPLITTERS[file_format](text)

    try:
        # Scan the whole file before yielding, because a malformed file must produce no records.
        segment_count, last_segment = max(
            enumerate(iter_segments(), start=1), default=(0, None)
        )
        bodies = [last_segment] if segment_count == 1 else iter_segments()
    except PARSE_ERRORS as error:
        bodies = [f"Not well-formed: {error}"]
    for index, body in enumerate(bodies):
        position = {"first_position": index * RECORDS_PER_SEGMENT}
        yield {"file_id": file_id, "file_format": file_format, **position, "body": body}


def _read_parquet_batches(
    file_id: int, path: str, column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    def to_string_batch(
        offset: int, num_rows: int, values: Mapping[str, pa.Array]
    ) -> pa.RecordBatch:
        nulls = pa.nulls(num_rows, pa.string())
        string_cols = {
            name: values.get(name, nulls).cast(pa.string())
            for name in (*column_names, "text")
        }
        key_cols = {
            "file_id": pa.repeat(file_id, num_rows),
            "position": pa.arange(offset, offset + num_rows),
        }
        return pa.record_batch(key_cols | string_cols)

    def iter_batches() -> Iterator[pa.RecordBatch]:
        with object_store.open_file(path) as file:
            parquet, offset = pq.ParquetFile(file), 0
            matched_cols = [
                name
                for name in parquet.schema_arrow.names
                if name.lower() in column_names
            ]
            for batch in parquet.iter_batches(
                RECORDS_PER_SEGMENT, columns=matched_cols
            ):
                yield to_string_batch(
                    offset,
                    len(batch),
                    {name.lower(): batch[name] for name in matched_cols},
                )
                offset += len(batch)

    try:
        batch_count, last_batch = max(
            enumerate(iter_batches(), start=1), default=(0, None)
        )
    except (pa.ArrowException, OSError, KeyError) as error:
        yield to_string_batch(0, 1, {"text": pa.array([str(error)])})
    else:
        yield from [last_batch] if batch_count == 1 else iter_batches()
