"""File-level operations that Spark's readers do not support: listing, copying and reading footers.

Tasks stream files through Arrow filesystems, so there is no limit on file size.
"""

import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.sources import files, scratch
from cohortlake.sources.documents import literal_table

_ENTRY_SCHEMA = "path string, is_folder boolean, size long, modified timestamp_ltz"
_FOOTER_SCHEMA = (
    "path string, row_count long, columns array<struct<name: string, dtype: string>>"
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: str,
    batch_rows: int = 1000,
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and flatten the results.

    Each row is expensive to process, so even small inputs are repartitioned across all cores.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(**row)
        )
        while chunk := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return spread(df).mapInArrow(process_partition, spark_schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across all cores."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path``, ``size`` and ``modified`` time of files at or under a path.

    Tasks list one directory level at a time. Empty files are included; names with a leading dot,
    such as in-progress uploads, are skipped.
    """
    dirs_df = literal_table(
        spark, [{"path": files.qualify_path(spark, path)}], "path string"
    )
    file_dfs = []
    while not file_dfs or not dirs_df.isEmpty():
        entries_df = scratch.materialize(
            flat_map_rows(dirs_df, _list_entries, _ENTRY_SCHEMA)
        )
        file_dfs.append(entries_df.where("NOT is_folder").drop("is_folder"))
        dirs_df = entries_df.where("is_folder").select("path")
    return reduce(DataFrame.union, file_dfs)


def read_parquet_footers(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path``, ``row_count`` and typed ``columns`` per Parquet file at or under a path."""
    files_df = list_files(spark, path).where(
        col("path").rlike(r"/[^/_][^/]*\.parquet\z")
    )
    return flat_map_rows(files_df.select("path"), _read_footer, _FOOTER_SCHEMA)


def copy_files(manifest_df: DataFrame) -> DataFrame:
    """Copy each ``source`` to its ``target`` and return the unreadable sources.

    Existing targets are skipped. Each target is written atomically.
    """
    unreadable_df = flat_map_rows(
        manifest_df.select("source", "target"), _copy_file, "source string"
    )
    return scratch.materialize(unreadable_df)


def _list_entries(path: str) -> Iterator[dict]:
    filesystem, fs_path = resolve_filesystem(path)
    entries = {path: filesystem.get_file_info(fs_path)}
    if not entries[path].is_file:
        children = filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        entries = {
            f"{path}/{c.base_name}": c
            for c in children
            if not c.base_name.startswith(".")
        }
    for entry_path, entry in entries.items():
        is_folder = entry.type == fs.FileType.Directory
        yield {
            "path": entry_path,
            "is_folder": is_folder,
            "size": entry.size,
            "modified": entry.mtime,
        }


def _read_footer(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        parquet = pq.ParquetFile(file)
    columns = [
        (column.name, _type_name(column.type)) for column in parquet.schema_arrow
    ]
    yield {"path": path, "row_count": parquet.metadata.num_rows, "columns": columns}


def _type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)


def _copy_file(source: str, target: str) -> Iterator[dict]:
    filesystem, target_path = resolve_filesystem(target)
    if filesystem.get_file_info(target_path).is_file:
        return
    try:
        source_file = open_file(source)
    except OSError:
        yield {"source": source}
        return
    target_dir = target_path.rpartition("/")[0]
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(target_dir)
    with source_file, filesystem.open_output_stream(
        temp_path, compression=None
    ) as temp_file:
        shutil.copyfileobj(source_file, temp_file, 8 << 20)
    filesystem.move(temp_path, target_path)
