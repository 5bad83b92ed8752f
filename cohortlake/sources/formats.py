"""Parquet, JSON and CSV readers and writers configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
RFC_4180 = {"header": "true", "escape": '"', "multiLine": "true"}
# A fixed line separator keeps carriage returns inside quoted values from being rewritten.
_CSV_OPTIONS = {**RFC_4180, "lineSep": "\n"}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# CSV stores null as an empty field and an empty string as "". The reader can only distinguish them
# if nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex},
}

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

FILE_FORMATS = tuple(sorted(_WRITE_OPTIONS))


def create_writer(
    rows: DataFrame, file_format: str = "parquet", *, gzip: bool = False
) -> DataFrameWriter:
    """Create a writer with the options that :func:`read` expects.

    ``gzip`` compresses CSV and JSON files. Parquet always uses its own compression.
    """
    compression_options = (
        _FAST_GZIP_OPTIONS if gzip and file_format != "parquet" else {}
    )
    return rows.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **compression_options
    )


def read(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files written with :func:`create_writer`. The schema is optional only for Parquet."""
    return spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])


class RowCounter:
    """Counts rows as they are written, avoiding a second pass over the data."""

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """The row count, available once an action on :attr:`rows` has finished."""
        return self._observation.get["rows"]
