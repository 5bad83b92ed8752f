"""Readers for input tables: bronze domains, file notifications, contracts, sites and events."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error, sort_array
from pyspark.sql.types import StructField, StructType

from cohortlake.domains import (
    ALL_DOMAINS,
    CORE_DOMAINS,
    INGESTION_METADATA_COLUMNS,
    Domain,
)
from cohortlake.functions.numbers import lenient_cast
from cohortlake.sources import files, formats, object_store
from cohortlake.sources.documents import literal_table
from cohortlake.sources.lake import Lake
from cohortlake.sources.landing_zone import list_landed_files
from cohortlake.sources.schemas import SCHEMAS, column_types, build_schema
from cohortlake.sources.tombstones import read_tombstones, exclude_subjects

BATCH_FILES_SETTING = "spark.cohortlake.stream.maxFilesPerBatch"
HIDE_ERASED_SETTING = "spark.cohortlake.hideErasedSubjects"

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables, each a file or directory named ``<name>.parquet`` or ``<name>.csv``.

    Raw files under ``landing/`` may be provided instead of the ``landing_files`` notifications.

    Bronze retains the rows of subjects who requested erasure. Subjects erased from the lake at
    ``lake_root`` are filtered out on read so that no job reintroduces them. Setting
    ``spark.cohortlake.hideErasedSubjects`` filters out every subject with an erasure request,
    regardless of the lake. Only jobs that account for these rows or validate whole files set
    ``sees_erased``.
    """

    spark: SparkSession
    folder: str
    lake_root: str | None = None
    sees_erased: bool = False

    def path(self, table: str) -> str:
        """Return the table's path, falling back to CSV only if there is no Parquet."""
        parquet_path, csv_path = (
            f"{self.folder.rstrip('/')}/{table}.{ext}" for ext in ("parquet", "csv")
        )
        if not files.exists(self.spark, parquet_path) and files.exists(
            self.spark, csv_path
        ):
            return csv_path
        return parquet_path

    def has(self, table: str) -> bool:
        """Return whether the input table exists."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = self.path(table)
        if table == "landing_files" and self.has_only_landing_folder():
            return list_landed_files(self.spark, self.folder)
        if path.endswith(".csv"):
            return self._visible(
                table, self._read_csv(path, StructType.fromDDL(SCHEMAS[table]))
            )
        return self._visible(table, formats.read(self.spark, path, SCHEMAS[table]))

    def layouts(self, table: str) -> list[dict[str, str]]:
        """Return the distinct physical schemas of a table's files as column-to-type mappings.

        CSV is untyped, so declared columns use their declared type and all others are strings.
        """
        path = self.path(table)
        declared_types = column_types(table)
        if path.endswith(".csv"):
            column_names = map(str.lower, self._csv_texts(path).columns)
            return [{name: declared_types.get(name, "string") for name in column_names}]
        footers_df = object_store.read_parquet_footers(self.spark, path)
        file_schemas = footers_df.select(sort_array("columns")).distinct().collect()
        return [dict(columns) for (columns,) in file_schemas] or [declared_types]

    def read_columns(self, table: str, types: Mapping[str, str]) -> DataFrame:
        """Read columns using the types from :meth:`layouts` instead of the declared schema."""
        if (path := self.path(table)).endswith(".csv"):
            df = self.read(table)
            return df.select(*(name for name in df.columns if name in types))
        return formats.read(self.spark, path, build_schema(types))

    def read_or_empty(self, table: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        if self.has(table):
            return self.read(table)
        return literal_table(self.spark, [], SCHEMAS[table])

    def domains(
        self, domains: Iterable[Domain] = CORE_DOMAINS
    ) -> dict[Domain, DataFrame]:
        """Read the bronze table for each domain."""
        return {domain: self.read(domain.table) for domain in domains}

    def stream(self, table: str) -> DataFrame:
        """Read a table's Parquet files as a stream with its declared schema.

        Each micro-batch reads at most ``spark.cohortlake.stream.maxFilesPerBatch`` files.
        """
        batch_size = self.spark.conf.get(BATCH_FILES_SETTING, "10000")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(maxFilesPerTrigger=batch_size, maxFileAge=_MAX_FILE_AGE)
        # Use a glob so that the source can be either a single file or a directory.
        pattern = f"{files.escape_glob(self.folder.rstrip('/'))}/{{{table}.parquet}}"
        return self._visible(table, reader.parquet(pattern))

    def erased_subjects(self) -> DataFrame | None:
        """Return the ``usubjid`` of erased and hidden subjects, or ``None`` if neither applies."""
        subject_dfs = (
            [read_tombstones(Lake(self.spark, self.lake_root))]
            if self.lake_root
            else []
        )
        if self.spark.conf.get(HIDE_ERASED_SETTING, "false").lower() == "true":
            subject_dfs.append(self.read("erasure_requests").select("usubjid"))
        subject_dfs = [df for df in subject_dfs if df is not None]
        return reduce(DataFrame.union, subject_dfs) if subject_dfs else None

    def visible(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of erased and hidden subjects."""
        return exclude_subjects(df, self.erased_subjects())

    def has_only_landing_folder(self) -> bool:
        """Return whether ``landing/`` exists without a ``landing_files`` notification table."""
        return not self.has("landing_files") and files.exists(
            self.spark, f"{self.folder}/landing"
        )

    def _visible(self, table: str, df: DataFrame) -> DataFrame:
        has_subject_data = table in {domain.table for domain in ALL_DOMAINS}
        return self.visible(df) if has_subject_data and not self.sees_erased else df

    def _csv_texts(self, path: str) -> DataFrame:
        return self.spark.read.options(**formats.RFC_4180, enforceSchema=False).csv(
            path
        )

    def _read_csv(self, path: str, schema: StructType) -> DataFrame:
        """Read CSV columns as strings and cast them to ``schema``, with invalid values as null.

        Column names are matched case-insensitively. Keys and versions depend on the ingestion
        metadata columns, so a row that lacks them raises an error.
        """
        raw_df = self._csv_texts(path)
        source_columns = {
            name.lower(): raw_df[index] for index, name in enumerate(raw_df.columns)
        }
        required = [name for name in INGESTION_METADATA_COLUMNS if name in schema.names]
        if missing := [name for name in required if name not in source_columns]:
            raise ValueError(
                f"{path} lacks {', '.join(missing)}; deliver it to the landing folder"
            )

        def cast_column(field: StructField) -> Column:
            raw_value = source_columns.get(field.name, lit(None))
            value = lenient_cast(raw_value, field.dataType.simpleString())
            if field.name in required:
                value = coalesce(
                    value, raise_error(f"A row of {path} has no {field.name}")
                )
            return value.alias(field.name)

        return raw_df.select(*map(cast_column, schema))
