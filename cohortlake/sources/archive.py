"""Append-only, date-partitioned tables that store each record exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, concat, lit, row_number
from pyspark.sql.types import StructType

from cohortlake.functions.paths import (
    date_partition_values,
    safe_folder_name,
    partition_path,
)
from cohortlake.sources import files
from cohortlake.sources.documents import literal_table
from cohortlake.sources.formats import Schema
from cohortlake.sources.lake import Lake, repartition_for_write, partitioned_writer


@dataclass(frozen=True)
class Archive:
    """The storage layout of an append-only archive table.

    Records with the same ``key`` are duplicates. The table is partitioned by each entry of
    ``grouped_by`` (partition name to source column), then by the UTC year, month and, if ``daily``,
    day of the ``dated_by`` timestamp.
    """

    table: str
    key: str
    dated_by: str
    grouped_by: Mapping[str, str] = field(default_factory=dict)
    daily: bool = False
    file_format: str = "parquet"

    def append(self, lake: Lake, rows: DataFrame) -> None:
        """Append only records that are not yet stored, making reruns and retries idempotent.

        Partitioning, deduplication and the comparison with existing records share one shuffle and
        one sort. Only the key and partitioning columns of existing records are read.
        """
        partitions = self._folders()
        candidates = rows.withColumn("_is_new", lit(True))
        if months_glob := self._stored_months(lake, rows):
            key_schema = rows.select(
                self.key, self.dated_by, *self.grouped_by.values()
            ).schema
            reader = lake.spark.read.option("recursiveFileLookup", True)
            existing_keys = reader.load(months_glob, self.file_format, key_schema)
            candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
        dedup_window = Window.partitionBy(*partitions, self.key).orderBy(
            asc_nulls_first("_is_new")
        )
        new_rows = (
            repartition_for_write(
                candidates.withColumns(partitions), [*partitions], self.key
            )
            .withColumn("_copy", row_number().over(dedup_window))
            .filter("_copy = 1 AND _is_new")
            .drop("_copy", "_is_new")
        )
        writer = partitioned_writer(new_rows, [*partitions], self.file_format)
        writer.mode("append").save(lake.path(self.table))

    def read(self, lake: Lake, schema: Schema) -> DataFrame:
        """Read the archive with ``schema``. The result is empty before the first append."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not lake.exists(self.table):
            return literal_table(lake.spark, [], schema)
        return lake.read(self.table, schema, self.file_format).select(*schema.names)

    def location(self, lake: Lake) -> Column:
        """Return a column expression for each record's partition path."""
        return concat(lit(f"{lake.path(self.table)}/"), partition_path(self._folders()))

    def _folders(self) -> dict[str, Column]:
        partitions = {
            name: safe_folder_name(column) for name, column in self.grouped_by.items()
        }
        partitions |= date_partition_values(self.dated_by)
        if not self.daily:
            del partitions["day"]
        return partitions

    def _stored_months(self, lake: Lake, rows: DataFrame) -> str | None:
        """Return a glob for the existing month partitions that ``rows`` fall into, or None.

        Duplicates always fall in the same month, so other partitions are pruned from the listing.
        """
        if not lake.exists(self.table):
            return None
        date_parts = date_partition_values(self.dated_by)
        month_path = partition_path(
            {part: date_parts[part] for part in ("year", "month")}
        )
        months = ",".join(
            path for (path,) in rows.select(month_path).distinct().collect()
        )
        group_glob = "".join(f"/{name}=*" for name in self.grouped_by)
        pattern = f"{files.escape_glob(lake.path(self.table))}{group_glob}/{{{months}}}"
        return pattern if months and files.glob_exists(lake.spark, pattern) else None
