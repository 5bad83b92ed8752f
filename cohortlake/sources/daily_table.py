"""Parquet tables that hold one full snapshot per processing date."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from cohortlake.sources import files, formats
from cohortlake.sources.lake import Lake

_PARTITION_PREFIX = "processing_date="


def processing_day(iso_date: str | None = None) -> date:
    """Parse an ISO date, defaulting to today in UTC."""
    return date.fromisoformat(iso_date) if iso_date else datetime.now(UTC).date()


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``processing_date``. Each write overwrites only its own partition."""

    lake: Lake
    name: str

    def write(self, rows: DataFrame, day: date) -> int:
        """Overwrite a day's partition and return its row count. Add ``processing_ts`` if absent."""
        if "processing_ts" not in rows.columns:
            rows = rows.withColumn("processing_ts", current_timestamp())
        counter = formats.RowCounter(rows)
        # Add the partition column after the counter. Otherwise Spark would not recognize it as a
        # constant, and each task would buffer all its rows to sort by it.
        with_date = counter.rows.withColumn("processing_date", lit(day))
        self.lake.overwrite_partitions(self.name, with_date, "processing_date")
        if counter.count == 0:
            # An empty write replaces no partition, so clear any stale rows from a previous run.
            self.lake.overwrite(self.folder(day), rows.limit(0))
        return counter.count

    def read(self, day: date, schema: formats.Schema | None = None) -> DataFrame:
        """Read one day's partition without listing files in other partitions."""
        return self.lake.read(self.folder(day), schema)

    def days(self) -> list[date]:
        """Return the stored partition dates in ascending order."""
        names = files.list_names(self.lake.spark, self.lake.path(self.name))
        partitions = (name for name in names if name.startswith(_PARTITION_PREFIX))
        return [
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in partitions
        ]

    def folder(self, day: date) -> str:
        """Return a day's partition path, relative to the lake root."""
        return f"{self.name}/{_PARTITION_PREFIX}{day}"
