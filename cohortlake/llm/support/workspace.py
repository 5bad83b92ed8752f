"""Scratch tables for a single operator run."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources import files, formats, scratch

# Per-step overrides: clean up shuffle files on completion and send small Arrow batches to Python.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Rows can be a megabyte each, so use small row groups to bound writer and reader memory.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


class Workspace:
    """Checkpoints steps to shared storage, so at most one is recomputed after an executor loss.

    A step's shuffle files are deleted once its output is written. Together with :meth:`discard`,
    this limits a job's disk usage to that of its largest step.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()
        self._tables: dict[DataFrame, str] = {}

    def new_folder(self) -> str:
        """Return a new scratch folder path owned by this run."""
        self._folders.add(path := scratch.new_folder(self._spark, "corpus-step"))
        return path

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to Parquet and return a DataFrame that reads the written files."""
        path = self.new_folder()
        with ExitStack() as stack:
            for key, value in _STEP_SPARK_CONF.items():
                stack.callback(self._spark.conf.set, key, self._spark.conf.get(key))
                self._spark.conf.set(key, value)
            write_wide_rows(df, path)
        checkpointed_df = formats.read(self._spark, path, df.schema)
        self._tables[checkpointed_df] = path
        return checkpointed_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._delete(self._tables.pop(table))

    def finish(self, result_df: DataFrame) -> DataFrame:
        """Checkpoint the final result and delete the run's intermediate data."""
        checkpointed_df = self.store(result_df)
        for path in self._folders - {self._tables[checkpointed_df]}:
            self._delete(path)
        return checkpointed_df

    def _delete(self, path: str) -> None:
        self._folders.remove(path)
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


def write_wide_rows(df: DataFrame, path: str) -> None:
    """Write rows containing full documents or long arrays to a new Parquet folder."""
    formats.create_writer(df).options(**_WIDE_ROW_PARQUET_OPTIONS).save(path)
