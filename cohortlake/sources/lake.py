"""Table paths and read/write operations for the data lake."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cohortlake.sources import files, formats, scratch
from cohortlake.sources.atomic_table import AtomicTable

DATABASE_SETTING = "spark.cohortlake.database"
DEVELOPMENT = "dev"

# On mounted storage, Hadoop writes a checksum file for every data file, which doubles the cost of
# writing thousands of partitions. Object stores and HDFS ignore these options.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], distribution_col: str
) -> DataFrame:
    """Repartition a DataFrame for writing to a table with many partitions.

    Range partitioning on the partition columns plus a high-cardinality column avoids task skew:
    a small partition gets one file, and one with a third of the rows gets a third of the tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num_partitions, *partition_cols, distribution_col)


def partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str], file_format: str
) -> DataFrameWriter:
    """Create a partitioned writer for the output of :func:`repartition_for_write`."""
    return (
        formats.create_writer(df, file_format)
        .options(**_NO_CHECKSUM_FILES)
        .partitionBy(*partition_cols)
    )


class Lake:
    """Tables under one root, identified by relative paths such as ``silver/dm``.

    If no root is given, the lake uses a new scratch directory, so a job can be tested on real
    inputs without modifying shared tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch.new_folder(spark, "lake")
        self.database = spark.conf.get(DATABASE_SETTING, None) if root else None

    def path(self, table: str) -> str:
        """Return the full path of a table."""
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Return whether a table or document exists."""
        return files.exists(self.spark, self.path(table))

    def read(
        self,
        table: str,
        schema: formats.Schema | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a table."""
        return formats.read(self.spark, self.path(table), schema, file_format)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        *,
        gzip: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        formats.create_writer(df, file_format, gzip=gzip).mode("overwrite").save(
            self.path(table)
        )
        return self.read(table, df.schema, file_format)

    def append(self, table: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Append rows to a log table, preserving those from previous runs."""
        formats.create_writer(df, file_format).mode("append").save(self.path(table))

    def overwrite_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = formats.create_writer(df, file_format).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(partition_col).save(self.path(table))

    def atomic(
        self, table: str, key: Sequence[str] = (), file_format: str = "parquet"
    ) -> AtomicTable:
        """Return a table handle that supports atomic replace and upsert."""
        return AtomicTable(self.spark, self.path(table), key, file_format)

    def expose(self, name: str, table: AtomicTable) -> None:
        """Register a table's current contents as a SQL view.

        The view is created in the database set by ``spark.cohortlake.database``. If that is unset,
        or this is a scratch lake, a session-scoped temporary view is created instead.
        """
        if self.database is None:
            table.read().createOrReplaceTempView(name)
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {table.as_sql()}"
        )

    def expose_days(self, name: str, table: str, schema_ddl: str) -> None:
        """Register an external table partitioned by ``processing_date``.

        Like :meth:`expose`, this falls back to a temporary view if the lake has no database.
        """
        if self.database is None:
            self.read(table, schema_ddl).createOrReplaceTempView(f"`{name}`")
            return
        qualified_name = f"`{self.database}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(f"""CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet
                PARTITIONED BY (processing_date) LOCATION {self.path(table)!r}""")
        self.spark.catalog.recoverPartitions(qualified_name)

    def create_document(self, name: str, document: Mapping) -> None:
        """Write one JSON record to a new file. A directory of these can be read as a JSON table."""
        files.create_text_file(self.spark, self.path(name), json.dumps(document) + "\n")

    def read_document(self, name: str) -> dict:
        """Read a record written by :meth:`create_document`."""
        return json.loads(files.read_text(self.spark, self.path(name)))
