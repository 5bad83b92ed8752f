"""Appendable scratch tables, bucketed so that joins on their key do not shuffle them."""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlake.sources import formats, scratch

ROWS_PER_BUCKET = 4_000_000

_GROWTH_FACTOR = 4


class BucketedTable:
    """A table bucketed by ``key`` and partitioned by ``partition``.

    The table is dropped from the session catalog when the ``with`` block exits, but its files are
    kept. It starts with one bucket per core and is rewritten with more once it averages over
    ``ROWS_PER_BUCKET`` rows per bucket.
    """

    def __init__(self, spark: SparkSession, key: Sequence[str], partition: str) -> None:
        self._spark = spark
        self._key = key
        self._partition = partition
        self._rows = 0
        self._begin(spark.sparkContext.defaultParallelism)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def read(self) -> DataFrame:
        """Read the table through the catalog so that Spark can use its bucketing metadata."""
        return self._spark.table(self._name)

    def files(self) -> DataFrame:
        """Read the data files directly. The result stays valid after the ``with`` block exits."""
        return formats.read(self._spark, self._folder, self.read().schema)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's buckets."""
        return rows.repartition(self._buckets, *self._key)

    def append(self, rows: DataFrame, value: int) -> int:
        """Append rows repartitioned by :meth:`dealt` to partition ``value``; return their count."""
        counter = formats.RowCounter(rows.withColumn(self._partition, lit(value)))
        self._write(counter.rows)
        self._rows += counter.count
        if self._rows > self._buckets * ROWS_PER_BUCKET:
            old_table_name, all_rows = self._name, self.read()
            self._begin(_GROWTH_FACTOR * self._rows // ROWS_PER_BUCKET)
            self._write(self.dealt(all_rows))
            self._spark.sql(f"DROP TABLE {old_table_name}")
        return counter.count

    def _begin(self, num_buckets: int) -> None:
        self._name, self._buckets = f"cohortlake_{uuid.uuid4().hex}", num_buckets
        self._folder = scratch.new_folder(self._spark, "buckets")

    def _write(self, rows: DataFrame) -> None:
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({rows.schema.toNullable().toDDL()})
                USING parquet PARTITIONED BY ({self._partition})
                CLUSTERED BY ({", ".join(self._key)}) INTO {self._buckets} BUCKETS
                LOCATION {self._folder!r}"""
        )
        rows.write.insertInto(self._name)
