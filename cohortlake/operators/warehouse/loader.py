"""Assignment of bronze row ids to records from landing files.

Each file gets a permanent serial number, which reserves a block of row ids well above the range of
any sequential loader. A record's id is determined by its offset in the block, so it is stable
across reruns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, struct, when

from cohortlake.operators.relational.joins import with_shuffle_hash_hint
from cohortlake.operators.relational.ordering import with_row_number

SERIALS_SCHEMA = "file_id bigint, serial bigint"

_FIRST_BLOCK_START = 1 << 62
# Any file that passes validation has fewer records than this.
_BLOCK_SIZE = 1 << 32


def last_serial(serials: DataFrame) -> int:
    """Return the highest assigned serial number, or 0 if there is none."""
    return serials.agg(F.max("serial")).first()[0] or 0


def assign_new_serials(records: DataFrame, serials: DataFrame) -> DataFrame:
    """Assign the next serial numbers to the files in ``records`` that do not have one yet."""
    file_ids = records.select("file_id").distinct()
    new_ids = file_ids.join(with_shuffle_hash_hint(serials), "file_id", "left_anti")
    ranked = with_row_number(
        new_ids.withColumn("all", lit(0)), ["all"], [asc("file_id")], "n"
    )
    return ranked.selectExpr("file_id", f"bigint(n) + {last_serial(serials)} AS serial")


def row_id() -> Column:
    """Compute a record's row id from its ``serial`` and ``position`` columns."""
    return _FIRST_BLOCK_START + col("serial") * _BLOCK_SIZE + col("position")


def is_loaded(serials: DataFrame) -> Column:
    """Check whether ``row_id`` falls in the id range reserved for the files in ``serials``."""
    return col("row_id").between(
        _FIRST_BLOCK_START + _BLOCK_SIZE,
        _FIRST_BLOCK_START + (last_serial(serials) + 1) * _BLOCK_SIZE - 1,
    )


def arrival_order(is_landing_record: Column) -> Column:
    """Build a sort key that orders bronze rows by ingestion time.

    On ties, landing records sort last, by file and position.
    """
    file_id = when(is_landing_record, col("file_id")).alias("file_id")
    return struct("ingested_at", file_id, "row_id")
