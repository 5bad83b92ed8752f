"""Window functions over groups that are too large for one task.

Rows are evenly range-partitioned by key and sort order, so a hot key spans many partitions. The
window runs per key within each partition, and one carry-over value per partition links the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cohortlake.operators.relational.joins import lookup_join
from cohortlake.sources.scratch import materialize

_SLICE = "_slice"
_CARRY = "_carry"


def with_row_number(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. ``order_by`` must have no ties."""
    partitioned_df = _range_partition(df, key_cols, order_by)
    counts_df = partitioned_df.groupBy(*key_cols, _SLICE).count()
    row_offset = F.sum("count").over(_preceding_window(key_cols, [asc(_SLICE)]))
    numbered_df = partitioned_df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*key_cols, _SLICE).orderBy(*order_by)),
    )
    joined_df = _with_carry(numbered_df, key_cols, counts_df, row_offset)
    return joined_df.withColumn(
        output_col, col(output_col) + coalesce(_CARRY, lit(0))
    ).drop(_CARRY)


def with_nearest_value(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    look_ahead: bool = False,
) -> DataFrame:
    """Add the nearest non-null ``value`` from the key's preceding rows as ``output_col``.

    With ``look_ahead``, use the following rows. ``order_by`` is ascending and must have no ties.
    A value wrapped in a struct is never null, which makes this equivalent to ``lag`` or ``lead``.
    """
    direction, boundary_agg = (desc, min_by) if look_ahead else (asc, max_by)
    sort_cols = [direction(column) for column in order_by]
    partitioned_df = _range_partition(df, key_cols, sort_cols)
    sort_key = when(value.isNotNull(), struct(*order_by))
    boundaries_df = partitioned_df.groupBy(*key_cols, _SLICE).agg(
        boundary_agg(value, sort_key).alias("_edge")
    )
    carry_value = last("_edge", ignorenulls=True).over(
        _preceding_window(key_cols, [asc(_SLICE)])
    )
    local_value = last(value, ignorenulls=True).over(
        _preceding_window([*key_cols, _SLICE], sort_cols)
    )
    joined_df = _with_carry(
        partitioned_df.withColumn(output_col, local_value),
        key_cols,
        boundaries_df,
        carry_value,
    )
    return joined_df.withColumn(output_col, coalesce(output_col, _CARRY)).drop(_CARRY)


def _range_partition(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them the same for all readers.
    partitioned_df = df.repartitionByRange(*key_cols, *order_by)
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def _preceding_window(
    key_cols: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    df: DataFrame,
    key_cols: Sequence[str],
    partition_stats_df: DataFrame,
    carry_value: Column,
) -> DataFrame:
    carry_df = partition_stats_df.select(
        *key_cols, _SLICE, carry_value.alias(_CARRY)
    ).filter(isnotnull(_CARRY))
    # At most one row per partition is broadcast: only its first key can span earlier partitions.
    return lookup_join(df, broadcast(carry_df), [*key_cols, _SLICE]).drop(_SLICE)
