"""Row, null and distinct counts per column. NaN is treated as null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
)

from cohortlake.functions.columns import alias_columns, build_struct
from cohortlake.functions.hashing import distinct_sketch, sketch_key
from cohortlake.operators.relational.cells import (
    VALUE_FIELD_TYPES,
    cell_struct,
    cell_value,
    is_missing,
)

WHOLE_TABLE = "ALL"


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact counts per column, computed in a single scan.

    Values are partially aggregated within each task, so frequent values add almost nothing to
    the shuffle and rare values are distributed across all tasks.
    """
    cells = array(
        *(cell_struct(df.schema[name], index) for index, name in enumerate(columns))
    )
    value_counts = df.select(inline(cells)).groupBy("label", *VALUE_FIELD_TYPES).count()
    # Add a zero-count null row per column so that an empty table still lists every column.
    padding = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS label", "0L AS count"
    )
    agg_exprs = alias_columns(
        row_count=F.sum("count"),
        column_count=lit(len(columns)),
        null_count=F.sum(when(is_missing(), col("count"))),
        distinct_count=count_if(~is_missing()),
    )
    profile = (
        value_counts.unionByName(padding, allowMissingColumns=True)
        .groupBy("label")
        .agg(*agg_exprs)
    )
    column_name = get(lit(list(columns)), "label").alias("column_name")
    return profile.select(column_name, *profile.columns[1:])


def approximate_profile(df: DataFrame, period: Column) -> DataFrame:
    """Return an approximate profile per ``period`` and column, with table totals under ``ALL``.

    Only HLL sketches are shuffled, and the table totals are merged from the per-period results.
    """
    keys = [
        sketch_key(cell_value(c)).alias(f"key_{index}")
        for index, c in enumerate(df.schema)
    ]
    indexes = range(len(keys))
    # Hash in a separate projection to keep it in codegen, which sketch aggregates do not use.
    by_period = (
        df.select(period.alias("period"), *keys)
        .groupBy("period")
        .agg(
            count("*").alias("row_count"),
            *(count(f"key_{index}").alias(f"filled_{index}") for index in indexes),
            *(
                distinct_sketch(f"key_{index}").alias(f"sketch_{index}")
                for index in indexes
            ),
        )
    )
    merged = (
        by_period.withColumn("period", explode(array("period", lit(WHOLE_TABLE))))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(F.sum(f"filled_{index}").alias(f"filled_{index}") for index in indexes),
            *(
                hll_union_agg(f"sketch_{index}").alias(f"sketch_{index}")
                for index in indexes
            ),
        )
    )
    column_stats = [
        build_struct(
            column_name=lit(name),
            row_count="row_count",
            null_count=col("row_count") - col(f"filled_{index}"),
            distinct_estimate=hll_sketch_estimate(f"sketch_{index}"),
        )
        for index, name in enumerate(df.columns)
    ]
    return merged.select("period", inline(array(*column_stats)))
