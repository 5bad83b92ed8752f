"""Deduplication and upserts for versioned records, keeping the latest version per key.

Deduplication uses aggregation rather than a window, so each task partially aggregates a key's
duplicates before the shuffle, however many there are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, max_by, struct, when

from cohortlake.functions.columns import alias_columns
from cohortlake.operators.relational.joins import lookup_join


def arrival_order() -> Column:
    """Return a unique sort key that orders bronze rows by arrival."""
    return struct("ingested_at", "row_id")


def current_versions(
    df: DataFrame,
    key_cols: Sequence[str],
    *aggregates: Column,
    order: Column | None = None
) -> DataFrame:
    """Return each key's latest row, nulls included, with ``first_ingested_at`` and aggregates."""
    order = arrival_order() if order is None else order
    # One aggregate per column lets Spark prune the columns that a query does not use.
    latest_values = [
        max_by(name, order).alias(name) for name in df.columns if name not in key_cols
    ]
    first_ingested_at = F.min("ingested_at").alias("first_ingested_at")
    return df.groupBy(*key_cols).agg(*latest_values, first_ingested_at, *aggregates)


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``version_count`` and any additional aggregates."""
    counts_df = df.groupBy(*key_cols).agg(
        count("*").alias("version_count"), *aggregates
    )
    return counts_df.filter(col("version_count") > 1)


def get_rows_to_upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to upsert in order to merge ``incoming_df`` into ``existing_df``.

    Both inputs are results of :func:`current_versions`. An older version can only move a key's
    ``first_ingested_at`` earlier, and an already stored version produces no row. The columns in
    ``keep`` retain their existing value.
    """
    value_cols = [name for name in incoming_df.columns if name not in key_cols]
    # A small batch is broadcast to filter the existing table, so that table is not shuffled.
    # With a plain semi join, Spark 4.1 infers the wrong partitioning for a table that is a union.
    matched_df = lookup_join(
        existing_df, incoming_df.select(*key_cols), key_cols, "left_semi"
    )
    joined_df = incoming_df.join(
        matched_df.select(*key_cols, struct(*value_cols).alias("_old")),
        list(key_cols),
        "left",
    )
    old_row = col("_old")
    is_newer = old_row.isNull() | (
        arrival_order() > struct("_old.ingested_at", "_old.row_id")
    )
    was_ingested_earlier = col("first_ingested_at") < old_row["first_ingested_at"]

    merged_cols = {
        name: when(is_newer, col(name)).otherwise(old_row[name]) for name in value_cols
    }
    merged_cols |= {name: coalesce(old_row[name], name) for name in keep}
    merged_cols["first_ingested_at"] = least(
        "first_ingested_at", old_row["first_ingested_at"]
    )
    return joined_df.filter(is_newer | was_ingested_earlier).select(
        *key_cols, *alias_columns(**merged_cols)
    )
