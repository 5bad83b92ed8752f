"""Joins and unions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlake.domains import Domain
from cohortlake.functions.columns import all_of


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Use this wherever ``df`` may have a hot key. Adaptive query execution splits a hot key across
    tasks only if both sides of the join come directly from a shuffle, and a table that was just
    aggregated by the key would skip its shuffle. Null-safe keys differ from the grouping keys,
    which forces that shuffle. Spark still broadcasts a table that it finds to be small at runtime.
    """
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Request a shuffle hash join with ``df`` as the build side.

    Use this for a narrow table with one row per key that grows with the data. It stops Spark from
    collecting the table on the driver for a broadcast based on its compressed size, and avoids
    sorting the streamed side. Each task must hold one partition of ``df`` in memory.
    """
    return df.hint("shuffle_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_domains(
    tables: Mapping[Domain, DataFrame],
    transform: Callable[[Domain, DataFrame], DataFrame],
) -> DataFrame:
    """Transform the tables to a common schema and union them with a leading ``domain`` column."""
    return union_all(
        transform(domain, df).select(lit(domain.code).alias("domain"), "*")
        for domain, df in tables.items()
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, using a union to avoid a join."""
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), single_row_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
