"""Salted joins for skewed many-to-many keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cohortlake.sources.scratch import materialize

ROWS_PER_SALT = 256


class SaltedJoinSide:
    """One side of a many-to-many join, with each hot key's rows split into salt buckets.

    Adaptive query execution detects skew from input size, so it misses keys whose output is the
    product of both sides. Here the salt extends the join key, and the other side is replicated
    once per salt value.
    """

    def __init__(
        self, rows: DataFrame, join_keys: Sequence[str], per_share: int = ROWS_PER_SALT
    ) -> None:
        salt_count = ceil(count("*") / per_share).alias("_shares")
        hot_keys_df = materialize(
            rows.groupBy(*join_keys).agg(salt_count).filter("_shares > 1")
        )
        self._rows, self._on = rows, list(join_keys)
        self._frequent = None if hot_keys_df.isEmpty() else hot_keys_df

    def joined_to(self, other_df: DataFrame) -> DataFrame:
        """Inner join with ``other_df``, salting any hot keys."""
        if self._frequent is None:
            return other_df.join(self._rows, self._on)
        salted_df = self._with_share(
            self._rows, pmod(xxhash64(*self._rows.columns), "_shares")
        )
        replicated_df = self._with_share(
            other_df, explode(sequence(lit(0), col("_shares") - 1))
        )
        return replicated_df.join(salted_df, [*self._on, "_share"]).drop("_share")

    def _with_share(self, rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(self._frequent, self._on, "left").fillna({"_shares": 1})
        return joined_df.withColumn("_share", salt).drop("_shares")
