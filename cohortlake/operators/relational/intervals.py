"""Binned range join for overlapping date intervals that avoids comparing all pairs per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    unix_date,
)

from cohortlake.functions.columns import is_true, build_struct
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.partners import SaltedJoinSide

_DAYS_PER_BIN = 32


def find_overlapping_pairs(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Return overlapping row pairs with equal ``join_key``, as structs ``left`` and ``right``.

    Both sides need inclusive bounds with ``start_date <= end_date``; a null end is open-ended.
    Two intervals overlap if and only if the later start falls within the other interval, so each
    row's start bin is joined to the bins covered by the other side's rows. Each pair is returned
    once, skewed bins are salted across tasks, and distant intervals are never compared.
    """
    starts_df = left_df.select(join_key, "start_date").union(
        right_df.select(join_key, "start_date")
    )
    # The date range bounds this set: about 12 bins per year, regardless of row count.
    bins_df = starts_df.groupBy(join_key).agg(
        collect_set(_date_bin("start_date")).alias("_bins")
    )
    salted_right = SaltedJoinSide(
        _explode_into_bins(right_df, "right", "left", join_key, bins_df),
        [join_key, "_bin", "_later"],
    )
    candidates_df = salted_right.joined_to(
        _explode_into_bins(left_df, "left", "right", join_key, bins_df)
    )
    right_is_later = col("right.start_date") >= col("left.start_date")
    latest_start = greatest("left.start_date", "right.start_date")
    earliest_end = least("left.end_date", "right.end_date")
    is_match = (right_is_later == (col("_later") == "right")) & ~is_true(
        earliest_end < latest_start
    )
    return candidates_df.filter(is_match).select("left", "right")


def _date_bin(date_col: str) -> Column:
    return floor(unix_date(date_col) / _DAYS_PER_BIN)


def _explode_into_bins(
    df: DataFrame, side: str, other_side: str, join_key: str, bins_df: DataFrame
) -> DataFrame:
    start_bin = _date_bin("start_date")
    end_bin = _date_bin("end_date")
    covered_bins = F.filter(
        "_bins", lambda bin_id: (bin_id >= start_bin) & ~is_true(bin_id > end_bin)
    )
    bin_keys = array_append(
        transform(
            covered_bins,
            lambda bin_id: build_struct(_bin=bin_id, _later=lit(other_side)),
        ),
        build_struct(_bin=start_bin, _later=lit(side)),
    )
    row_struct = struct(*df.columns).alias(side)
    return lookup_join(df, bins_df, [join_key], "inner").select(
        join_key, row_struct, inline(bin_keys)
    )
