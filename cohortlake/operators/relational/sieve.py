"""Bloom filtering to drop most non-matching rows before a join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], index_bits: int = 19
) -> DataFrame:
    """Keep all rows whose key is in ``lookup_df``, plus some false positives. Null keys match.

    Key hashes are set in a bitmap of at most ``2**index_bits`` words, which is broadcast regardless
    of the size of ``lookup_df``. A fuller bitmap leaves more rows for the exact join to drop: the
    default false positive rate is about 3% for a million keys.
    """
    key_hash = xxhash64(*join_keys)
    word_index = shiftrightunsigned(key_hash, 64 - index_bits)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitmap_df), might_match, "left_semi")
