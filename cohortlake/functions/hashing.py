"""Keyed hashes, checksums and sketches."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    hll_sketch_agg,
    isnotnull,
    isnull,
    md5,
    sha2,
    unhex,
    when,
    xxhash64,
)

from cohortlake.functions.columns import ColumnOrName, as_column

# SHA-256 block size and the ipad/opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

# 2**14 registers give a standard error of 0.8%, so an estimate stays well within 5%.
_HLL_LG_CONFIG_K = 14


def hmac_sha256(spark: SparkSession, secret: str, text: ColumnOrName) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of a string; null input returns null.

    The key is passed as data rather than a literal to keep it out of query plans and event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def compute_digest(pad: int, message: Column) -> Column:
        key_block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        key_subquery = spark.createDataFrame(pa.table({"block": [key_block]})).scalar()
        return sha2(concat(key_subquery, message), 256)

    return compute_digest(
        _OUTER_PAD, unhex(compute_digest(_INNER_PAD, as_column(text).cast("binary")))
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns together with their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def checksum(row_hashes: ColumnOrName) -> Column:
    """Aggregate row hashes into an order-independent checksum."""
    return md5(F.sum(as_column(row_hashes).cast("decimal(28,0)")).cast("string"))


def sketch_key(col: ColumnOrName) -> Column:
    """Hash a value of any type to a numeric sketch key; null input returns null."""
    return when(isnotnull(col), xxhash64(col))


def distinct_sketch(key: ColumnOrName) -> Column:
    """Aggregate non-null :func:`sketch_key` values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(key, _HLL_LG_CONFIG_K)
