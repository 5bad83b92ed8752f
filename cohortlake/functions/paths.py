"""Expressions for object keys, asset URIs and partition paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    url_decode,
    when,
)

from cohortlake.functions.columns import ColumnOrName, as_column
from cohortlake.functions.dates import utc_date

_MAX_FOLDER_NAME_LENGTH = 80


def decode_key(key: ColumnOrName) -> Column:
    """URL-decode an object key, preserving malformed escapes.

    ``+`` becomes a space and invalid UTF-8 becomes U+FFFD.
    """
    well_formed = regexp_replace(key, r"%(?!\p{XDigit}{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; the JVM emits one in total.
    escaped = regexp_replace(well_formed, r"(?i)%ED(?=%[AB])", "%FF")
    return url_decode(
        when(as_column(key).contains("%"), escaped).otherwise(as_column(key))
    )


def basename(path: ColumnOrName) -> Column:
    """Return the substring after the last slash, or the whole path if it has none."""
    return substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    return lower(regexp_extract(basename(path), r"\.([^.]*+)\z", 1))


def object_location(bucket: ColumnOrName, key: ColumnOrName) -> Column:
    """Build the S3 URI that identifies a landed file in lineage records."""
    return concat(lit("s3://"), bucket, lit("/"), key)


def safe_folder_name(text: ColumnOrName) -> Column:
    """Convert a source value to a unique, filesystem-safe directory name.

    Short, safe names are unchanged. Others are truncated, sanitized and suffixed with ``~`` and
    the SHA-256 of the original value. Tables store the original value in a separate column.
    """
    text = as_column(text)
    sanitized = regexp_replace(
        substring(text, 1, _MAX_FOLDER_NAME_LENGTH), r"[^\w.-]", "_"
    )
    is_safe = (sanitized == text) & text.rlike("^[A-Za-z0-9]")
    with_hash_suffix = concat(sanitized, lit("~"), sha2(text, 256))
    return coalesce(when(is_safe, text), with_hash_suffix, lit("~null"))


def date_partition_values(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return zero-padded UTC ``year``, ``month`` and ``day`` partition values for a timestamp."""
    date = utc_date(timestamp).cast("string")
    return {
        "year": date.substr(1, 4),
        "month": date.substr(6, 2),
        "day": date.substr(9, 2),
    }


def partition_path(partition_values: Mapping[str, Column]) -> Column:
    """Build a relative Hive-style partition path, such as ``year=2024/month=03``."""
    segments = (
        concat(lit(f"{name}="), value) for name, value in partition_values.items()
    )
    return concat_ws("/", *segments)
