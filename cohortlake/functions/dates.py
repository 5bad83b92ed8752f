"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from cohortlake.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_FULL_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_ZONED_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a date (``2024-03-05`` or ``2024-3-5``), or return null.

    The format is validated first because a plain cast would accept partial dates like ``2024-03``.
    """
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(_FULL_DATE_PATTERN), prefix.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a basic or extended ISO 8601 timestamp with ``Z`` or an offset, or return null."""
    text = regexp_replace(text, r"^(\d{8}T\d{4})(\d\d)", "$1:$2")
    text = regexp_replace(text, r"^(\d{4})(\d\d)(\d\dT\d\d)(\d\d)", "$1-$2-$3:$4")
    with_seconds = regexp_replace(text, r"(T\d{2}:\d{2})(?!:)", "$1:00")
    timestamp = replace(with_seconds, lit(","), lit(".")).try_cast("timestamp_ltz")
    return when(text.rlike(_ZONED_TIMESTAMP_PATTERN), timestamp)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def utc_minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight UTC."""
    return (pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 60).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def study_day(date: ColumnOrName, enrollment_date: ColumnOrName) -> Column:
    """Return the study day: 1 on the enrollment date, 0 on the day before."""
    return datediff(date, enrollment_date) + 1


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("long")


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the full years from ``start`` to ``end``, or null if ``end`` is earlier."""
    key_diff = date_key(end) - date_key(start)
    return when(key_diff >= 0, (key_diff / 10_000).cast("int"))
