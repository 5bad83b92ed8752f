"""Parse RFC 4180 records and fields from CSV documents stored in a column.

Each delivery is a whole document with its own header. Spark's CSV reader requires files to share
a header, and ``from_csv`` only parses a single record with a fixed schema.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from cohortlake.functions.columns import ColumnOrName, as_column

# All quantifiers are possessive to keep matching linear and avoid stack overflows on long input.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:{_OPEN_QUOTE}"?+)?+{_UNQUOTED_TEXT}'
_WELL_QUOTED_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!"){_UNQUOTED_TEXT})'


def split_records(document: ColumnOrName) -> Column:
    """Split a document into records, dropping blank lines and preserving quoted line breaks."""
    pattern = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(document, lit(pattern), 1), "")


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields without unquoting them."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(as_column(record).contains('"'), fields).otherwise(split(record, ","))


def is_well_quoted(record: ColumnOrName) -> Column:
    """Check that every field that starts with a quote ends with its closing quote."""
    record = as_column(record)
    return ~record.contains('"') | record.rlike(
        rf"^{_WELL_QUOTED_FIELD}(?:,{_WELL_QUOTED_FIELD})*+\z"
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
