"""Strict reading and canonical writing of JSON text."""

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    encode,
    from_json,
    inline,
    json_object_keys,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)

from cohortlake.functions.columns import ColumnOrName, recode, build_struct

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

# The two-character escapes of JSON strings.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}


def parse_json_document(text: ColumnOrName, schema: str) -> Column:
    """A generator of the columns ``document`` and ``is_complete`` for a JSON text.

    ``from_json`` alone forgives text after the document. Here the text is a member of an envelope,
    and is exactly one value if the only other member is the closing one, whose name no text can
    know. Being a generator, the parse runs once per row however often its fields are used.
    """
    envelope = concat(lit('{"document":'), text, lit(f',"{_END_SENTINEL}":true}}'))
    parsed = from_json(
        envelope, f"document {schema}, {_END_SENTINEL} boolean", _STANDARD_JSON
    )
    is_alone = size(json_object_keys(envelope)) == 2

    def opened(members: Column) -> Column:
        return build_struct(
            document=members["document"], is_complete=members[_END_SENTINEL] & is_alone
        )

    return inline(transform(array(parsed), opened))


def typed_literal(value: list | dict, schema: str) -> Column:
    """Nested plain data as a constant of the given type."""
    return from_json(lit(json.dumps(value)), schema)


def is_json_string(value: Column) -> Column:
    """Whether a variant holds a JSON string rather than a number, object or other value."""
    return schema_of_variant(value) == "STRING"


def ascii_json_string(text: Column) -> Column:
    """A text as a JSON literal in pure ASCII, with lower-case ``\\uXXXX`` escapes."""

    def escape(character: Column) -> Column:
        code_units = lower(F.hex(encode(character, "UTF-16BE")))
        return coalesce(
            recode(character, _SHORT_ESCAPES),
            when(character.rlike("[ -~]"), character),
            regexp_replace(code_units, "(.{4})", r"\\u$1"),
        )

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    escaped = array_join(transform(characters, escape), "")
    return coalesce(concat(lit('"'), escaped, lit('"')), lit("null"))
