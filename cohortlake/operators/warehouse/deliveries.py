"""Parse records from the text bodies of delivered CSV, JSON and XML files.

A document is a ``body`` with its ``file_id``, its ``file_format`` and the ``first_position`` of
its records in the file. Documents of all formats are split into records in one pass and then
repartitioned, so a single task does not have to cast and write an entire large file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    floor,
    forall,
    from_xml,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from cohortlake.domains import DM, VS, Domain
from cohortlake.functions import csv_text, paths
from cohortlake.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    recode,
)
from cohortlake.functions.json_text import is_json_string, parse_json_document
from cohortlake.functions.numbers import lenient_cast, parse_plain_decimal
from cohortlake.operators.relational.versions import repeated_keys
from cohortlake.sources.scratch import materialize

# File formats supported in the body of an arrival notice, by domain.
BODY_FORMATS = {DM: ("csv",), VS: ("csv", "json", "xml")}

_RECORDS_PER_CHUNK = 1024
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "unparsed",
}


def extract_documents(notices_df: DataFrame, domain: Domain) -> DataFrame:
    """Extract a domain's documents from arrival notices, deduplicated by ``file_id``.

    Duplicates are identified by ID first, so only their bodies have to be shuffled.
    """
    documents_df = (
        notices_df.filter(col("object_key").rlike(f"^landing/[^/]*/{domain.name}/"))
        .withColumn("file_format", paths.extension("object_key"))
        .filter(col("file_format").isin(*BODY_FORMATS[domain]))
        .selectExpr("file_id", "file_format", "0L AS first_position", "body")
    )
    duplicate_ids_df = materialize(repeated_keys(documents_df, ["file_id"]))
    unique_df, duplicates_df = (
        documents_df.join(duplicate_ids_df, "file_id", how) for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["file_id"])).filter(
        isnotnull("body")
    )


def read_records(documents_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Return one row per record, with its file ``position`` and columns cast to ``column_types``.

    Each column is read from the field with its uppercased name. A malformed record or file
    produces one row with its ``problem`` and the offending ``text``.
    """
    chunk_id = floor(col("position") / _RECORDS_PER_CHUNK)
    records_df = _split_records(
        documents_df, list(map(str.upper, column_types))
    ).repartition("file_id", chunk_id)
    records_df = records_df.withColumn("fields", csv_text.split_fields("csv"))

    def parse_column(index: int, name: str, dtype: str) -> Column:
        json_value = col(f"json.{name.upper()}")
        json_string = json_value.try_cast("string")
        values_by_format = {
            "csv": _cast_text(
                csv_text.unquote(get("fields", get("places", index))), dtype
            ),
            "json": when(
                is_json_string(json_value), _cast_text(json_string, dtype)
            ).otherwise(lenient_cast(json_string, dtype)),
            "xml": _cast_text(col(f"xml.{name.upper()}"), dtype),
        }
        return recode("file_format", values_by_format).alias(name)

    error_conditions = {
        "malformed file": isnotnull("broken"),
        "broken quoting": ~csv_text.is_well_quoted("csv"),
        "wrong field count": array_size("fields") != col("field_count"),
    }
    parsed_cols = (
        parse_column(index, *column)
        for index, column in enumerate(column_types.items())
    )
    malformed_text = when(isnotnull("problem"), coalesce("broken", "csv")).alias("text")
    return records_df.withColumn(
        "problem", first_matching_label(error_conditions)
    ).select(
        "file_id", "file_format", "position", *parsed_cols, "problem", malformed_text
    )


def _split_records(documents_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Explode records into their format's column. A malformed body yields one ``broken`` row."""

    def get_body(file_format: str) -> Column:
        return when(col("file_format") == file_format, col("body"))

    def build_array_schema(dtype: str) -> str:
        return f"array<struct<{', '.join(f'{name}: {dtype}' for name in field_names)}>>"

    sanitized_xml = _rename_case_mismatched_tags(get_body("xml"), ["row", *field_names])
    parsed_xml = from_xml(
        sanitized_xml,
        f"row {build_array_schema('string')}, unparsed string",
        _XML_OPTIONS,
    )
    header = transform(csv_text.split_fields(get("lines", 0)), csv_text.unquote)
    validity_checks = {
        "csv": lit(True),
        "json": col("is_complete") & forall("document", isnotnull),
        "xml": isnull("unparsed") & _ends_with_root(get_body("xml")),
    }
    is_valid = col("is_sound")
    record_arrays = {
        "csv": F.slice("lines", 2, array_size("lines")),
        "json": when(is_valid, col("document")),
        "xml": when(is_valid, col("row")),
        "broken": when(~is_valid, array("body")),
    }
    field_indices = transform(
        lit([*field_names]), lambda name: array_position("header", name) - 1
    )
    header_metadata = alias_columns(
        places=field_indices.cast("array<int>"), field_count=array_size("header")
    )
    records = arrays_zip(
        *alias_columns(
            **{name: coalesce(arr, array()) for name, arr in record_arrays.items()}
        )
    )
    return (
        documents_df.select(
            "*", parse_json_document(get_body("json"), build_array_schema("variant"))
        )
        .select("*", inline(array(parsed_xml)))
        .withColumn("lines", explode(array(csv_text.split_records(get_body("csv")))))
        .withColumns(
            {
                "header": header,
                "is_sound": is_true(recode("file_format", validity_checks)),
            }
        )
        # Drop the body before exploding, or every record would carry a copy of it.
        .select(
            "file_id",
            "file_format",
            "first_position",
            *header_metadata,
            records.alias("records"),
        )
        .select("*", posexplode("records").alias("number", "record"))
        .withColumn("position", col("first_position") + col("number"))
        .select(
            "file_id", "file_format", "position", "places", "field_count", "record.*"
        )
    )


def _rename_case_mismatched_tags(body: Column, tags: Sequence[str]) -> Column:
    """Rename tags that differ from ``tags`` only in case, so the parser does not match them."""
    tag_pattern = rf"(?:{'|'.join(tags)})(?=[\s/>])"
    return regexp_replace(body, rf"</?(?!{tag_pattern})(?i:{tag_pattern})", "$0_")


def _ends_with_root(body: Column) -> Column:
    """Check that only ignorable markup follows the root element, since the parser stops there."""
    ignorable_pattern = r"(?:\s++|<\?.*?\?>|<!--.*?-->|<![^>]*+>)*+"
    root_pattern = r"<([^\s/>]++)(?:[^>]*/>|(?>.*?</\1\s*+>))"
    return body.rlike(rf"(?s)^{ignorable_pattern}{root_pattern}{ignorable_pattern}\z")


def _cast_text(text: Column, dtype: str) -> Column:
    if dtype == "double":
        return parse_plain_decimal(text)
    return lenient_cast(nullif(text, lit("")), dtype)
