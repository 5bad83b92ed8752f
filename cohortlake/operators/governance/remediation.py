"""Track field-level changes between record versions and corrections to quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from cohortlake.domains import INGESTION_METADATA_COLUMNS, Domain
from cohortlake.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
    build_struct,
)
from cohortlake.functions.dates import seconds_between
from cohortlake.functions.numbers import finite_or_null
from cohortlake.operators.governance.integrity import sequence_number
from cohortlake.operators.governance.validation import apply_built_in_rules
from cohortlake.operators.relational.cells import value_field_for
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.ordering import with_nearest_value
from cohortlake.operators.relational.versions import repeated_keys
from cohortlake.sources.scratch import materialize

_ARRIVAL_ORDER = ["ingested_at", "row_id"]


def detect_field_changes(domain: Domain, df: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a record.

    Only records with multiple versions are sorted. The sort runs in slices to handle skewed keys.
    """
    key = domain.natural_key
    fields = [
        field
        for field in df.schema
        if field.name not in (*INGESTION_METADATA_COLUMNS, *key)
    ]
    keyed_df = df.filter(all_not_null(*key))
    keyed_df = keyed_df.withColumns(
        {f.name: finite_or_null(f.name) for f in fields if value_field_for(f) == "real"}
    )
    versions = lookup_join(
        keyed_df, materialize(repeated_keys(keyed_df, key)), key, "left_semi"
    )
    row_struct = struct("row_id", *(field.name for field in fields))
    lagged_df = with_nearest_value(
        versions, key, _ARRIVAL_ORDER, row_struct, "before"
    ).filter("before IS NOT NULL")
    return lagged_df.select(
        "*", inline(array_compact(array(*map(_field_change_struct, fields))))
    ).select(
        *("row_id", "column_name", "usubjid", sequence_number(domain)),
        *alias_columns(
            previous_row_id="before.row_id", file_id="file_id", changed_at="ingested_at"
        ),
        *("old_text", "new_text", "old_number", "new_number"),
    )


def resolve_quarantined(domain: Domain, df: DataFrame) -> DataFrame:
    """Return the rows rejected by the rules, with their ``state`` and earliest correction.

    A correction is a later row with the same non-null key that passes validation. A look-ahead in
    arrival order finds it without joining each rejected row to every version of its record.
    """
    key = domain.natural_key
    validated_df = apply_built_in_rules(domain, df)
    rejected_df = materialize(validated_df.filter("is_rejected").drop("is_rejected"))
    versions = validated_df.select(*key, *_ARRIVAL_ORDER, "is_rejected").join(
        rejected_df, key, "left_semi"
    )
    valid_version = when(~col("is_rejected"), struct(*_ARRIVAL_ORDER))
    with_next_valid = with_nearest_value(
        versions, key, _ARRIVAL_ORDER, valid_version, "correction", look_ahead=True
    )
    corrections = with_next_valid.filter("is_rejected").select("row_id", "correction")
    state_conditions = {
        "resolved": isnotnull("correction"),
        "open": all_not_null(*key),
        "unidentified": lit(True),
    }
    resolution_cols = alias_columns(
        state=first_matching_label(state_conditions),
        resolved_by_row_id="correction.row_id",
        wait_seconds=floor(seconds_between("ingested_at", "correction.ingested_at")),
    )
    return rejected_df.join(corrections, "row_id", "left").select(
        *rejected_df.columns, *resolution_cols
    )


def _field_change_struct(field: StructField) -> Column:
    """Return old and new values in a struct type shared by all fields, or null if unchanged."""
    old = col(f"before.{field.name}")
    new = col(field.name)
    null_pair = lit(None), lit(None)
    texts, numbers = (
        ((old, new), null_pair)
        if value_field_for(field) == "text"
        else (null_pair, (old, new))
    )
    values = {
        **dict(zip(("old_text", "new_text"), (text.cast("string") for text in texts))),
        **dict(
            zip(
                ("old_number", "new_number"),
                (number.cast("double") for number in numbers),
            )
        ),
    }
    return when(
        ~old.eqNullSafe(new), build_struct(column_name=lit(field.name), **values)
    )
