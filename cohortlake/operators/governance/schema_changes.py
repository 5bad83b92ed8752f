"""Detect schema changes between a file and its contract, and between contract versions.

Column names must match exactly. Unnamed entries are ignored; for duplicate names, the first is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    inline,
    isnotnull,
    lag,
    lit,
    md5,
    nullif,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from cohortlake.functions.columns import (
    all_not_null,
    find_struct_by_name,
    first_matching_label,
    alias_columns,
    build_struct,
)
from cohortlake.functions.json_text import ascii_json_string
from cohortlake.operators.relational.joins import lookup_join

COLUMN_ADDED = "column_added"
COLUMN_REMOVED = "column_removed"
TYPE_CHANGED = "type_changed"

_CHANGE_COLUMNS = ("change_type", "old_value", "new_value", "is_breaking")

# Contract types and the regexes that match their source type names. The first match is used.
_TYPE_PATTERNS = {
    "int64": "int",
    "float64": "float",
    "string": "object|string",
    "datetime64": "datetime",
    "boolean": "bool",
}


def to_contract_type(dtype: Column) -> Column:
    """Map a source type name to its contract type, leaving unrecognized names unchanged."""
    matched_type = first_matching_label(
        {name: dtype.rlike(pattern) for name, pattern in _TYPE_PATTERNS.items()}
    )
    return coalesce(matched_type, dtype)


def schema_hash(column_specs: Column) -> Column:
    """Return a short hash of the names, types and nullability of a contract's columns."""

    def serialize_spec(spec: Column) -> Column:
        nullable = coalesce(spec["nullable"].cast("string"), lit("null"))
        name = ascii_json_string(spec["name"])
        dtype = ascii_json_string(spec["dtype"])
        return format_string("[%s, %s, %s]", name, dtype, nullable)

    schema_json = format_string(
        "[%s]", array_join(transform(column_specs, serialize_spec), ", ")
    )
    return substring(md5(schema_json), 1, 8)


def compare_schemas(schema_pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per column that differs between ``file_schema`` and ``column_specs``.

    ``schema_pairs`` must also have ``compatibility_mode``. Columns in ``keep`` are passed through.
    """
    actual, expected = col("sent"), col("agreed")
    actual_type = to_contract_type(actual["dtype"])
    can_upcast = (actual_type == "int64") & (expected["dtype"] == "float64")
    change_types = {
        COLUMN_ADDED: expected.isNull(),
        COLUMN_REMOVED: actual.isNull(),
        TYPE_CHANGED: (actual_type != expected["dtype"]) & ~can_upcast,
    }
    change_cols = alias_columns(
        old_value=expected["dtype"],
        new_value=when(expected.isNull(), actual["dtype"]).otherwise(actual_type),
        is_breaking=_is_breaking(type_change=lit(True)),
    )
    return (
        _align_columns(schema_pairs, sent="file_schema", agreed="column_specs")
        .withColumn("change_type", first_matching_label(change_types))
        .filter(isnotnull("change_type"))
        .select(*keep, "column_name", "change_type", *change_cols)
    )


def with_schema_changes(
    notices: DataFrame, contracts: DataFrame, how: str
) -> DataFrame:
    """Join each notice's file to a ``changes`` array of schema differences from its contract.

    Most files share a few schemas, so each distinct contract and schema pair is compared once. Files
    without changes are dropped by an ``inner`` join and have null ``changes`` in a ``left`` join.
    """
    join_keys = ["contract_id", "file_schema"]
    files = notices.filter(all_not_null(*join_keys)).select("file_id", *join_keys)
    schema_pairs = files.select(*join_keys).distinct().join(contracts, "contract_id")
    changes = sort_array(collect_list(struct("column_name", *_CHANGE_COLUMNS)))
    drift_df = (
        compare_schemas(schema_pairs, keep=join_keys)
        .groupBy(*join_keys)
        .agg(changes.alias("changes"))
    )
    return lookup_join(files, drift_df, join_keys, how)


def detect_schema_drift(notices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per file and column that differs from the contract the file references."""
    changes = with_schema_changes(notices, contracts, "inner").select(
        "*", inline("changes")
    )
    return changes.select(
        "file_id", "column_name", "contract_id", *_CHANGE_COLUMNS
    ).distinct()


def drift_counts() -> list[Column]:
    """Return aggregate expressions that count total and breaking changes in schema drift rows."""
    return alias_columns(
        schema_changes=count("*"), breaking_changes=count_if("is_breaking")
    )


def version_window() -> WindowSpec:
    """Return a window over each contract's versions, oldest first. Being hand-written, they are few."""
    return Window.partitionBy("contract_name").orderBy("created_at", "contract_id")


def diff_contract_versions(contracts: DataFrame) -> DataFrame:
    """Return one row per change to a column setting between consecutive contract versions."""
    schema_pairs = contracts.withColumn(
        "earlier_specs", lag("column_specs").over(version_window())
    )
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()

    def build_change(setting: str, change_type: str, condition: Column) -> Column:
        return when(
            condition, build_struct(setting=lit(setting), change_type=lit(change_type))
        )

    def has_changed(before: Column, after: Column) -> Column:
        return in_both & ~before.eqNullSafe(after)

    changes = [
        build_change("dtype", COLUMN_ADDED, old.isNull()),
        build_change("dtype", COLUMN_REMOVED, new.isNull()),
        build_change("dtype", TYPE_CHANGED, has_changed(old["dtype"], new["dtype"])),
        build_change(
            "nullable",
            "nullable_changed",
            has_changed(old["nullable"], new["nullable"]),
        ),
    ]
    old_constraints = _constraints(old)
    for setting, after in _constraints(new).items():
        before = old_constraints[setting]
        changes += [
            build_change(
                setting,
                "constraint_added",
                has_changed(before, after) & after.isNotNull(),
            ),
            build_change(
                setting,
                "constraint_removed",
                has_changed(before, after) & before.isNotNull(),
            ),
        ]
    is_narrowing = old["dtype"].eqNullSafe("float64") & new["dtype"].eqNullSafe("int64")
    return (
        _align_columns(schema_pairs, old="earlier_specs", new="column_specs")
        .select("*", inline(array_compact(array(*changes))))
        .withColumn("is_breaking", _is_breaking(type_change=~is_narrowing))
        .select("contract_id", "column_name", "setting", "change_type", "is_breaking")
    )


def _align_columns(schema_pairs: DataFrame, **schema_cols: str) -> DataFrame:
    """Return one row per ``column_name`` in either schema, with its spec from each schema.

    A pair in which either schema is null produces no rows.
    """

    def lookup_specs(name: Column) -> Column:
        specs = {
            alias: find_struct_by_name(schema_col, name)
            for alias, schema_col in schema_cols.items()
        }
        return build_struct(column_name=name, **specs)

    names = array_compact(
        array_union(*(f"{schema_col}.name" for schema_col in schema_cols.values()))
    )
    return schema_pairs.select("*", inline(transform(names, lookup_specs)))


def _is_breaking(type_change: Column) -> Column:
    change_type = col("change_type")
    mode = col("compatibility_mode")
    return (
        when(change_type == COLUMN_ADDED, mode == "forward")
        .when(change_type == COLUMN_REMOVED, mode.isin("backward", "full"))
        .when(change_type == TYPE_CHANGED, type_change)
    )


def _constraints(spec: Column) -> dict[str, Column]:
    """Normalize a column's constraints for comparison. Unset constraints are null."""
    allowed_values = spec["allowed_values"]
    return {
        "is_unique": when(spec["is_unique"], True),
        "allowed_values": when(
            size(allowed_values) > 0, sort_array(array_distinct(allowed_values))
        ),
        "min_value": spec["min_value"],
        "max_value": spec["max_value"],
        "pattern": nullif(spec["pattern"], lit("")),
    }
