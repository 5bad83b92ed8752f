"""Helpers for unpivoting columns into rows, so one aggregation can cover all columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from cohortlake.functions.numbers import nan_as_null

# A cell stores its value in the struct field for its type; the other value fields are null.
VALUE_FIELD_TYPES = {"text": "string", "whole": "long", "real": "double"}


def value_field_for(column: StructField) -> str:
    """Return the name of the struct field that stores the column's values."""
    if isinstance(column.dataType, FloatType | DoubleType):
        return "real"
    return "whole" if isinstance(column.dataType, IntegralType) else "text"


def cell_value(column: StructField) -> Column:
    """Return the column's value, converting NaN to null."""
    return (
        nan_as_null(column.name)
        if value_field_for(column) == "real"
        else col(column.name)
    )


def cell_struct(column: StructField, label: str | int) -> Column:
    """Pack a label and the column's value into a struct with the same schema for every column."""
    value_field = value_field_for(column)
    quoted_name = f"`{column.name}`"
    values = dict.fromkeys(VALUE_FIELD_TYPES, "NULL")
    values[value_field] = (
        f"nanvl({quoted_name}, NULL)" if value_field == "real" else quoted_name
    )
    fields_sql = ", ".join(
        f"CAST({values[field]} AS {dtype}) AS {field}"
        for field, dtype in VALUE_FIELD_TYPES.items()
    )
    return expr(f"struct({label!r} AS label, {fields_sql})")


def is_missing() -> Column:
    """Check whether all value fields of a flattened cell struct are null."""
    return isnull("text") & isnull("whole") & isnull("real")
