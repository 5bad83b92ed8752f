"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as the built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(col).alias(name) for name, col in columns.items()]


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*alias_columns(**fields))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(name) for name in names)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def recode(col: ColumnOrName, mapping: Mapping) -> Column:
    """Recode values using a small mapping; unmapped values become null."""
    col = as_column(col)
    return coalesce(*(when(col == old, new) for old, new in mapping.items()))


def find_struct_by_name(structs: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the first struct in an array whose ``name`` field matches, or null."""
    structs = as_column(structs)
    position = array_position(structs["name"], as_column(name)).cast("int")
    return get(structs, position - 1)
