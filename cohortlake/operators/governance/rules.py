"""Validation rule types, and error handling for rules that cannot be evaluated."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark import errors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from cohortlake.functions.columns import is_true
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.versions import repeated_keys

# Severity levels: error rejects the row, warning flags it but keeps it, and info is only reported.
ERROR = "error"
WARNING = "warning"
INFO = "info"

# Exceptions that Spark raises at runtime when an expression encounters an invalid value.
VALUE_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.PythonException,
    errors.SparkRuntimeException,
)


@dataclass(frozen=True, eq=False)
class Rule(ABC):
    """A named expectation that each row of a table passes or fails."""

    name: str
    description: str
    severity: str

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING, INFO):
            raise ValueError(
                f"Rule {self.name} has the unknown severity {self.severity!r}"
            )

    @abstractmethod
    def check(
        self, df: DataFrame, group_cols: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        """Return ``df`` with any helper columns the rule needs, and the failure condition.

        Each group defined by ``group_cols`` is validated as a separate dataset.
        """


@dataclass(frozen=True, eq=False)
class RowRule(Rule):
    """Fails rows for which a Column or SQL condition is true. A null result passes."""

    fails_when: Column | str

    def check(
        self, df: DataFrame, group_cols: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        is_sql = isinstance(self.fails_when, str)
        return df, expr(self.fails_when) if is_sql else self.fails_when


@dataclass(frozen=True, eq=False)
class UniqueRule(Rule):
    """Fails all rows with duplicate values in ``columns`` within a group. Nulls compare equal."""

    columns: Sequence[str]

    def check(
        self, df: DataFrame, group_cols: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        key = list(dict.fromkeys([*group_cols, *self.columns]))
        return _flag_keys(df, repeated_keys(df, key).select(*key))


@dataclass(frozen=True, eq=False)
class TableRule(Rule):
    """Fails the rows returned by a table-level function, such as one that performs a join."""

    failing_rows: Callable[[DataFrame], DataFrame]
    id_column: str = "row_id"

    def check(
        self, df: DataFrame, group_cols: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        return _flag_keys(df, self.failing_rows(df).select(self.id_column).distinct())


@dataclass(frozen=True, eq=False)
class BrokenRule(Rule):
    """Placeholder for a rule that cannot run. Nothing was validated, so every row fails."""

    error_message: str

    def check(
        self, df: DataFrame, group_cols: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        return df, lit(True)


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> tuple[DataFrame, dict[Rule, Column]]:
    """Return ``df`` with all helper columns, and a non-null failure condition for each rule."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Rule names must be unique")
    failure_conditions = {}
    for rule in rules:
        df, condition = rule.check(df, group_cols)
        failure_conditions[rule] = is_true(condition)
    return df, failure_conditions


def replace_broken_rules(
    df: DataFrame, rules: Sequence[Rule], *, on_data: bool = False
) -> list[Rule]:
    """Replace each rule that cannot run on ``df`` with an error-severity :class:`BrokenRule`.

    By default rules are only analyzed, which catches missing columns and type mismatches without
    reading data. ``on_data`` also executes each rule separately to catch data-dependent errors. A
    rule with a duplicate name is also treated as broken and is reported with a numeric suffix.
    """

    def to_broken_rule(rule: Rule, error: Exception) -> BrokenRule:
        message = str(error).strip().partition(";\n")[0]
        return BrokenRule(
            rule.name, rule.description, ERROR, f"{type(error).__name__}: {message}"
        )

    def validate_rule(rule: Rule) -> Rule:
        try:
            evaluated_df, failure_conditions = evaluate_rules(df, [rule])
            dry_run_df = evaluated_df.agg(count_if(failure_conditions[rule]))
        except Exception as error:
            return to_broken_rule(rule, error)
        if on_data:
            try:
                dry_run_df.first()
            except VALUE_ERRORS as error:
                return to_broken_rule(rule, error)
        return rule

    rules_by_name = {}
    for rule in rules:
        suffixed_names = (f"{rule.name} ({suffix})" for suffix in count(2))
        name = next(
            name
            for name in chain([rule.name], suffixed_names)
            if name not in rules_by_name
        )
        duplicate_rule = BrokenRule(
            name, rule.description, ERROR, "An earlier rule has the same name"
        )
        rules_by_name[name] = (
            validate_rule(rule) if name == rule.name else duplicate_rule
        )
    return list(rules_by_name.values())


def _flag_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, Column]:
    flag_col = f"_flag_{len(df.columns)}"
    return lookup_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns
    ), col(flag_col)
