"""Built-in validation rules for each domain, and rules loaded from configuration."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, upper

from cohortlake import terminology
from cohortlake.domains import AE, DM, LB, VS, Domain
from cohortlake.functions.columns import any_of, is_true
from cohortlake.functions.dates import parse_date
from cohortlake.functions.numbers import nan_as_null, is_out_of_range
from cohortlake.operators.governance.rules import (
    ERROR,
    WARNING,
    BrokenRule,
    RowRule,
    Rule,
    UniqueRule,
)


def get_built_in_rules(domain: Domain) -> list[Rule]:
    """Return the built-in rules for a core domain."""
    return {
        DM: _demographics_rules,
        AE: _adverse_event_rules,
        VS: _vital_sign_rules,
        LB: _lab_result_rules,
    }[domain]()


def rules_from_config(config: Mapping) -> list[Rule]:
    """Parse the rules listed under ``rules`` in a configuration mapping.

    Each has a ``name``, a ``column``, a ``severity`` and a ``type``: ``uniqueness``, ``not_null``,
    ``range`` with ``min`` or ``max``, or ``allowed_values`` with ``values``. An invalid entry
    becomes a :class:`BrokenRule` so that it appears in the report.
    """
    rules = []
    for position, entry in enumerate(config["rules"], start=1):
        rule_config = entry if isinstance(entry, Mapping) else {}
        name = str(rule_config.get("name") or f"entry {position}")
        try:
            rules.append(_rule_from_config(name, entry))
        except (KeyError, TypeError, ValueError, PySparkException) as error:
            rules.append(
                BrokenRule(
                    name, str(rule_config.get("description", "")), ERROR, repr(error)
                )
            )
    return rules


def _rule_from_config(name: str, entry: Mapping) -> Rule:
    if not isinstance(entry, Mapping) or not entry.get("name"):
        raise ValueError("A rule must be a mapping with a name")
    if not isinstance(entry["column"], str):
        raise TypeError(f"The column must be one name, not {entry['column']!r}")
    constraint_values = [
        entry.get("min", 0),
        entry.get("max", 0),
        *entry.get("values", ()),
    ]
    if not all(
        isinstance(value, str | int | float | date) for value in constraint_values
    ):
        raise TypeError("Limits and allowed values must be plain values")
    column = entry["column"].lower()
    description = str(entry.get("description", f"{entry['type']} check on {column}"))
    common_args = (name, description, entry.get("severity", ERROR))
    match entry["type"]:
        case "uniqueness":
            return UniqueRule(*common_args, [column])
        case "not_null":
            return RowRule(*common_args, isnull(column))
        case "range":
            limits = entry.get("min", -math.inf), entry.get("max", math.inf)
            return RowRule(*common_args, is_out_of_range(column, *limits))
        case "allowed_values":
            return RowRule(*common_args, ~col(column).isin([*entry["values"]]))
        case unknown_type:
            raise ValueError(f"Unknown rule type {unknown_type!r}")


def _not_null_rule(name: str, column: str, severity: str = ERROR) -> Rule:
    return RowRule(name, f"{column} is filled in", severity, isnull(column))


def _code_list_rule(name: str, column: str, allowed_values: Sequence[str]) -> Rule:
    description = f"{column} is one of {', '.join(allowed_values)}, in any case"
    return RowRule(
        name, description, ERROR, ~is_true(upper(column).isin(*allowed_values))
    )


def _demographics_rules() -> list[Rule]:
    min_age, max_age = terminology.AGE_LIMITS
    return [
        UniqueRule("DM_001", "No two rows share a usubjid", ERROR, ["usubjid"]),
        _not_null_rule("DM_002", "usubjid"),
        RowRule(
            "DM_003",
            f"age, if given, is {min_age} to {max_age}",
            ERROR,
            is_out_of_range("age", min_age, max_age),
        ),
        _code_list_rule("DM_004", "sex", terminology.SEXES),
        _not_null_rule("DM_005", "arm", WARNING),
        RowRule(
            "DM_006",
            "rfstdtc begins with a full date",
            ERROR,
            parse_date("rfstdtc").isNull(),
        ),
    ]


def _adverse_event_rules() -> list[Rule]:
    return [
        _not_null_rule("AE_001", "usubjid"),
        _not_null_rule("AE_002", "aeterm"),
        _code_list_rule("AE_003", "aesev", terminology.SEVERITIES),
        _code_list_rule("AE_004", "aeser", terminology.YES_NO),
        RowRule(
            "AE_005", "aeendtc does not sort before aestdtc", ERROR, "aeendtc < aestdtc"
        ),
    ]


def _vital_sign_rules() -> list[Rule]:
    is_outside_limits = any_of(
        (col("vstestcd") == test_code) & is_out_of_range("vsstresn", *limits)
        for test_code, limits in terminology.PHYSIOLOGICAL_LIMITS.items()
    )
    return [
        _not_null_rule("VS_001", "usubjid"),
        _not_null_rule("VS_002", "vstestcd"),
        RowRule("VS_003", "vsstresn is not negative", WARNING, "vsstresn < 0"),
        RowRule(
            "VS_004", "vsstresn is physiologically possible", WARNING, is_outside_limits
        ),
    ]


def _lab_result_rules() -> list[Rule]:
    is_unknown_flag = ~upper("lbnrind").isin(*terminology.LAB_FLAGS)
    is_invalid_range = nan_as_null("lbornrlo") >= nan_as_null("lbornrhi")
    return [
        _not_null_rule("LB_001", "usubjid"),
        _not_null_rule("LB_002", "lbtestcd"),
        RowRule(
            "LB_003",
            "lbnrind, if given, is a known range flag",
            WARNING,
            is_unknown_flag,
        ),
        RowRule("LB_004", "lbornrlo lies below lbornrhi", ERROR, is_invalid_range),
    ]
