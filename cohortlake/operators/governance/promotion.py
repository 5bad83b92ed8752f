"""Determine which bronze rows must not be published, and why.

Rules are evaluated on read. Rows are joined only to quarantined files and to keys with multiple
versions, never to a row-level exclusion list.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
)

from cohortlake.domains import Domain
from cohortlake.functions.columns import first_matching_label, alias_columns
from cohortlake.operators.governance.validation import apply_built_in_rules
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.warehouse.silver import mark_superseded

QUARANTINED_BY_CONTRACT = "held_by_contract"
QUARANTINED_BY_RULES = "held_by_rules"
SUPERSEDED = "superseded"


def get_quarantined_files(validation_results: DataFrame) -> DataFrame:
    """Return the ``domain``, ``file_id`` and ``breach`` message of each quarantined file."""
    breach = format_string(
        "contract %d: %d breaking changes, %d failing cells",
        "contract_id",
        "breaking_changes",
        "failed_records",
    )
    return validation_results.filter("NOT is_valid").select(
        "domain", "file_id", breach.alias("breach")
    )


def get_quarantined_rows(
    domain: Domain, df: DataFrame, quarantined_files: DataFrame
) -> DataFrame:
    """Return rows in quarantined files or rejected by a rule, with ``outcome`` and ``reason``."""
    return _with_outcome(domain, df, quarantined_files).filter(isnotnull("outcome"))


def get_passing_rows(
    domain: Domain, df: DataFrame, quarantined_files: DataFrame
) -> DataFrame:
    """Return rows that are neither in a quarantined file nor rejected by a rule."""
    return (
        _with_outcome(domain, df, quarantined_files)
        .filter(isnull("outcome"))
        .select(*df.columns)
    )


def get_superseded_rows(
    domain: Domain, passing_df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return passing rows superseded by a later version, with ``outcome`` and ``reason``."""
    reason = concat(lit("replaced by row "), "superseded_by")
    superseded_df = mark_superseded(domain, passing_df, duplicate_keys).filter(
        isnotnull("superseded_by")
    )
    return superseded_df.select(
        *passing_df.columns, *alias_columns(outcome=lit(SUPERSEDED), reason=reason)
    )


def get_latest_rows(
    domain: Domain, passing_df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return passing rows that are not superseded by a later version."""
    latest_df = mark_superseded(domain, passing_df, duplicate_keys).filter(
        isnull("superseded_by")
    )
    return latest_df.select(*passing_df.columns)


def count_outcomes(excluded_df: DataFrame) -> DataFrame:
    """Count excluded rows per domain, with one column for each outcome."""
    outcomes = (QUARANTINED_BY_CONTRACT, QUARANTINED_BY_RULES, SUPERSEDED)
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    return excluded_df.groupBy("domain").agg(*counts)


def _with_outcome(
    domain: Domain, df: DataFrame, quarantined_files: DataFrame
) -> DataFrame:
    domain_files = quarantined_files.filter(col("domain") == domain.code).drop("domain")
    conditions = {
        QUARANTINED_BY_CONTRACT: isnotnull("breach"),
        QUARANTINED_BY_RULES: col("is_rejected"),
    }
    outcome_cols = alias_columns(
        outcome=first_matching_label(conditions),
        reason=coalesce("breach", "failed_rules"),
    )
    return lookup_join(
        apply_built_in_rules(domain, df), domain_files, ["file_id"]
    ).select(*df.columns, *outcome_cols)
