"""Validate each delivered file against the stored data contract it references.

Contracts are kept as data and are never joined to bronze rows. The scan filters to cells that
could violate one of the domain's contracts and counts them by file and value, so only those counts
are shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from cohortlake.domains import Domain
from cohortlake.functions.columns import (
    any_of,
    find_struct_by_name,
    first_matching_label,
    is_true,
    alias_columns,
    recode,
)
from cohortlake.functions.numbers import nan_as_null, ratio
from cohortlake.operators.governance.schema_changes import with_schema_changes
from cohortlake.operators.relational.cells import (
    VALUE_FIELD_TYPES,
    cell_struct,
    cell_value,
    is_missing,
    value_field_for,
)
from cohortlake.operators.relational.joins import union_domains, lookup_join
from cohortlake.sources.scratch import materialize

ACCEPT = "accept"
ALERT = "alert"
QUARANTINE = "quarantine"

# Quarantine a file when its ratio of failed cells to rows exceeds this threshold.
MAX_FAILURE_RATE = 0.05

_FILE_KEY = ["domain", "file_id"]


def with_action(counts: DataFrame) -> DataFrame:
    """Add ``action`` and ``is_valid`` based on schema change, record and failed cell counts."""
    exceeds_threshold = ratio("failed_records", "total_records") > MAX_FAILURE_RATE
    actions = {
        QUARANTINE: (col("breaking_changes") > 0) | exceeds_threshold,
        ALERT: (col("failed_records") > 0) | (col("schema_changes") > 0),
        ACCEPT: lit(True),
    }
    classified = counts.withColumn("action", first_matching_label(actions))
    return classified.withColumn("is_valid", col("action") != QUARANTINE)


def validate_file_contracts(
    tables: Mapping[Domain, DataFrame], notices: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return one validation result per domain and file that has a schema and a known contract.

    Details are in the ``changes`` and ``column_checks`` arrays, bounded by the file's column count.
    """
    files = materialize(_files_with_contracts(tables, notices, contracts))
    checks = _enabled_checks(contracts)
    checks_by_contract = checks.groupBy("contract_id").agg(
        sort_array(collect_list(struct("column_name", "check_name"))).alias("checks")
    )
    file_stats = files.join(
        _count_failures_by_file(tables, files, checks), _FILE_KEY, "left"
    )
    counts = alias_columns(
        schema_changes=size("changes").cast("long"),
        breaking_changes=size(array_remove("changes.is_breaking", False)).cast("long"),
        total_records="total_records",
        failed_records=coalesce("failed_records", lit(0)),
    )
    details = ["changes", _check_results().alias("column_checks")]
    files_with_checks = lookup_join(file_stats, checks_by_contract, ["contract_id"])
    return with_action(
        files_with_checks.select(*_FILE_KEY, "contract_id", *counts, *details)
    )


def quarantined_files(contract_results: DataFrame, domain: Domain) -> DataFrame:
    """Return the ``file_id`` of each file in the domain that must not be promoted."""
    return contract_results.filter(
        (col("domain") == domain.code) & ~col("is_valid")
    ).select("file_id")


def _files_with_contracts(
    tables: Mapping[Domain, DataFrame], notices: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return row count, schema ``changes`` and ``checkable`` columns per file with a contract."""
    grouped_by_file = union_domains(tables, lambda _, df: df.select("file_id")).groupBy(
        *_FILE_KEY
    )
    eligible_notices = notices.filter(isnotnull("file_schema")).join(
        contracts, "contract_id", "left_semi"
    )
    table_columns = recode(
        "domain", {domain.code: lit(df.columns) for domain, df in tables.items()}
    )
    return (
        grouped_by_file.agg(count("*").alias("total_records"))
        .join(
            with_schema_changes(eligible_notices, contracts, "left").distinct(),
            "file_id",
        )
        .withColumn("changes", coalesce("changes", array()))
        .withColumn("checkable", array_intersect("file_schema.name", table_columns))
        .drop("file_schema")
    )


def _enabled_checks(contracts: DataFrame) -> DataFrame:
    """Return one row per contract, column and enabled check, with the column's ``spec``."""
    spec = col("spec")
    check_flags = {
        "not_null": ~spec["nullable"],
        "unique": spec["is_unique"],
        "allowed_values": size(spec["allowed_values"]) > 0,
        "min_value": nan_as_null(spec["min_value"]).isNotNull(),
        "max_value": nan_as_null(spec["max_value"]).isNotNull(),
    }
    enabled_names = array_compact(
        array(*(when(enabled, name) for name, enabled in check_flags.items()))
    )
    return (
        contracts.withColumn(
            "column_name", explode(array_distinct("column_specs.name"))
        )
        .withColumn("spec", find_struct_by_name("column_specs", "column_name"))
        .select(
            "contract_id",
            "column_name",
            "spec",
            explode(enabled_names).alias("check_name"),
        )
    )


def _check_results() -> Column:
    """Return an array of the checks applied to a file, each with its failed cell count."""

    def with_failed_count(check: Column) -> Column:
        failed_count = coalesce(try_element_at("failures", check), lit(0))
        return check.withField("failed_count", failed_count)

    applied_checks = F.filter(
        "checks", lambda check: array_contains("checkable", check["column_name"])
    )
    return coalesce(transform(applied_checks, with_failed_count), array())


def _count_failures_by_file(
    tables: Mapping[Domain, DataFrame], files: DataFrame, checks: DataFrame
) -> DataFrame:
    """Count failed cells per file with candidate failures, as a total and a map keyed by check."""
    constraints = _collect_strictest_constraints(files, checks)

    def select_candidate_cells(domain: Domain, df: DataFrame) -> DataFrame:
        field_constraints = [
            (df.schema[c.column_name], c)
            for c in constraints
            if c.domain == domain.code
        ]
        predicates = [
            (field, _could_fail(field, constraint))
            for field, constraint in field_constraints
        ]
        # The array needs at least one element to infer its type, even if no checks apply.
        predicates = predicates or [(df.schema[0], lit(False))]
        cells = array(
            *(
                when(predicate, cell_struct(field, field.name))
                for field, predicate in predicates
            )
        )
        candidates = df.filter(any_of(predicate for _, predicate in predicates))
        return candidates.select("file_id", inline(cells)).filter(isnotnull("label"))

    value_counts = (
        union_domains(tables, select_candidate_cells)
        .groupBy(*_FILE_KEY, col("label").alias("column_name"), *VALUE_FIELD_TYPES)
        .count()
    )
    return (
        lookup_join(value_counts, files, _FILE_KEY, "inner")
        .filter(array_contains("checkable", col("column_name")))
        .join(checks, ["contract_id", "column_name"])
        .groupBy(*_FILE_KEY, struct("column_name", "check_name").alias("check"))
        .agg(F.sum(_failed_cell_count()).alias("failed"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.sum("failed").alias("failed_records"),
            map_from_entries(collect_list(struct("check", "failed"))).alias("failures"),
        )
    )


def _collect_strictest_constraints(files: DataFrame, checks: DataFrame) -> list[Row]:
    """Collect each checked bronze column's strictest constraints across its domain's contracts."""
    allowlists = collect_set(
        when(size("spec.allowed_values") > 0, col("spec.allowed_values"))
    )
    constraints = alias_columns(
        check_names=collect_set("check_name"),
        allowed_by_all=array_compact(
            aggregate(allowlists, get(allowlists, 0), array_intersect)
        ),
        min_value=F.max(nan_as_null("spec.min_value")),
        max_value=F.min(nan_as_null("spec.max_value")),
    )
    return (
        files.select("domain", "contract_id", "checkable")
        .distinct()
        .join(checks, "contract_id")
        .filter(array_contains("checkable", col("column_name")))
        .groupBy("domain", "column_name")
        .agg(*constraints)
        .collect()
    )


def _could_fail(field: StructField, constraints: Row) -> Column:
    """Return whether a cell could violate any contract. Other cells do not need to be counted."""
    value = cell_value(field)
    predicate_builders = {"unique": lambda: lit(True), "not_null": value.isNull}
    if value_field_for(field) == "text":
        predicate_builders["allowed_values"] = lambda: ~value.isin(
            constraints.allowed_by_all
        )
    else:
        predicate_builders["min_value"] = lambda: value < constraints.min_value
        predicate_builders["max_value"] = lambda: value > constraints.max_value
    return any_of(
        build()
        for name, build in predicate_builders.items()
        if name in constraints.check_names
    )


def _failed_cell_count() -> Column:
    """Return how many of a file's ``count`` cells with the same value fail a check."""
    spec, cell_count = col("spec"), col("count")
    numeric_value = coalesce("real", col("whole").cast("double"))
    is_allowed = is_true(array_contains(spec["allowed_values"], col("text")))
    failure_counts = {
        "not_null": when(is_missing(), cell_count),
        "unique": cell_count - 1,
        "allowed_values": when(isnotnull("text") & ~is_allowed, cell_count),
        "min_value": when(numeric_value < spec["min_value"], cell_count),
        "max_value": when(numeric_value > spec["max_value"], cell_count),
    }
    return recode("check_name", failure_counts)
