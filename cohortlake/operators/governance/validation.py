"""Single-pass rule validation, producing dataset-level reports and row-level results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortlake.domains import Domain
from cohortlake.functions.columns import (
    any_of,
    first_matching_label,
    count_true,
    alias_columns,
    build_struct,
)
from cohortlake.functions.numbers import percent
from cohortlake.operators.governance.rule_sets import get_built_in_rules
from cohortlake.operators.governance.rules import (
    ERROR,
    WARNING,
    BrokenRule,
    Rule,
    evaluate_rules,
)
from cohortlake.sources.scratch import materialize

MAX_LISTED_IDS = 100

_RANKING_GROUPS = 256


def build_validation_reports(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one report per dataset with summary counts, ``status`` and per-rule ``results``.

    Each combination of values in ``group_cols`` is a dataset. By default the whole table is one.
    """
    evaluated_df, failure_conditions = evaluate_rules(df, rules, group_cols)
    counts_df = evaluated_df.groupBy(*group_cols).agg(
        F.count("*").alias("total_records"),
        array(*map(count_if, failure_conditions.values())).alias("failed"),
    )
    failed_counts = {
        rule: col("failed")[index] for index, rule in enumerate(failure_conditions)
    }

    def count_failed_rules(severity: str) -> Column:
        return count_true(
            count > 0
            for rule, count in failed_counts.items()
            if rule.severity == severity
        )

    errors = count_failed_rules(ERROR)
    warnings = count_failed_rules(WARNING)
    statuses = {
        "failed": errors > 0,
        "passed_with_warnings": warnings > 0,
        "passed": lit(True),
    }
    report_cols = alias_columns(
        total_checks=lit(len(rules)),
        checks_passed=count_true(count == 0 for count in failed_counts.values()),
        errors=errors,
        warnings=warnings,
        status=first_matching_label(statuses),
        results=array(
            *(_rule_result(rule, count) for rule, count in failed_counts.items())
        ),
    )
    return counts_df.select(*group_cols, "total_records", *report_cols)


def rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its result over the whole table."""
    return build_validation_reports(df, rules).select(inline("results"))


def label_rows(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``failed_rules`` (sorted, comma-separated names) and ``is_rejected`` (any error)."""
    evaluated_df, failure_conditions = evaluate_rules(
        df, sorted(rules, key=lambda rule: rule.name), group_cols
    )
    rule_names = concat_ws(
        ",", *(when(cond, rule.name) for rule, cond in failure_conditions.items())
    )
    is_rejected = any_of(
        cond for rule, cond in failure_conditions.items() if rule.severity == ERROR
    )
    return evaluated_df.select(
        *df.columns, *alias_columns(failed_rules=rule_names, is_rejected=is_rejected)
    )


def apply_built_in_rules(domain: Domain, df: DataFrame) -> DataFrame:
    """Label bronze rows with the built-in rules per file, so updates do not count as duplicates."""
    return label_rows(df, get_built_in_rules(domain), ["file_id"])


def rule_failures(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violation: ``rule_name``, group columns, ``row_id`` and ``usubjid``."""
    evaluated_df, failure_conditions = evaluate_rules(df, rules, group_cols)
    rule_names = array_compact(
        array(*(when(cond, rule.name) for rule, cond in failure_conditions.items()))
    )
    failed_df = evaluated_df.filter(any_of(failure_conditions.values()))
    return failed_df.select(
        explode(rule_names).alias("rule_name"), *group_cols, "row_id", "usubjid"
    )


def build_file_reports(
    df: DataFrame, rules: Sequence[Rule], max_per_rule: int = MAX_LISTED_IDS
) -> DataFrame:
    """Build one report per file, listing the first ``failed_records`` in each rule's result."""
    window = Window.partitionBy("file_id", "rule_name").orderBy("row_id")
    records = sort_array(collect_list(struct("row_id", "usubjid"))).alias("records")
    first_failures_df = (
        rule_failures(df, rules, ["file_id"])
        .withColumn("position", row_number().over(window))
        .filter(col("position") <= max_per_rule)
        .groupBy("file_id", "rule_name")
        .agg(records)
        .groupBy("file_id")
        .agg(
            map_from_entries(collect_list(struct("rule_name", "records"))).alias(
                "listed"
            )
        )
    )

    def with_failed_records(result: Column) -> Column:
        failed_records = try_element_at("listed", result["rule_name"])
        return result.withField("failed_records", coalesce(failed_records, array()))

    reports_df = build_validation_reports(df, rules, ["file_id"]).join(
        first_failures_df, "file_id", "left"
    )
    return reports_df.withColumn(
        "results", transform("results", with_failed_records)
    ).drop("listed")


def explode_reported_failures(reports_df: DataFrame) -> DataFrame:
    """Explode file reports into one row per listed failure, plus one per file with no failures."""
    failed_results = F.filter("results", lambda result: ~result["passed"])
    return (
        reports_df.select("file_id", "status", inline_outer(failed_results))
        .select("*", posexplode_outer("failed_records"))
        .fillna({"records_failed": 0})
        .withColumn("list_position", col("pos") + 1)
        .select(
            "file_id", "status", "rule_name", "records_failed", "list_position", "col.*"
        )
    )


def first_failures_per_rule(failures_df: DataFrame, max_per_rule: int) -> DataFrame:
    """Return each rule's first failures by ``row_id``, with their rank and the rule's total count.

    Ranking within groups of partitions first bounds the input to the final ranking, so a rule
    that fails on most rows does not send them all to one task.
    """
    failures_df = materialize(failures_df)
    totals_df = failures_df.groupBy("rule_name").agg(
        F.count("*").alias("records_failed")
    )
    ranked_df = failures_df.withColumn("_group", spark_partition_id() % _RANKING_GROUPS)
    for partition_cols in (["rule_name", "_group"], ["rule_name"]):
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("row_id")
        )
        ranked_df = ranked_df.withColumn("list_position", position)
        ranked_df = ranked_df.filter(col("list_position") <= max_per_rule)
    detail_cols = [name for name in failures_df.columns if name != "rule_name"]
    return ranked_df.join(totals_df, "rule_name").select(
        "rule_name", "list_position", *detail_cols, "records_failed"
    )


def _rule_result(rule: Rule, failed_count: Column) -> Column:
    error_message = rule.error_message if isinstance(rule, BrokenRule) else None
    return build_struct(
        rule_name=lit(rule.name),
        severity=lit(rule.severity),
        description=lit(rule.description),
        records_checked="total_records",
        records_failed=failed_count,
        failure_percentage=coalesce(
            percent(failed_count, "total_records", 2), lit(0.0)
        ),
        passed=failed_count == 0,
        error_message=lit(error_message).cast("string"),
    )
