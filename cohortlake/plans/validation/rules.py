"""Run validation rules at table, file, study and row level."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, isnotnull, lit, now

from cohortlake.domains import AE, CORE_DOMAINS, DM, LB, VS, Domain, get_core_domain
from cohortlake.functions.columns import first_matching_label, alias_columns
from cohortlake.functions.numbers import percent
from cohortlake.operators.governance import validation
from cohortlake.operators.governance.rule_sets import (
    get_built_in_rules,
    rules_from_config,
)
from cohortlake.operators.governance.rules import (
    VALUE_ERRORS,
    Rule,
    replace_broken_rules,
)
from cohortlake.operators.relational.joins import union_domains, union_all
from cohortlake.session import run_for_each, run_concurrently
from cohortlake.sources.atomic_table import AtomicTable
from cohortlake.sources.documents import load_built_in_document, load_document
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.scratch import materialize

_SUMMARY_COLUMNS = (
    "total_records total_checks checks_passed errors warnings status".split()
)


def validate_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain-level results for each of the six demographics rules."""
    return _validate(DM, Inputs(spark, data_dir))


def validate_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain-level results for each of the five adverse-event rules."""
    return _validate(AE, Inputs(spark, data_dir))


def validate_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain-level results for each of the four vital-sign rules."""
    return _validate(VS, Inputs(spark, data_dir))


def validate_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain-level results for each of the four lab rules."""
    return _validate(LB, Inputs(spark, data_dir))


def stored_file_reports(lake: Lake, domain: Domain) -> AtomicTable:
    """Return the table holding the latest JSON report for every validated file in a domain."""
    return lake.atomic(
        f"metadata/quality/file_reports/{domain.name}", ["file_id"], "json"
    )


def write_file_reports(
    lake: Lake, domain_code: str, rows: DataFrame, source: str
) -> DataFrame:
    """Validate a domain's rows by source file and upsert one JSON report per file.

    Reports for other files are preserved. ``source`` is recorded in each report as the origin of
    the rows. An unknown domain raises an error.
    """
    domain = get_core_domain(domain_code)
    metadata = alias_columns(
        domain=lit(domain.code), source=lit(source), validated_at=now()
    )
    reports = materialize(
        validation.build_file_reports(rows, get_built_in_rules(domain)).select(
            *metadata, "*"
        )
    )
    stored_file_reports(lake, domain).upsert(reports)
    return reports


def validation_report_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    domain: str | None = None,
) -> DataFrame:
    """Validate each delivered file in one or all core domains and store its quality gate report."""
    inputs = Inputs(spark, data_dir, lake_root)
    lake = Lake(spark, lake_root)

    def write_domain_reports(d: Domain) -> DataFrame:
        return write_file_reports(
            lake, d.code, inputs.read(d.table), inputs.path(d.table)
        )

    reports = run_for_each(
        spark,
        write_domain_reports,
        [get_core_domain(domain)] if domain else CORE_DOMAINS,
    )
    return union_all(reports.values()).select("domain", "file_id", *_SUMMARY_COLUMNS)


def validation_report_archive(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate the input files and list failing records from this and previous runs' reports."""
    lake = Lake(spark, lake_root)
    validation_report_run(spark, data_dir, lake.root)
    return read_archived_failures(lake)


def read_archived_failures(lake: Lake) -> DataFrame:
    """Return the first failing records for each stored file report and failed rule."""
    reports = {
        domain: stored_file_reports(lake, domain).read() for domain in CORE_DOMAINS
    }
    return union_domains(
        reports, lambda _, rows: validation.explode_reported_failures(rows)
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Split each domain into valid rows and quarantined rows tagged with their failed rules.

    Both output tables preserve existing rows from files outside this run's input.
    """
    lake = Lake(spark, lake_root)
    run_id = lit(str(uuid.uuid4()))
    bronze = Inputs(spark, data_dir, lake_root).domains()

    def split_domain(domain: Domain) -> DataFrame:
        rows = validation.apply_built_in_rules(domain, bronze[domain]).withColumn(
            "run_id", run_id
        )
        rejected = rows.filter("is_rejected").drop("is_rejected")
        passed = rows.filter("NOT is_rejected").drop("is_rejected")
        flagged = passed.withColumnRenamed("failed_rules", "warnings")
        quarantine_table, validated_table = (
            lake.atomic(f"{zone}/{domain.name}", ["file_id"])
            for zone in ("quarantine/rejected", "validated")
        )
        run_concurrently(
            spark,
            partial(quarantine_table.replace_keys, bronze[domain], rejected),
            partial(validated_table.replace_keys, bronze[domain], flagged),
        )
        quarantined = quarantine_table.read().filter(col("run_id") == run_id)
        return quarantined.select("row_id", "file_id", "usubjid", "failed_rules")

    return union_domains(
        run_for_each(spark, split_domain, bronze), lambda _, rows: rows
    )


def validation_failed_ids(
    spark: SparkSession, data_dir: str, *, per_rule: int = 100
) -> DataFrame:
    """List the first ``per_rule`` failing rows of each rule as a starting point for remediation."""
    bronze = Inputs(spark, data_dir).domains()
    failures = (
        validation.rule_failures(rows, get_built_in_rules(d))
        for d, rows in bronze.items()
    )
    return validation.first_failures_per_rule(union_all(failures), per_rule)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass, warning and failure row counts and the pass rate per study and domain."""

    def apply_rules(domain: Domain, rows: DataFrame) -> DataFrame:
        return validation.apply_built_in_rules(domain, rows).select(
            "studyid", "is_rejected", "failed_rules"
        )

    is_valid = ~col("is_rejected")
    failed_count = count_if(~is_valid)
    warning_count = count_if(is_valid & (col("failed_rules") != ""))
    statuses = {
        "failed": failed_count > 0,
        "passed_with_warnings": warning_count > 0,
        "passed": lit(True),
    }
    metrics = alias_columns(
        records=count("*"),
        passed=count_if(is_valid),
        passed_with_warnings=warning_count,
        failed=failed_count,
        pass_rate_pct=percent(count_if(is_valid), count("*"), 1),
        status=first_matching_label(statuses),
    )
    results = union_domains(Inputs(spark, data_dir).domains(), apply_rules)
    return results.groupBy("studyid", "domain").agg(*metrics)


def configured_rules_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    rules_file: str | None = None,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Validate each study against configured rules, reporting broken rules without failing the run.

    ``rules_file`` is a JSON or YAML file with a ``domain`` and its ``rules``. It defaults to the
    built-in demographics config.
    """
    lake = Lake(spark, lake_root)
    config = (
        load_document(spark, rules_file)
        if rules_file
        else load_built_in_document("dm_rules.json")
    )
    domain = get_core_domain(config["domain"])
    rows = Inputs(spark, data_dir, lake_root).read(domain.table)
    rules = [*rules_from_config(config), *extra_rules]

    def write_study_reports(runnable_rules: Sequence[Rule]) -> DataFrame:
        reports = validation.build_validation_reports(rows, runnable_rules, ["studyid"])
        table = f"metadata/quality/study_reports/{domain.name}"
        return lake.overwrite(table, reports.withColumn("validated_at", now()), "json")

    try:
        stored_reports = write_study_reports(replace_broken_rules(rows, rules))
    except VALUE_ERRORS:
        stored_reports = write_study_reports(
            replace_broken_rules(rows, rules, on_data=True)
        )
    return (
        stored_reports.select("studyid", inline("results"))
        .withColumn("rule_broken", isnotnull("error_message"))
        .drop("description", "error_message")
    )


def _validate(domain: Domain, inputs: Inputs) -> DataFrame:
    results = validation.rule_results(
        inputs.read(domain.table), get_built_in_rules(domain)
    )
    return results.drop("error_message")
