"""Uniqueness, referential integrity and standards conformance checks for bronze records."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.domains import AE, ALL_DOMAINS, DM, MEASUREMENT_DOMAINS
from cohortlake.operators.governance import audits, integrity
from cohortlake.operators.relational.joins import union_domains
from cohortlake.plans.gold.tables import StarSchema
from cohortlake.sources.inputs import Inputs


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys, distinguishing exact duplicates from conflicting records."""
    return union_domains(
        Inputs(spark, data_dir).domains(ALL_DOMAINS), integrity.find_duplicate_keys
    )


def orphan_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in any domain whose subject is missing from demographics."""
    bronze = Inputs(spark, data_dir).domains(ALL_DOMAINS)
    demographics = bronze.pop(DM)
    return integrity.find_orphan_subjects(bronze, demographics)


def adverse_events_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """List adverse events that start before the subject's enrollment date."""
    events = Inputs(spark, data_dir).read(AE.table)
    return integrity.find_events_before_enrollment(
        events, StarSchema(spark, data_dir).subjects()
    )


def controlled_term_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values outside the controlled terminology, flagging spelling-only mismatches."""
    return union_domains(
        Inputs(spark, data_dir).domains(), integrity.find_terminology_violations
    )


def site_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count common vital-sign and lab issues per site to identify sites that need data queries."""
    measurements = Inputs(spark, data_dir).domains(MEASUREMENT_DOMAINS)
    return integrity.count_issues_by_site(
        measurements, StarSchema(spark, data_dir).subjects()
    )


def range_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source range flags with flags derived from each test's standard reference range."""
    return union_domains(
        Inputs(spark, data_dir).domains(MEASUREMENT_DOMAINS),
        audits.summarise_flag_agreement,
    )


def result_standardization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute standardized results from the original results and list rows that need repair."""
    measurements = Inputs(spark, data_dir).domains(MEASUREMENT_DOMAINS)
    return union_domains(measurements, audits.find_results_to_repair)
