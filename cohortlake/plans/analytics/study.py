"""Reports on enrollment, sites and overall study status."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators.analysis import cohort, operations
from cohortlake.plans.gold.tables import StarSchema
from cohortlake.sources.inputs import Inputs


def enrollment_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Summarise subject counts, age, sex and enrollment dates by site and arm."""
    return cohort.enrollment_by_site(StarSchema(spark, data_dir, lake_root).subjects())


def demographics_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the submission demographics table: age, sex and race per arm, with a total row."""
    return cohort.demographics_by_arm(StarSchema(spark, data_dir, lake_root).subjects())


def subject_category_shares(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute the distribution of enrolled subjects by arm, sex, race, ethnicity and country."""
    return cohort.category_distribution(
        StarSchema(spark, data_dir, lake_root).subjects()
    )


def site_performance(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rate each site on enrollment speed, adverse-event reporting and completion."""
    star = StarSchema(spark, data_dir, lake_root)
    return operations.summarise_site_performance(star.subjects(), star.events())


def site_enrollment_vs_target(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compare each site's enrollment with its target, and show its event reporting rate."""
    star = StarSchema(spark, data_dir, lake_root)
    sites = Inputs(spark, data_dir).read("study_sites")
    return operations.enrollment_against_target(star.subjects(), star.events(), sites)


def completeness_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Measure missing values in each gold domain ahead of database lock."""
    return operations.summarise_completeness(
        StarSchema(spark, data_dir, lake_root).tables()
    )


def executive_dashboard(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return one row of KPIs for enrollment, safety, data volume and treatment arms."""
    return operations.summarise_study(StarSchema(spark, data_dir, lake_root).tables())
