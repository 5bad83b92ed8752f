"""Gold serving tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.domains import Domain
from cohortlake.operators.analysis import operations
from cohortlake.operators.warehouse import gold
from cohortlake.plans.gold.tables import GoldTables, StarSchema
from cohortlake.session import run_for_each
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake


def subject_overview_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Materialize ``subject_overview``: one row of safety metrics per subject, from all domains."""
    star = StarSchema.of_bronze(spark, data_dir, lake_root)
    overview = operations.subject_overview(
        star.subjects(), star.events(), star.measurements()
    )
    return GoldTables(Lake(spark, lake_root)).replace("subject_overview", overview)


def fact_volume_by_region_quarter(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Add site and date keys to all facts and aggregate them by region and calendar quarter.

    The ``regional_*`` tables form a separate star schema. They are always rebuilt together
    because a fact's site key becomes stale when its subject changes site.
    """
    star = StarSchema.of_bronze(spark, data_dir, lake_root)
    tables = GoldTables(Lake(spark, lake_root))
    study_sites = Inputs(spark, data_dir).read_or_empty("study_sites")
    enrolled_subjects = tables.with_stored_keys(star.subjects())
    sites = tables.replace(
        "regional_dim_site", gold.build_site_dimension(enrolled_subjects, study_sites)
    )
    subjects = tables.replace(
        "regional_dim_subject", gold.with_site_key(enrolled_subjects, sites)
    )

    def write_fact_table(domain: Domain) -> DataFrame:
        linked_facts = gold.link_all_dimensions(domain, star.table(domain), subjects)
        return tables.replace(f"regional_{gold.FACTS[domain].table}", linked_facts)

    facts = run_for_each(spark, write_fact_table, gold.FACTS)
    dates = tables.replace("regional_dim_date", gold.build_date_dimension(facts))
    return operations.volume_by_region_and_quarter(facts, sites, dates)
