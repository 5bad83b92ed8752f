"""Full refresh of the gold tables, individually or together."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cohortlake.domains import AE, CORE_DOMAINS, DM, LB, VS, Domain
from cohortlake.functions.columns import alias_columns
from cohortlake.operators.relational.joins import union_all
from cohortlake.operators.warehouse import gold
from cohortlake.plans.gold.tables import (
    MAIN_TABLES,
    SUBJECTS_TABLE,
    GoldTables,
    StarSchema,
)
from cohortlake.plans.silver.load import bronze_to_silver_run, silver_table
from cohortlake.session import run_for_each
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.sources.run_log import Dataset, LineageRun


def build_star(
    lake: Lake,
    subjects: DataFrame,
    silver: Mapping[Domain, DataFrame],
    sites: DataFrame,
) -> dict[str, DataFrame]:
    """Write the star schema from subjects and silver facts, and return the stored tables by name.

    The subject dimension is written first, then read back so all other tables use its stored keys.
    """
    tables = GoldTables(lake)
    subjects = tables.replace(SUBJECTS_TABLE, tables.with_stored_keys(subjects))
    downstream = {
        "dim_site": gold.build_site_dimension(subjects, sites),
        "summary_subjects_by_site": gold.subjects_by_site(subjects),
    }
    for domain, fact in gold.FACTS.items():
        if domain in silver:
            facts = gold.to_fact_rows(domain, silver[domain])
            downstream[fact.table] = gold.link_subjects(facts, subjects)
    stored = run_for_each(
        lake.spark, lambda n: tables.replace(n, downstream[n]), downstream
    )
    return {SUBJECTS_TABLE: subjects, **stored}


def fact_counts(df: DataFrame) -> DataFrame:
    """Return a gold table's ``row_count`` and ``rows_without_subject`` (0 for non-fact tables)."""
    is_orphan = ~col("has_subject") if "has_subject" in df.columns else lit(False)
    return df.agg(
        *alias_columns(row_count=count("*"), rows_without_subject=count_if(is_orphan))
    )


def silver_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    job_name: str = "silver-to-gold",
    environment: str = DEVELOPMENT,
) -> DataFrame:
    """Build the star schema from each silver table's latest date partition and return row counts.

    If the lake has no silver data yet, it is loaded from bronze first. Fact tables with no silver
    source are skipped.
    """
    lake = Lake(spark, lake_root)
    if not silver_table(lake, DM).days():
        bronze_to_silver_run(spark, data_dir, lake.root, environment=environment)
    sources = {domain: silver_table(lake, domain) for domain in CORE_DOMAINS}
    latest = {
        domain: days[-1] for domain, table in sources.items() if (days := table.days())
    }
    with LineageRun(
        lake,
        job_name,
        inputs=[
            Dataset(lake.root, sources[domain].folder(day))
            for domain, day in latest.items()
        ],
        outputs=[
            Dataset(lake.root, f"gold/{MAIN_TABLES[domain]}") for domain in latest
        ],
        environment=environment,
        code_location=__name__,
    ):
        silver = run_for_each(
            spark, lambda domain: sources[domain].read(latest[domain]), latest
        )
        sites = Inputs(spark, data_dir).read_or_empty("study_sites")
        stored = build_star(
            lake, gold.build_subject_dimension(silver[DM]), silver, sites
        )
    return union_all(
        fact_counts(df).select(lit(name).alias("table_name"), "*")
        for name, df in stored.items()
    )


def dim_subject(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the subject dimension: one current row per enrolled subject, with a stable key."""
    star = StarSchema.of_bronze(spark, data_dir, lake_root)
    tables = GoldTables(Lake(spark, lake_root))
    stored = tables.replace(SUBJECTS_TABLE, tables.with_stored_keys(star.subjects()))
    return stored.drop("row_id", "ingested_at", "first_ingested_at")


def dim_site(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the site dimension, with each site's region and a flag for conflicting countries."""
    study_sites = Inputs(spark, data_dir).read_or_empty("study_sites")
    star = StarSchema.of_bronze(spark, data_dir, lake_root)
    tables = GoldTables(Lake(spark, lake_root))
    sites = gold.build_site_dimension(
        tables.with_stored_keys(star.subjects()), study_sites
    )
    return tables.replace("dim_site", sites)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    holidays: Sequence[str] = gold.DEFAULT_HOLIDAYS,
) -> DataFrame:
    """Build a contiguous date dimension that covers all fact dates.

    Specify ``holidays`` as ``MM-dd`` for annual dates and ``yyyy-MM-dd`` for one-off dates.
    """
    dates = gold.build_date_dimension(
        StarSchema.of_bronze(spark, data_dir, lake_root).facts(), holidays
    )
    return GoldTables(Lake(spark, lake_root)).replace("dim_date", dates)


def fact_adverse_events(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the adverse-event fact table, with subject keys, parsed dates and durations."""
    return _build_fact(
        AE, StarSchema.of_bronze(spark, data_dir, lake_root), Lake(spark, lake_root)
    )


def fact_vital_signs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the vital-sign fact table, with subject keys and parsed dates."""
    return _build_fact(
        VS, StarSchema.of_bronze(spark, data_dir, lake_root), Lake(spark, lake_root)
    )


def fact_lab_results(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the lab-result fact table, with subject keys, normal range bounds and parsed dates."""
    return _build_fact(
        LB, StarSchema.of_bronze(spark, data_dir, lake_root), Lake(spark, lake_root)
    )


def summary_subjects_by_site(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the summary of subject counts and age statistics by site and treatment arm."""
    summary = gold.subjects_by_site(
        StarSchema.of_bronze(spark, data_dir, lake_root).subjects()
    )
    return GoldTables(Lake(spark, lake_root)).replace(
        "summary_subjects_by_site", summary
    )


def _build_fact(domain: Domain, star: StarSchema, lake: Lake) -> DataFrame:
    """Write a fact table joined to the stored subject dimension, falling back to ``star``."""
    tables = GoldTables(lake)
    subjects = (
        tables.read(SUBJECTS_TABLE)
        if tables.exists(SUBJECTS_TABLE)
        else star.subjects()
    )
    facts = gold.link_subjects(star.table(domain), subjects)
    return tables.replace(MAIN_TABLES[domain], facts).drop("ingested_at")
