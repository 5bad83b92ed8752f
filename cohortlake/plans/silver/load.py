"""Load the silver tables. Each load is a scan and a write, with no shuffle."""

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortlake.domains import AE, CORE_DOMAINS, DM, LB, VS, Domain
from cohortlake.functions.columns import is_true, alias_columns
from cohortlake.functions.dates import utc_date
from cohortlake.operators.governance.validation import apply_built_in_rules
from cohortlake.operators.relational.joins import union_domains
from cohortlake.operators.warehouse import silver
from cohortlake.session import run_for_each, run_concurrently
from cohortlake.sources.daily_table import DailyTable, processing_day
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake

LOAD_METRICS = "metadata/quality/bronze_to_silver"


@dataclass(frozen=True)
class LoadCounts:
    """Counts of bronze rows written and dropped when loading a domain."""

    written: int = 0
    dropped: int = 0

    @property
    def read(self) -> int:
        """Total number of bronze rows read."""
        return self.written + self.dropped


def silver_table(lake: Lake, domain: Domain) -> DailyTable:
    """Return the silver table for a domain."""
    return DailyTable(lake, f"silver/{domain.name}")


def load_domain(
    lake: Lake, domain: Domain, bronze_df: DataFrame, day: date
) -> LoadCounts:
    """Write one daily partition of a domain's silver table and quarantine the dropped rows."""
    valid_df = silver.to_silver(domain, bronze_df)
    dropped_df = silver.dropped_rows(domain, bronze_df)
    counts = run_concurrently(
        lake.spark,
        lambda: silver_table(lake, domain).write(valid_df, day),
        lambda: DailyTable(lake, f"quarantine/dropped/{domain.name}").write(
            dropped_df, day
        ),
    )
    return LoadCounts(*counts)


def bronze_to_silver_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    job_name: str = "bronze-to-silver",
    environment: str = DEVELOPMENT,
    processing_date: str | None = None,
) -> DataFrame:
    """Standardize and filter the four core domains into silver, and log the run metrics.

    Domains with no input are skipped, except demographics: the run fails if it is missing.
    """
    inputs = Inputs(spark, data_dir, lake_root)
    lake = Lake(spark, lake_root)
    started_at = datetime.now(UTC)
    day = processing_day(processing_date)
    bronze_dfs = inputs.domains(
        d for d in CORE_DOMAINS if d == DM or inputs.has(d.table)
    )
    load_results = run_for_each(
        spark, lambda d: load_domain(lake, d, bronze_dfs[d], day), bronze_dfs
    )
    counts = {domain: load_results.get(domain, LoadCounts()) for domain in CORE_DOMAINS}

    metrics = {
        "job_name": job_name,
        "run_timestamp": started_at.isoformat(),
        "environment": environment,
        **{f"{domain.name}_records": count.written for domain, count in counts.items()},
    }
    lake.create_document(f"{LOAD_METRICS}/{uuid.uuid4()}.json", metrics)
    summary = [
        {
            "domain": domain.code,
            "records_read": count.read,
            "records_written": count.written,
            "records_dropped": count.dropped,
        }
        for domain, count in counts.items()
    ]
    schema = "domain string, records_read bigint, records_written bigint, records_dropped bigint"
    return literal_table(spark, summary, schema)


def silver_demographics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load demographics into silver, keeping rows with a subject ID and a valid age and sex."""
    return _load_one(DM, Inputs(spark, data_dir, lake_root), Lake(spark, lake_root))


def silver_adverse_events(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load adverse events into silver, keeping rows with a subject ID and a reported term."""
    return _load_one(AE, Inputs(spark, data_dir, lake_root), Lake(spark, lake_root))


def silver_vital_signs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load vital signs that have a subject ID into silver, setting non-finite results to null."""
    return _load_one(VS, Inputs(spark, data_dir, lake_root), Lake(spark, lake_root))


def silver_lab_results(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load lab results that have a subject ID into silver, setting non-finite values to null."""
    return _load_one(LB, Inputs(spark, data_dir, lake_root), Lake(spark, lake_root))


def silver_reprocess_diff(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver in separate tables with the full rule set and return added and removed rows."""
    lake = Lake(spark, lake_root)
    day = processing_day()
    bronze_dfs = Inputs(spark, data_dir, lake_root).domains()
    validated_dfs = {
        domain: apply_built_in_rules(domain, df) for domain, df in bronze_dfs.items()
    }

    def rebuild_domain(domain: Domain) -> None:
        valid_df = silver.standardize(
            domain, validated_dfs[domain].filter("NOT is_rejected")
        )
        DailyTable(lake, f"silver_reprocessed/{domain.name}").write(valid_df, day)

    def get_changed_rows(domain: Domain, df: DataFrame) -> DataFrame:
        change_cols = alias_columns(
            ingestion_date=utc_date("ingested_at"),
            change_type=when(col("is_rejected"), "removed").otherwise("added"),
        )
        is_changed = is_true(silver.passes_filters(domain)) == col("is_rejected")
        return df.filter(is_changed).select("row_id", "usubjid", *change_cols)

    run_for_each(spark, rebuild_domain, validated_dfs)
    return union_domains(validated_dfs, get_changed_rows)


def edc_to_sdtm_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map EDC enrollment forms to SDTM demographics: subject ID, sex code and arm code."""
    return silver.enrollments_to_demographics(
        Inputs(spark, data_dir).read("edc_enrollments")
    )


def _load_one(domain: Domain, inputs: Inputs, lake: Lake) -> DataFrame:
    bronze_df = inputs.read(domain.table)
    day = processing_day()
    load_domain(lake, domain, bronze_df, day)
    standardized_df = silver.standardize(domain, bronze_df).drop(
        "file_id", "ingested_at"
    )
    return silver_table(lake, domain).read(day, standardized_df.schema)
