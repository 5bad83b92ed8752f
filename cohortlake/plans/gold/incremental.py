"""Incremental refresh of the subject dimension and the adverse event fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from cohortlake.domains import AE, DM
from cohortlake.functions.columns import first_matching_label, alias_columns
from cohortlake.functions.dates import utc_midnight
from cohortlake.operators.relational.versions import get_rows_to_upsert
from cohortlake.operators.warehouse import gold
from cohortlake.operators.warehouse.silver import to_silver
from cohortlake.plans.gold.tables import MAIN_TABLES, SUBJECTS_TABLE, GoldTables
from cohortlake.sources.daily_table import processing_day
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

EVENTS_TABLE = MAIN_TABLES[AE]


def apply_increment(
    tables: GoldTables, demographics: DataFrame, events: DataFrame
) -> None:
    """Upsert new bronze rows into the gold subject and adverse event tables.

    Existing surrogate keys are preserved, and orphaned events are linked to late-arriving subjects.
    Both upserts are atomic and skip rows that are already stored, so the operation is idempotent.
    """
    subject_updates = gold.build_subject_dimension(to_silver(DM, demographics))
    if tables.exists(SUBJECTS_TABLE):
        subject_updates = get_rows_to_upsert(
            tables.read(SUBJECTS_TABLE), subject_updates, ["usubjid"], ["subject_key"]
        )
    subjects = tables.upsert(SUBJECTS_TABLE, subject_updates)

    event_updates = gold.link_subjects(
        gold.to_fact_rows(AE, to_silver(AE, events)), subjects
    )
    if tables.exists(EVENTS_TABLE):
        existing = tables.read(EVENTS_TABLE)
        relinked = gold.link_subjects(
            existing.filter("NOT has_subject"), subjects
        ).filter("has_subject")
        event_updates = event_updates.join(existing, "row_id", "left_anti").unionByName(
            relinked
        )
    tables.upsert(EVENTS_TABLE, event_updates)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    since: str = "2024-02-01"
) -> DataFrame:
    """Apply rows ingested on or after the UTC date ``since`` and summarize changes per subject.

    If the gold tables do not exist yet, they are first bootstrapped from the earlier rows.
    """
    bronze = Inputs(spark, data_dir, lake_root).domains([DM, AE])
    tables = GoldTables(Lake(spark, lake_root))
    cutoff = utc_midnight(lit(processing_day(since)))
    is_historical = col("ingested_at") < cutoff
    if not tables.exists(EVENTS_TABLE):
        apply_increment(
            tables, bronze[DM].filter(is_historical), bronze[AE].filter(is_historical)
        )
    apply_increment(
        tables, bronze[DM].filter(~is_historical), bronze[AE].filter(~is_historical)
    )

    is_inserted = col("first_ingested_at") >= cutoff
    counts = alias_columns(event_count=count("*"), old_events=count_if(is_historical))
    summary_columns = alias_columns(
        change_type=first_matching_label(
            {"inserted": is_inserted, "kept": is_historical, "updated": lit(True)}
        ),
        event_count="event_count",
        relinked_events=when(is_inserted, col("old_events")).otherwise(0),
    )
    return (
        tables.read(SUBJECTS_TABLE)
        .join(
            tables.read(EVENTS_TABLE).groupBy("subject_key").agg(*counts),
            "subject_key",
            "left",
        )
        .fillna(0, ["event_count", "old_events"])
        .select("usubjid", "site_id", "treatment_arm", "age", *summary_columns)
    )
