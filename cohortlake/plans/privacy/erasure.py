"""Subject erasure (right to be forgotten) and downstream impact analysis."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortlake.domains import ALL_DOMAINS, CORE_DOMAINS, Domain
from cohortlake.operators.governance import lineage, privacy
from cohortlake.operators.warehouse.silver import to_silver
from cohortlake.plans.silver.load import silver_table
from cohortlake.session import run_for_each, run_concurrently
from cohortlake.sources import tombstones
from cohortlake.sources.daily_table import processing_day
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

ERASURE_AUDIT = "metadata/erasures"

_COUNTS_SCHEMA = """domain string, rows_before bigint, rows_erased bigint, subjects_erased bigint,
    rows_after bigint"""


def record_erasure(lake: Lake, counts: list[dict]) -> None:
    """Write an erasure audit record with per-domain counts."""
    audit_record = {"erased_at": datetime.now(UTC).isoformat(), "domains": counts}
    lake.create_document(f"{ERASURE_AUDIT}/{uuid.uuid4()}.json", audit_record)


def subject_erasure(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver without the subjects who requested erasure, and write an audit record.

    Tombstones are persisted in the lake so that later jobs cannot reintroduce these subjects. Their
    rows are also purged from all other derived data: earlier daily partitions, governed silver,
    gold, quarantine tables and the token vault. Bronze is left unchanged.
    """
    inputs = Inputs(spark, data_dir, sees_erased=True)
    lake = Lake(spark, lake_root)
    today = processing_day()
    erased_subjects = tombstones.erase(lake, inputs.read("erasure_requests"))

    def rebuild_silver(domain: Domain) -> dict:
        df = to_silver(domain, inputs.read(domain.table))
        table = silver_table(lake, domain)
        rows_after, expected_counts = run_concurrently(
            spark,
            lambda: table.write(
                tombstones.exclude_subjects(df, erased_subjects), today
            ),
            privacy.erasure_counts(df, erased_subjects).first,
        )
        return {
            "domain": domain.code,
            **expected_counts.asDict(),
            "rows_after": rows_after,
        }

    counts = list(run_for_each(spark, rebuild_silver, CORE_DOMAINS).values())
    record_erasure(lake, counts)
    return literal_table(spark, counts, _COUNTS_SCHEMA)


def erasure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lineage to every location that may hold data of subjects who requested erasure."""
    inputs = Inputs(spark, data_dir, sees_erased=True)
    subject_tombstones = privacy.build_tombstones(inputs.read("erasure_requests"))
    affected_rows = (
        privacy.filter_tombstoned_rows(df, subject_tombstones)
        for df in inputs.domains(ALL_DOMAINS).values()
    )
    landing_locations = lineage.source_locations(
        affected_rows, "usubjid", inputs.read("landing_files")
    )
    graph = lineage.LineageGraph(inputs.read("lineage_events"), downstream=True)
    return graph.locations_from(landing_locations).selectExpr(
        "origin AS usubjid", "location", "depth AS hops"
    )
