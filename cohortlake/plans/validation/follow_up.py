"""Track corrections and changes to records across deliveries."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.domains import ALL_DOMAINS, Domain
from cohortlake.operators.governance import remediation
from cohortlake.operators.relational.joins import union_domains, lookup_join
from cohortlake.operators.warehouse.landing import validate_notices
from cohortlake.session import run_for_each
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.scratch import materialize

CHANGE_AUDIT = "audit/record_changes"
REMEDIATION = "quarantine/remediation"

_RESOLUTION_COLUMNS = (
    """row_id usubjid failed_rules source_system source_key state resolved_by_row_id
    wait_seconds""".split()
)


def quarantine_resolution(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the source file and resolution status of each quarantined record.

    Overwrites each domain's remediation table with its unresolved records, keeping all their
    source columns.
    """
    inputs = Inputs(spark, data_dir, lake_root)
    lake = Lake(spark, lake_root)
    bronze = inputs.domains()
    notices = validate_notices(inputs.read("landing_files"))
    sources = materialize(
        notices.select("file_id", "source_system", "source_key").distinct()
    )

    def resolve_domain(domain: Domain) -> DataFrame:
        with_status = remediation.resolve_quarantined(domain, bronze[domain])
        with_source = materialize(lookup_join(with_status, sources, ["file_id"]))
        unresolved = with_source.filter("state != 'resolved'").drop(
            "resolved_by_row_id", "wait_seconds"
        )
        lake.atomic(f"{REMEDIATION}/{domain.name}").replace(unresolved)
        return with_source

    resolutions = run_for_each(spark, resolve_domain, bronze)
    return union_domains(resolutions, lambda _, rows: rows.select(*_RESOLUTION_COLUMNS))


def record_change_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert the old and new value of each field changed between versions into the audit trail.

    Existing entries for versions outside this run's input are preserved.
    """
    bronze = Inputs(spark, data_dir, lake_root).domains(ALL_DOMAINS)
    changes_by_domain = run_for_each(
        spark, lambda d: remediation.detect_field_changes(d, bronze[d]), bronze
    )
    changes = materialize(union_domains(changes_by_domain, lambda _, rows: rows))
    Lake(spark, lake_root).atomic(CHANGE_AUDIT, ["domain", "row_id"]).upsert(changes)
    return changes
