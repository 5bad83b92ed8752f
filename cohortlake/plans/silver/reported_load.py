"""Silver load instrumented with OpenLineage run events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from cohortlake.domains import CORE_DOMAINS, Domain
from cohortlake.functions.columns import alias_columns
from cohortlake.operators.governance.profiling import exact_profile
from cohortlake.operators.governance.run_events import (
    dataset_field,
    run_facet,
    parse_valid_events,
)
from cohortlake.operators.warehouse.silver import SILVER_COLUMNS, standardize
from cohortlake.plans.silver.load import LoadCounts, load_domain, silver_table
from cohortlake.session import run_for_each
from cohortlake.sources import files
from cohortlake.sources.daily_table import processing_day
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.sources.run_log import (
    Dataset,
    LineageRun,
    read_emitted_payloads,
    build_schema_facet,
)
from cohortlake.sources.schemas import SCHEMAS


def run_event_emission(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
    source_system: str = "site-deliveries",
) -> DataFrame:
    """Load each domain into silver as a lineage run with schema, quality and processing facets.

    Returns the START and COMPLETE events of these runs, read back from storage.
    """
    inputs = Inputs(spark, data_dir, lake_root)
    lake = Lake(spark, lake_root)
    day = processing_day()

    def load_silver(domain: Domain) -> str:
        return _load_with_run_events(
            inputs, lake, domain, day, environment, source_system
        )

    run_ids = run_for_each(spark, load_silver, CORE_DOMAINS).values()
    source = get("inputs", 0)
    target = get("outputs", 0)
    subject_count_path = "facets.dataQuality.distinctCount.usubjid"
    event_cols = alias_columns(
        input_name=dataset_field(source, "name"),
        output_name=dataset_field(target, "name"),
        rows_read=run_facet("processingStats.rowsRead", "bigint"),
        rows_written=run_facet("processingStats.rowsWritten", "bigint"),
        distinct_subjects=dataset_field(target, subject_count_path, "bigint"),
    )
    return (
        parse_valid_events(read_emitted_payloads(lake))
        .filter(
            col("run_id").isin(*run_ids) & col("event_type").isin("START", "COMPLETE")
        )
        .select("job_name", "event_type", *event_cols, "run_id", "event_time")
    )


def _load_with_run_events(
    inputs: Inputs,
    lake: Lake,
    domain: Domain,
    day: date,
    environment: str,
    source_system: str,
) -> str:
    """Load one domain and return its run ID."""
    empty_bronze_df = literal_table(lake.spark, [], SCHEMAS[domain.table])
    silver_schema = standardize(domain, empty_bronze_df).schema
    table = silver_table(lake, domain)
    provenance = {"sourceSystem": source_system}
    input_facets = {
        "schema": build_schema_facet(empty_bronze_df.schema),
        "lineageInfo": provenance,
    }
    target = Dataset(
        lake.root,
        f"silver/{domain.name}",
        {"schema": build_schema_facet(silver_schema)},
    )
    with LineageRun(
        lake,
        f"bronze-to-silver-{domain.name}",
        inputs=[Dataset(inputs.folder, f"bronze/{domain.name}", input_facets)],
        outputs=[target],
        environment=environment,
        code_location=__name__,
    ) as run:
        bronze_df = inputs.read(domain.table)
        source_path = inputs.path(domain.table)
        provenance["ingestionTime"] = files.modification_time(
            lake.spark, source_path
        ).isoformat()
        counts = load_domain(lake, domain, bronze_df, day)
        run.report_progress(50)
        run.record_rows(counts.read, counts.written)
        run.record_bytes([source_path], [lake.path(table.folder(day))])
        silver_df = table.read(day, silver_schema)
        target.facets["dataQuality"] = _build_quality_facet(
            silver_df, SILVER_COLUMNS[domain], counts
        )
    return run.run_id


def _build_quality_facet(df: DataFrame, columns: list[str], counts: LoadCounts) -> dict:
    column_stats = sorted(exact_profile(df, columns).collect())
    return {
        "rowCount": counts.written,
        "columnCount": len(columns),
        "nullCount": {row.column_name: row.null_count for row in column_stats},
        "distinctCount": {row.column_name: row.distinct_count for row in column_stats},
        "validationPassRate": counts.written / counts.read if counts.read else None,
    }
