"""Archiving and analysis of run messages from external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, isnotnull, lit

from cohortlake.functions.columns import alias_columns
from cohortlake.operators.governance import run_events
from cohortlake.session import run_concurrently
from cohortlake.sources.archive import Archive
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

RUN_ARCHIVE = Archive(
    "metadata/run_events",
    key="message_id",
    dated_by="event_time",
    grouped_by={"job": "job_name"},
    daily=True,
    file_format="json",
)
INVALID_MESSAGES = Archive(
    "quarantine/run_messages", key="message_id", dated_by="received_at"
)


def run_event_archive(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse run messages into a typed log partitioned by job and date; quarantine invalid ones."""
    messages = Inputs(spark, data_dir).read("run_events")
    lake = Lake(spark, lake_root)
    valid = run_events.parse_valid_events(messages)
    invalid = (
        run_events.parse_messages(messages)
        .filter(isnotnull("problem"))
        .select(*messages.columns, "problem")
    )
    run_concurrently(
        spark,
        lambda: RUN_ARCHIVE.append(lake, valid),
        lambda: INVALID_MESSAGES.append(lake, invalid),
    )

    id_columns = "run_id job_namespace job_name event_type event_time".split()
    metrics = alias_columns(
        input_count=coalesce(array_size("inputs"), lit(0)),
        output_count=coalesce(array_size("outputs"), lit(0)),
        percent_complete=run_events.run_facet("progress.percentComplete", "double"),
    )
    archived = RUN_ARCHIVE.read(lake, valid.schema).select(
        "message_id", lit(True).alias("is_valid"), *id_columns, *metrics
    )
    quarantined = INVALID_MESSAGES.read(lake, "message_id bigint").withColumn(
        "is_valid", lit(False)
    )
    return archived.unionByName(quarantined, allowMissingColumns=True)


def dataset_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each dataset's volume changes and missed quality targets across runs."""
    messages = Inputs(spark, data_dir).read("run_events")
    return run_events.quality_history(run_events.parse_valid_events(messages))
