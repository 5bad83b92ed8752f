"""Parse OpenLineage run events and derive run states and data quality history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    map_values,
    max_by,
    posexplode,
    struct,
    try_add,
    try_subtract,
    try_variant_get,
    when,
)

from cohortlake.functions.columns import (
    ColumnOrName,
    first_matching_label,
    is_true,
    alias_columns,
)
from cohortlake.functions.dates import seconds_between, parse_timestamp
from cohortlake.functions.json_text import is_json_string, parse_json_document
from cohortlake.operators.governance.quality import PASS_RATE_TARGET
from cohortlake.operators.relational.ordering import with_nearest_value

FINAL_STATES = ("COMPLETE", "ABORT", "FAIL")
RUN_STATES = ("START", "RUNNING", *FINAL_STATES)

# Facets and datasets have no fixed schema, so they are kept as variants and one malformed entry
# cannot affect the others. The two IDs are variants because they must be strings, not coerced numbers.
PAYLOAD_SCHEMA = """struct<
    eventType: string, eventTime: string, producer: string,
    job: struct<namespace: string, name: variant, facets: variant>,
    run: struct<runId: variant, facets: variant>,
    inputs: array<variant>, outputs: array<variant>>"""
_QUALITY_FACET = """struct<
    rowCount: bigint, validationPassRate: double, nullCount: map<string, bigint>>"""


def run_facet(path: str, data_type: str) -> Column:
    """Extract a run facet field, such as ``progress.percentComplete``, from a parsed event, or null."""
    return try_variant_get("run_facets", f"$.{path}", data_type)


def dataset_field(
    dataset: ColumnOrName, path: str, data_type: str = "string"
) -> Column:
    """Extract a field, such as ``name``, from a parsed event's input or output dataset, or null."""
    return try_variant_get(dataset, f"$.{path}", data_type)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed columns, with any validation error in ``problem``."""
    event = col("document")
    fields = alias_columns(
        run_id=event["run"]["runId"].try_cast("string"),
        job_namespace=event["job"]["namespace"],
        job_name=event["job"]["name"].try_cast("string"),
        event_type=event["eventType"],
        event_time=parse_timestamp(event["eventTime"]),
        producer=event["producer"],
        job_facets=event["job"]["facets"],
        run_facets=event["run"]["facets"],
        inputs=event["inputs"],
        outputs=event["outputs"],
    )
    checks = {
        "no JSON object": col("is_complete") & event.isNotNull(),
        "no run id": is_json_string(event["run"]["runId"]),
        "no job name": is_json_string(event["job"]["name"]),
        "unknown event type": col("event_type").isin(*RUN_STATES),
        "no event time": isnotnull("event_time"),
    }
    validation_error = first_matching_label(
        {reason: ~is_true(passed) for reason, passed in checks.items()}
    )
    return (
        messages.select("*", parse_json_document("payload", PAYLOAD_SCHEMA))
        .select("*", *fields)
        .withColumn("problem", validation_error)
        .drop("document", "is_complete")
    )


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid events, without deduplicating them."""
    return parse_messages(messages).filter(isnull("problem")).drop("payload", "problem")


def run_states(events: DataFrame) -> DataFrame:
    """Compute the current state of each run from a table or stream of valid events.

    Every aggregate is a min, max or count, so arrival order does not matter and the state size per
    run is constant regardless of the number of messages.
    """
    count_fields = ("rowsRead", "rowsWritten")
    deduplicated_events = events.select(
        "message_id",
        "run_id",
        "job_name",
        "event_type",
        "event_time",
        *(
            run_facet(f"processingStats.{name}", "bigint").alias(name)
            for name in count_fields
        ),
        run_facet("errorMessage.message", "string").alias("error"),
    ).dropDuplicates(["message_id"])

    def get_latest_value(column: str, *event_types: str) -> Column:
        matches_type = col("event_type").isin(*event_types)
        return max_by(column, when(matches_type, struct("event_time", "message_id")))

    state = get_latest_value("event_type", *RUN_STATES)
    started_at = F.min(when(col("event_type") == "START", col("event_time")))
    ended_at = when(state.isin(*FINAL_STATES), F.max("event_time"))
    return deduplicated_events.groupBy("run_id").agg(
        *alias_columns(
            job_name=get_latest_value("job_name", *RUN_STATES),
            state=state,
            event_count=count("*"),
            started_at=started_at,
            ended_at=ended_at,
            duration_seconds=seconds_between(started_at, ended_at),
            rows_read=get_latest_value("rowsRead", "COMPLETE"),
            rows_written=get_latest_value("rowsWritten", "COMPLETE"),
            error_message=get_latest_value("error", "FAIL"),
        )
    )


def quality_history(events: DataFrame) -> DataFrame:
    """Return one row per output quality facet of a completed run, with the change in row count."""
    null_counts = array_compact(map_values("facet.nullCount"))
    null_cells = aggregate(null_counts, lit(0).cast("long"), try_add)
    metric_cols = alias_columns(
        message_id="message_id",
        output_position=col("index") + 1,
        dataset_namespace=dataset_field("output", "namespace"),
        dataset_name=dataset_field("output", "name"),
        event_time="event_time",
        row_count="facet.rowCount",
        pass_rate="facet.validationPassRate",
        null_cells=when(array_size(null_counts) > 0, null_cells),
        below_slo=col("facet.validationPassRate") < PASS_RATE_TARGET,
    )
    metrics_df = (
        events.filter(col("event_type") == "COMPLETE")
        .select(
            "message_id", "event_time", posexplode("outputs").alias("index", "output")
        )
        .withColumn(
            "facet", dataset_field("output", "facets.dataQuality", _QUALITY_FACET)
        )
        .filter(isnotnull("facet"))
        .select(*metric_cols)
        .distinct()
    )
    history_df = with_nearest_value(
        metrics_df,
        ["dataset_namespace", "dataset_name"],
        ["event_time", "message_id", "output_position"],
        struct("row_count"),
        "previous",
    )
    row_count_change = try_subtract("row_count", "previous.row_count")
    return history_df.withColumn("row_count_change", row_count_change).drop("previous")
