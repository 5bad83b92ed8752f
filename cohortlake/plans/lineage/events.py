"""Lineage event archiving, indexing and graph traversal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators.governance import lineage
from cohortlake.sources.archive import Archive
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

DEFAULT_MAX_DEPTH = 10

EVENT_ARCHIVE = Archive(
    "metadata/lineage/events",
    key="event_id",
    dated_by="event_time",
    grouped_by={"type": "event_type"},
    daily=True,
    file_format="json",
)

_ARCHIVE_COLUMNS = """event_id event_type event_date triggered_by validation_status
    duration_seconds input_count output_count records_in records_out records_rejected""".split()


def lineage_event_archive(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Add totals to lineage events and archive them idempotently, partitioned by type and date."""
    lake = Lake(spark, lake_root)
    events = lineage.with_totals(Inputs(spark, data_dir).read("lineage_events"))
    EVENT_ARCHIVE.append(lake, events)
    return EVENT_ARCHIVE.read(lake, events.select(*_ARCHIVE_COLUMNS).schema)


def lineage_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data asset registry, with a short ID and read and write counts for each asset."""
    return lineage.summarize_assets(Inputs(spark, data_dir).read("lineage_events"))


def lineage_edges(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Index lineage as a graph: one edge from each input of an event to each of its outputs."""
    edges = lineage.build_edges(Inputs(spark, data_dir).read("lineage_events"))
    return Lake(spark, lake_root).overwrite("metadata/lineage/edges", edges)


def lineage_upstream(
    spark: SparkSession,
    data_dir: str,
    *,
    starts: Sequence[str] = (),
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Find events upstream of ``starts``, which defaults to all gold and exported assets."""
    events = Inputs(spark, data_dir).read("lineage_events")
    serving_locations = lineage.locations_in_layers(
        events, lineage.OUTPUTS, ["gold", "export"]
    )
    return _search(
        lineage.LineageGraph(events, downstream=False),
        starts,
        serving_locations,
        max_depth,
    )


def lineage_downstream(
    spark: SparkSession,
    data_dir: str,
    *,
    starts: Sequence[str] = (),
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Find events downstream of ``starts``, which defaults to all landing files."""
    events = Inputs(spark, data_dir).read("lineage_events")
    landing_locations = lineage.locations_in_layers(events, lineage.INPUTS, ["landing"])
    return _search(
        lineage.LineageGraph(events, downstream=True),
        starts,
        landing_locations,
        max_depth,
    )


def _search(
    graph: lineage.LineageGraph,
    locations: Sequence[str],
    default_starts: DataFrame,
    max_depth: int,
) -> DataFrame:
    starts = default_starts
    if locations:
        rows = [{"location": location} for location in locations]
        starts = literal_table(default_starts.sparkSession, rows, "location string")
    reachable_events = graph.events_from(
        starts.selectExpr("location AS origin", "location"), max_depth
    )
    return reachable_events.selectExpr(
        "origin AS start_location", "event_id", "depth", "event_type", "triggered_by"
    )
