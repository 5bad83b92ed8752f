"""Lineage graph with assets as nodes and edges from each event's inputs to its outputs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    md5,
    min_by,
    size,
    struct,
    substring,
    try_add,
    unix_micros,
    when,
)

from cohortlake.functions.columns import is_true, alias_columns
from cohortlake.functions.dates import utc_date
from cohortlake.functions.paths import decode_key, basename, object_location
from cohortlake.operators.relational.graph import follow_edges, find_reachable_nodes
from cohortlake.operators.relational.joins import lookup_join, union_all
from cohortlake.operators.relational.partners import SaltedJoinSide
from cohortlake.session import run_for_each
from cohortlake.sources.scratch import materialize

INPUTS = "input_assets"
OUTPUTS = "output_assets"

_SMALL_LOCATION_COUNT = 4


def with_totals(events: DataFrame) -> DataFrame:
    """Add each event's date, asset counts and record totals."""

    def count_assets(asset_column: str) -> Column:
        return coalesce(array_size(asset_column), lit(0))

    def sum_records(asset_column: str) -> Column:
        counts = coalesce(array_compact(f"{asset_column}.record_count"), array())
        return aggregate(counts, lit(0).cast("long"), try_add)

    return events.withColumns(
        {
            "event_date": utc_date("event_time"),
            "input_count": count_assets(INPUTS),
            "output_count": count_assets(OUTPUTS),
            "records_in": sum_records(INPUTS),
            "records_out": sum_records(OUTPUTS),
            "records_rejected": coalesce("records_rejected", lit(0)),
        }
    )


def summarize_assets(events: DataFrame) -> DataFrame:
    """Return one row per location with its latest layer and its producer and consumer counts."""

    def explode_assets(asset_column: str) -> DataFrame:
        is_output = lit(asset_column == OUTPUTS).alias("is_output")
        return events.select("event_id", "event_time", is_output, inline(asset_column))

    asset_references = (
        explode_assets(INPUTS)
        .union(explode_assets(OUTPUTS))
        .filter(isnotnull("location"))
        .groupBy("location", "event_id", "event_time", "is_output")
        .agg(F.min("layer").alias("layer"))
    )
    latest_first = when(isnotnull("layer"), struct(-unix_micros("event_time"), "layer"))
    return asset_references.groupBy("location").agg(
        *alias_columns(
            asset_id=substring(md5("location"), 1, 12),
            asset_name=basename("location"),
            layer=min_by("layer", latest_first),
            producer_count=count_if("is_output"),
            consumer_count=count_if(~col("is_output")),
            first_seen=F.min("event_time"),
            last_seen=F.max("event_time"),
        )
    )


def build_edges(events: DataFrame) -> DataFrame:
    """Build one edge for each input-output pair of every event."""
    return (
        _deduplicate_events(events, "event_type", "event_time")
        .withColumn("source_location", explode(INPUTS))
        .withColumn("target_location", explode(OUTPUTS))
        .select(
            "event_id", "source_location", "target_location", "event_type", "event_time"
        )
    )


def locations_in_layers(
    events: DataFrame, asset_column: str, layers: Sequence[str]
) -> DataFrame:
    """Return each distinct ``location`` in ``asset_column`` whose layer is in ``layers``."""
    assets = events.select(inline(asset_column)).filter(col("layer").isin(*layers))
    return assets.select("location").filter(isnotnull("location")).distinct()


def source_locations(
    tables: Iterable[DataFrame], origin_column: str, notices: DataFrame
) -> DataFrame:
    """Map each value of ``origin_column``, as ``origin``, to its source files' ``location``."""
    files = union_all(
        df.select(col(origin_column).alias("origin"), "file_id") for df in tables
    )
    location = object_location("bucket", decode_key("object_key")).alias("location")
    landed_files = notices.select("file_id", "bucket", "object_key").distinct()
    return lookup_join(files.distinct(), landed_files, ["file_id"], "inner").select(
        "origin", location
    )


class LineageGraph:
    """Upstream or downstream lineage edges, materialized once and traversed from many origins.

    Traversals take ``start_nodes`` with ``origin`` and ``location`` columns. Most events need one
    join, from each source location to each target. A wide event, with many inputs and outputs,
    becomes an intermediate node: it needs two joins, but only m + n edges instead of m * n.
    """

    def __init__(self, events: DataFrame, *, downstream: bool) -> None:
        source_column, target_column = (
            (INPUTS, OUTPUTS) if downstream else (OUTPUTS, INPUTS)
        )
        unique_events = materialize(
            _deduplicate_events(events, "event_type", "triggered_by")
        )
        is_wide = is_true(
            (size(source_column) > _SMALL_LOCATION_COUNT)
            & (size(target_column) > _SMALL_LOCATION_COUNT)
        )
        next_node = explode(target_column).alias("next_node")
        events_by_source = unique_events.withColumn("node", explode(source_column))
        edges_by_type = {
            "entering": events_by_source.drop(INPUTS, OUTPUTS),
            "across": events_by_source.filter(~is_wide).select("node", next_node),
        }
        if not unique_events.filter(is_wide).isEmpty():
            wide_events = unique_events.filter(is_wide).withColumnRenamed(
                "event_id", "node"
            )
            edges_by_type["into_wide"] = events_by_source.filter(is_wide).selectExpr(
                "node", "event_id AS next_node"
            )
            edges_by_type["out_of_wide"] = wide_events.select("node", next_node)
        spark = events.sparkSession
        self._links = run_for_each(
            spark,
            lambda edge_type: SaltedJoinSide(edges_by_type[edge_type], ["node"]),
            edges_by_type,
        )

    def locations_from(
        self, start_nodes: DataFrame, max_depth: int | None = None
    ) -> DataFrame:
        """Return reachable locations per origin with minimum ``depth`` (0 for start nodes)."""
        return self._search(start_nodes, max_depth).withColumnRenamed(
            "node", "location"
        )

    def events_from(
        self, start_nodes: DataFrame, max_depth: int | None = None
    ) -> DataFrame:
        """Return reachable events per origin with minimum ``depth`` (0 next to a start node)."""
        reachable_events = self._links["entering"].joined_to(
            self._search(start_nodes, max_depth)
        )
        grouped = reachable_events.groupBy(
            "origin", "event_id", "event_type", "triggered_by"
        )
        return grouped.agg(F.min("depth").alias("depth"))

    def _search(self, start_nodes: DataFrame, max_depth: int | None) -> DataFrame:
        return find_reachable_nodes(
            start_nodes.selectExpr("origin", "location AS node"),
            self._advance,
            max_depth,
        )

    def _advance(self, frontier: DataFrame) -> DataFrame:
        neighbours = follow_edges(frontier, self._links["across"])
        if "into_wide" not in self._links:
            return neighbours
        wide_events = follow_edges(frontier, self._links["into_wide"]).distinct()
        return neighbours.union(follow_edges(wide_events, self._links["out_of_wide"]))


def _deduplicate_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate events after reducing their asset arrays to distinct locations."""
    locations = {
        column: array_distinct(array_compact(f"{column}.location"))
        for column in (INPUTS, OUTPUTS)
    }
    return events.select(
        "event_id", *extra_columns, *alias_columns(**locations)
    ).distinct()
