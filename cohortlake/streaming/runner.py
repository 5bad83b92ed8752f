"""Run streaming queries with checkpoints stored in the lake."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql.streaming import DataStreamWriter

from cohortlake.sources.lake import Lake

_POLL_SECONDS = 5


def run_streams(
    lake: Lake, writers: Mapping[str, DataStreamWriter], interval: str | None = None
) -> None:
    """Run named streams over all available data, or indefinitely if ``interval`` is set.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as cleanup:
        active_queries = []
        for name, writer in writers.items():
            checkpoint_path = lake.path(f"metadata/stream_progress/{name}")
            active_queries.append(
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
