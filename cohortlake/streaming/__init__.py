"""Structured Streaming jobs that read the input tables as file streams.

By default, each job processes the files added since its last run and then stops, so it can be
scheduled like a batch job. Pass an ``interval`` such as ``"1 minute"`` to keep it running.
"""

from cohortlake.streaming.loads import stream_bronze_to_silver, stream_landing_to_bronze
from cohortlake.streaming.monitors import (
    stream_freshness_daily,
    stream_run_states,
    stream_serious_event_deadlines,
)

__all__ = [
    "stream_bronze_to_silver",
    "stream_freshness_daily",
    "stream_landing_to_bronze",
    "stream_run_states",
    "stream_serious_event_deadlines",
]
