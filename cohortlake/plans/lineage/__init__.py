"""Jobs that archive, index and query lineage events and run messages."""

from cohortlake.plans.lineage.events import (
    lineage_assets,
    lineage_downstream,
    lineage_edges,
    lineage_event_archive,
    lineage_upstream,
)
from cohortlake.plans.lineage.runs import dataset_quality_history, run_event_archive

__all__ = [
    "dataset_quality_history",
    "lineage_assets",
    "lineage_downstream",
    "lineage_edges",
    "lineage_event_archive",
    "lineage_upstream",
    "run_event_archive",
]
