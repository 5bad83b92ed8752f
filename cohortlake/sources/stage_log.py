"""Lineage events for job stages, which also serve as completion markers."""

import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cohortlake.sources.lake import Lake
from cohortlake.sources.schemas import SCHEMAS

STAGE_EVENTS_PATH = "metadata/stage_events"


@dataclass(frozen=True)
class Asset:
    """A table that a stage read or wrote."""

    location: str
    layer: str
    record_count: int | None = None


@dataclass(frozen=True)
class StageResult:
    """The inputs, outputs and rejected record count of a stage."""

    input_assets: list[Asset]
    output_assets: list[Asset]
    records_rejected: int = 0


@dataclass(frozen=True)
class StageLog:
    """Log of the completed stages in one job execution."""

    lake: Lake
    job_name: str
    execution_id: str

    def is_done(self, stage: str) -> bool:
        """Return whether the stage has completed in this execution."""
        return self.lake.exists(self._document(stage))

    def run_once(
        self, stage: str, event_type: str, stage_func: Callable[[], StageResult]
    ) -> None:
        """Run a stage and write its lineage event, unless that event already exists.

        The event is written last, so an interrupted stage runs again on retry. Stages must
        therefore overwrite their outputs rather than append to them.
        """
        if self.is_done(stage):
            return
        start_time = time.monotonic()
        result = stage_func()
        event = {
            "event_id": f"{self.execution_id}/{stage}",
            "event_type": event_type,
            "event_time": datetime.now(UTC).isoformat(),
            "triggered_by": f"job:{self.job_name}",
            "transformation_logic": stage,
            "validation_status": (
                "passed_with_warnings" if result.records_rejected else "passed"
            ),
            "duration_seconds": time.monotonic() - start_time,
            **asdict(result),
        }
        self.lake.create_document(self._document(stage), event)

    def result(self, stage: str) -> StageResult:
        """Load the result of a completed stage."""
        event = self.lake.read_document(self._document(stage))
        asset_lists = (
            [Asset(**asset) for asset in event[key]]
            for key in ("input_assets", "output_assets")
        )
        return StageResult(*asset_lists, event["records_rejected"])

    def _document(self, stage: str) -> str:
        return f"{STAGE_EVENTS_PATH}/execution_id={self.execution_id}/{stage}.json"


def read_stage_events(lake: Lake) -> DataFrame:
    """Read the lake's stage events with the lineage event schema, for use in lineage queries."""
    return lake.read(
        STAGE_EVENTS_PATH, f"{SCHEMAS['lineage_events']}, execution_id string", "json"
    )
