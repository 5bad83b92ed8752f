"""OpenLineage run events for the library's own jobs."""

import traceback
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from types import TracebackType
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlake import __version__
from cohortlake.sources import files
from cohortlake.sources.lake import DEVELOPMENT, Lake

EMITTED_EVENTS_PATH = "metadata/emitted_run_events"

_PRODUCER = f"urn:cohortlake:{__version__}"
_EVENT_SCHEMA_URL = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"

# OpenLineage schemas for the standard facets. Custom facets use the BaseFacet schema.
_FACET_SCHEMAS = {
    "schema": "SchemaDatasetFacet",
    "dataQuality": "DataQualityMetricsInputDatasetFacet",
    "sql": "SQLJobFacet",
    "sourceCodeLocation": "SourceCodeLocationJobFacet",
    "nominalTime": "NominalTimeRunFacet",
    "errorMessage": "ErrorMessageRunFacet",
}
_FACET_SCHEMA_URL = "https://openlineage.io/spec/facets/1-0-0/{}.json"
_BASE_FACET_URL = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/BaseFacet"


@dataclass
class Dataset:
    """An input or output table of a run, with the facets collected so far."""

    namespace: str
    name: str
    facets: dict[str, dict] = field(default_factory=dict)


def build_schema_facet(schema: StructType) -> dict:
    """Build the ``schema`` facet for a dataset."""
    return {
        "fields": [{"name": f.name, "type": f.dataType.simpleString()} for f in schema]
    }


class LineageRun:
    """Context manager that emits OpenLineage events for a job run.

    Emits START on entry. On exit, emits COMPLETE on success, FAIL with the error and stack trace
    on an exception, or ABORT on an interrupt. Each event is immediately written to its own file,
    so facets added later do not affect it.
    """

    def __init__(
        self,
        lake: Lake,
        job_name: str,
        *,
        inputs: Sequence[Dataset] = (),
        outputs: Sequence[Dataset] = (),
        environment: str = DEVELOPMENT,
        code_location: str | None = None,
        sql: str | None = None,
    ) -> None:
        self.run_id = str(uuid.uuid4())
        self._lake = lake
        self._inputs, self._outputs = inputs, outputs
        self._event_numbers = count(1)
        self._run_facets = {
            "nominalTime": {"nominalStartTime": datetime.now(UTC).isoformat()}
        }
        facets = {}
        if code_location:
            location = {"type": "python", "url": code_location, "version": __version__}
            facets["sourceCodeLocation"] = location
        if sql:
            facets["sql"] = {"query": sql}
        self._job = {
            "namespace": f"cohortlake-{environment}",
            "name": job_name,
            "facets": facets,
        }

    def __enter__(self) -> Self:
        self._emit("START")
        return self

    def __exit__(
        self,
        error_type: type[BaseException] | None,
        error: BaseException | None,
        error_traceback: TracebackType | None,
    ) -> None:
        self._run_facets["nominalTime"]["nominalEndTime"] = datetime.now(
            UTC
        ).isoformat()
        if error is None:
            self._emit("COMPLETE")
        elif isinstance(error, Exception):
            facet = {
                "message": str(error),
                "programmingLanguage": "python",
                "stackTrace": "".join(traceback.format_exception(error)),
            }
            self._emit("FAIL", {"errorMessage": facet})
        else:
            self._emit("ABORT")

    def report_progress(self, percent_complete: float) -> None:
        """Emit a RUNNING event."""
        self._emit("RUNNING", {"progress": {"percentComplete": percent_complete}})

    def record_rows(self, rows_read: int, rows_written: int) -> None:
        """Attach row counts to subsequent events."""
        stats = self._run_facets.setdefault("processingStats", {})
        stats |= {"rowsRead": rows_read, "rowsWritten": rows_written}

    def record_bytes(
        self, input_paths: Iterable[str], output_paths: Iterable[str]
    ) -> None:
        """Attach the total storage sizes of the input and output paths to subsequent events."""
        stats = self._run_facets.setdefault("processingStats", {})
        for metric, paths in (
            ("bytesRead", input_paths),
            ("bytesWritten", output_paths),
        ):
            stats[metric] = sum(files.size(self._lake.spark, path) for path in paths)

    def _emit(self, event_type: str, facets: dict[str, dict] | None = None) -> None:
        now = datetime.now(UTC)
        event = {
            "eventType": event_type,
            "eventTime": now.isoformat(),
            "producer": _PRODUCER,
            "schemaURL": _EVENT_SCHEMA_URL,
            "job": _with_facet_metadata(self._job),
            "run": _with_facet_metadata(
                {"runId": self.run_id, "facets": self._run_facets | (facets or {})}
            ),
            "inputs": [_with_facet_metadata(vars(dataset)) for dataset in self._inputs],
            "outputs": [
                _with_facet_metadata(vars(dataset)) for dataset in self._outputs
            ],
        }
        partition_dir = f"{EMITTED_EVENTS_PATH}/job_name={quote(self._job['name'], safe='')}/date={now.date()}"
        file_name = f"{self.run_id}-{next(self._event_numbers):04d}.json"
        self._lake.create_document(f"{partition_dir}/{file_name}", event)


def read_emitted_payloads(lake: Lake) -> DataFrame:
    """Read the raw JSON of every event emitted to the lake into a ``payload`` column."""
    return lake.spark.read.text(lake.path(EMITTED_EVENTS_PATH)).selectExpr(
        "value AS payload"
    )


def _with_facet_metadata(entity: dict) -> dict:
    """Return a job, run or dataset with ``_producer`` and ``_schemaURL`` added to each facet."""

    def build_metadata(name: str) -> dict:
        schema = _FACET_SCHEMAS.get(name)
        url = _FACET_SCHEMA_URL.format(schema) if schema else _BASE_FACET_URL
        return {"_producer": _PRODUCER, "_schemaURL": url}

    return entity | {
        "facets": {
            name: build_metadata(name) | f for name, f in entity["facets"].items()
        }
    }
