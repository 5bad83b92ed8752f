"""Test helpers for building small input tables and comparing results against DuckDB."""

import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.registry import result_sql
from cohortlake.sources.schemas import SCHEMAS

START = datetime(2024, 1, 1, 8, tzinfo=UTC)

# Rows that pass all validation rules. Tests override fields as needed.
SUBJECT = {
    "usubjid": "a",
    "age": 40,
    "sex": "F",
    "arm": "PLACEBO",
    "rfstdtc": "2024-01-10",
}
ADVERSE_EVENT = {
    "usubjid": "a",
    "aeseq": 1,
    "aeterm": "Headache",
    "aesev": "MILD",
    "aeser": "N",
}
VITAL = {"usubjid": "a", "vsseq": 1, "vstestcd": "SYSBP", "vsstresn": 120.0}
LAB = {"usubjid": "a", "lbseq": 1, "lbtestcd": "ALT", "lbornrlo": 7.0, "lbornrhi": 56.0}


def env_path_or_skip(env_var: str, name: str) -> str:
    """Return a path under the directory set in ``env_var``, or skip the test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return os.path.join(os.environ[env_var], name)


def timestamp_at(**offset: float) -> datetime:
    """Return 2024-01-01 08:00 UTC plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_input_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_dir / ".upload")
        (table_dir / ".upload").rename(part_file)
    return str(folder)


def write_study_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Like :func:`write_input_tables`, but also write all other input tables with no rows."""
    return write_input_tables(folder, **{**dict.fromkeys(SCHEMAS, ()), **tables})


def make_bronze_rows(*rows: Mapping, first_id: int = 1, **shared: object) -> list[dict]:
    """Add ``shared`` defaults and ingestion metadata to each row.

    Rows get sequential IDs, the same file ID and ingestion timestamps one minute apart.
    """
    return [
        {
            "row_id": row_id,
            "file_id": 1,
            "ingested_at": timestamp_at(minutes=row_id),
            **shared,
            **row,
        }
        for row_id, row in enumerate(rows, start=first_id)
    ]


def notice(file_id: int, object_key: str, **values: object) -> dict:
    """Build an arrival notification for a small readable file. ``values`` override the defaults."""
    defaults = {
        "request_id": 1,
        "event_time": timestamp_at(),
        "bucket": "drop",
        "head_status": 200,
    }
    return {
        "file_id": file_id,
        "object_key": object_key,
        "size_bytes": 10,
        **defaults,
        **values,
    }


def make_contract_version(*column_specs: Mapping) -> dict:
    """Build a contract version row with ID 1 and the given column specs."""
    identity = {
        "contract_id": 1,
        "contract_name": "feed",
        "version": "1.0",
        "domain": "DM",
    }
    definition = {"compatibility_mode": "backward", "column_specs": column_specs}
    return {**identity, **definition, "created_at": timestamp_at()}


def make_lineage_event(source: str, target: str) -> dict:
    """Build a lineage event with ID ``source>target`` that reads ``source`` and writes ``target``."""
    return {
        "event_id": f"{source}>{target}",
        "event_type": "transformation",
        "event_time": timestamp_at(),
        "triggered_by": "job",
        "input_assets": [{"location": source}],
        "output_assets": [{"location": target, "record_count": 5}],
    }


def run_message(
    message_id: int, event_type: str, facets: Mapping | None = None
) -> dict:
    """Build an event message for ``run-1``, ``message_id`` seconds after ``START``."""
    event = {
        "eventType": event_type,
        "eventTime": timestamp_at(seconds=message_id).isoformat(),
        "job": {"name": "load"},
        "run": {"runId": "run-1", "facets": facets},
    }
    return {
        "message_id": message_id,
        "received_at": timestamp_at(),
        "payload": json.dumps(event),
    }


def records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def column(rows: DataFrame, name: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted(rows, name)]


def read_json_lines(folder: str) -> list[dict]:
    """Read the records from all JSON Lines files under ``folder``, in file path order."""
    texts = (
        path.read_text("utf-8") for path in sorted(Path(folder).rglob("[!.]*.json"))
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def run_sql_file(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL files against the tables in ``data_dir``."""
    return run_sql(result_sql(name), data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual_rows) == len(expected_rows)


def two_sided_t_p_value(t: float, degrees_of_freedom: float) -> float:
    """Compute the two-sided p-value of Student's t by numerically integrating its density."""
    exponent = (degrees_of_freedom + 1) / 2
    log_scale = math.lgamma(exponent) - math.lgamma(exponent - 0.5)
    grid = np.linspace(0, abs(t), 100_001)
    density = np.exp(log_scale - exponent * np.log1p(grid**2 / degrees_of_freedom))
    return 1 - 2 * np.trapezoid(density, grid) / math.sqrt(math.pi * degrees_of_freedom)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def capture_write_plans(spark: SparkSession) -> Iterator[dict[str, str]]:
    """Capture each written DataFrame's plan by output path, with auto broadcast joins disabled."""
    plans, original_save = {}, DataFrameWriter.save

    def capture_and_save(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_save(writer, path)

    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), patch.object(
        DataFrameWriter, "save", capture_and_save
    ):
        yield plans


@contextmanager
def capture_write_operators(
    spark: SparkSession, folder: Path
) -> Iterator[dict[str, set[str]]]:
    """Capture each write's physical operators by output path, including those the writer adds.

    Operators are parsed from an event log in ``folder`` and are only available after the
    context exits.
    """
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    operators = {}
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield operators
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        plan = json.dumps(json.loads(line).get("sparkPlanInfo"))
        if path_match := re.search(
            r"InsertIntoHadoopFsRelationCommand file:([^,]+)", plan
        ):
            operators[path_match[1]] = set(re.findall(r'"nodeName": "([^"]+)"', plan))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _type_names(table: pa.Table) -> list[str]:
    return [
        "instant" if getattr(dtype, "tz", None) else str(dtype)
        for dtype in table.schema.types
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]
