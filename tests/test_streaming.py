"""Tests that streaming results match batch results across row orders, micro-batches and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlake import streaming
from cohortlake.plans.ingestion import ingest_landing_to_bronze
from cohortlake.sources.archive import Archive
from cohortlake.sources.atomic_table import AtomicTable
from cohortlake.sources.inputs import BATCH_FILES_SETTING
from tests.support import (
    ADVERSE_EVENT,
    VITAL,
    assert_same_rows,
    timestamp_at,
    make_bronze_rows,
    write_input_tables,
    notice,
    run_message,
    settings,
    run_sql_file,
    collect_sorted,
)

SOURCES = {
    "stream_landing_to_bronze": ["landing_files"],
    "stream_bronze_to_silver": ["raw_vs"],
    "stream_freshness_daily": ["raw_dm", "raw_ae", "raw_vs", "raw_lb"],
    "stream_run_states": ["run_events"],
    "stream_serious_event_deadlines": ["raw_ae"],
}


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_with_out_of_order_rows_and_restarts(
    spark, odd_data, inbox, lake, name
):
    tables = {
        t: pq.read_table(Path(odd_data, f"{t}.parquet")).to_pylist()
        for t in SOURCES[name]
    }
    for rows in tables.values():
        Random(4).shuffle(rows)
    with settings(spark, {BATCH_FILES_SETTING: "1"}):
        for chunk_indexes in ([0], [1, 2], []):
            for chunk_index in chunk_indexes:
                write_input_tables(
                    inbox,
                    **{table: rows[chunk_index::3] for table, rows in tables.items()},
                )
            result_df = getattr(streaming, name)(spark, str(inbox), lake.root)
    assert_same_rows(result_df.toArrow(), run_sql_file(name, odd_data))


@pytest.mark.parametrize("name", SOURCES)
def test_stream_without_input_files_returns_empty_result(spark, inbox, name):
    for table in SOURCES[name]:
        (inbox / f"{table}.parquet").mkdir(parents=True)
    assert getattr(streaming, name)(spark, str(inbox)).count() == 0


def test_new_file_with_old_modification_time_is_not_skipped(spark, inbox, lake):
    streaming.stream_bronze_to_silver(
        spark, write_input_tables(inbox, raw_vs=make_bronze_rows(VITAL)), lake.root
    )
    data_dir = write_input_tables(inbox, raw_vs=make_bronze_rows(VITAL, first_id=2))
    os.utime(
        inbox / "raw_vs.parquet" / "part-1.parquet",
        (timestamp_at().timestamp(), timestamp_at().timestamp()),
    )
    assert collect_sorted(
        streaming.stream_bronze_to_silver(spark, data_dir, lake.root)
    ) == [(1, 2, 0, 1)]


def test_stream_with_trigger_interval_updates_table_until_stopped(spark, inbox, lake):
    alerts_table = lake.atomic("monitoring/serious_events")
    data_dir = write_input_tables(inbox, raw_ae=[])
    with ThreadPoolExecutor(1) as pool:
        run_stream = streaming.stream_serious_event_deadlines
        future = pool.submit(
            run_stream, spark, data_dir, lake.root, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for report_count in (1, 2):
                write_input_tables(
                    inbox,
                    raw_ae=make_bronze_rows(
                        {"aeser": "Y"}, first_id=report_count, **ADVERSE_EVENT
                    ),
                )
                # Wait twice: an in-flight micro-batch may miss the new file, but the next reads it.
                query.processAllAvailable()
                query.processAllAvailable()
                assert collect_sorted(
                    alerts_table.read(), "usubjid", "report_count"
                ) == [("a", report_count)]
        finally:
            query.stop()
    assert future.result().count() == 1


def run_with_a_crash(run_stream, monkeypatch, sink_class, method_name):
    """Fail a micro-batch after its write, then restart the stream to replay that batch."""
    original_write = getattr(sink_class, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(sink_class, method_name, write_and_crash)
        run_stream()
    return run_stream()


def test_landing_batch_replay_is_idempotent(spark, inbox, lake, monkeypatch):
    data_dir = write_input_tables(
        inbox, landing_files=[notice(1, "a.csv"), notice(2, "a.exe")]
    )
    run_stream = partial(streaming.stream_landing_to_bronze, spark, data_dir, lake.root)
    counts_df = run_with_a_crash(run_stream, monkeypatch, Archive, "append")
    assert collect_sorted(
        counts_df, "files_admitted", "files_refused", "bytes_admitted"
    ) == [(1, 1, 10)]


def test_stream_does_not_duplicate_file_ingested_by_batch_job(spark, inbox, lake):
    data_dir = write_input_tables(inbox, landing_files=[notice(1, "a.csv")])
    ingest_landing_to_bronze(spark, data_dir, lake.root)
    streaming.stream_landing_to_bronze(spark, data_dir, lake.root)
    assert len(list(Path(lake.path("bronze")).rglob("*.parquet"))) == 1


def test_replayed_and_late_run_events_are_counted_exactly_once(
    spark, inbox, lake, monkeypatch
):
    complete_event = run_message(3, "COMPLETE", {"processingStats": {"rowsRead": 7}})
    fail_event = run_message(2, "FAIL", {"errorMessage": {"message": "first try"}})
    streaming.stream_run_states(
        spark, write_input_tables(inbox, run_events=[complete_event]), lake.root
    )
    data_dir = write_input_tables(
        inbox, run_events=[fail_event, complete_event, run_message(1, "START")]
    )
    run_stream = partial(streaming.stream_run_states, spark, data_dir, lake.root)
    states_df = run_with_a_crash(run_stream, monkeypatch, AtomicTable, "upsert")
    assert collect_sorted(states_df) == [
        (
            "run-1",
            "load",
            "COMPLETE",
            3,
            timestamp_at(seconds=1),
            timestamp_at(seconds=3),
            2.0,
            7,
            None,
            "first try",
        )
    ]
