"""Streaming monitors that update result tables incrementally.

Late records must always be counted, so these streams set no watermark and their state never
expires. State holds one small row per result row, plus each message ID for run states. Use the
RocksDB state store, as ``build_session`` does. Rows are partially aggregated before the shuffle,
so a hot key (day, run or event) updates its state only once per micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlake.domains import AE, CORE_DOMAINS
from cohortlake.operators.analysis.safety import check_reporting_deadlines
from cohortlake.operators.governance.quality import daily_freshness
from cohortlake.operators.governance.run_events import run_states, parse_valid_events
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.tombstones import read_tombstones, exclude_subjects
from cohortlake.streaming.runner import run_streams


def stream_freshness_daily(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Monitor each domain's daily arrivals against its freshness target."""
    inputs = Inputs(spark, data_dir)
    freshness_df = daily_freshness(
        {domain: inputs.stream(domain.table) for domain in CORE_DOMAINS}
    )
    return _run_monitor(
        Lake(spark, lake_root),
        "freshness",
        freshness_df,
        ["domain", "arrival_date"],
        interval,
    )


def stream_run_states(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Track each job run's current state, duration, row counts and errors from its run events."""
    run_states_df = run_states(
        parse_valid_events(Inputs(spark, data_dir).stream("run_events"))
    )
    return _run_monitor(
        Lake(spark, lake_root), "run_states", run_states_df, ["run_id"], interval
    )


def stream_serious_event_deadlines(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per serious adverse event, flagged if reported after the deadline."""
    alerts_df = check_reporting_deadlines(Inputs(spark, data_dir).stream(AE.table))
    return _run_monitor(
        Lake(spark, lake_root), "serious_events", alerts_df, AE.natural_key, interval
    )


def _run_monitor(
    lake: Lake,
    name: str,
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    interval: str | None,
) -> DataFrame:
    """Run the stream and upsert each micro-batch's updated groups, so replays are idempotent."""
    table = lake.atomic(f"monitoring/{name}", key_columns)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        tombstones_df = read_tombstones(lake) if "usubjid" in key_columns else None
        table.upsert(exclude_subjects(batch_df, tombstones_df))

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_streams(lake, {name: writer}, interval)
    return (
        table.read()
        if table.exists()
        else literal_table(lake.spark, [], aggregated_df.schema)
    )
