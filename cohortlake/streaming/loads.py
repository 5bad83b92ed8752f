"""Incremental loads that write each file or row exactly once, even across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit, now, try_sum, when

from cohortlake.domains import VS
from cohortlake.functions.columns import alias_columns
from cohortlake.functions.dates import utc_date
from cohortlake.operators.warehouse import silver
from cohortlake.plans.ingestion.landing import BRONZE_FILES, DEAD_LETTERS, ingest
from cohortlake.session import run_for_each
from cohortlake.sources.documents import literal_table
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake
from cohortlake.streaming.runner import run_streams

STREAMED_VITALS_PATH = "silver/vs_increments"
DROPPED_VITALS_PATH = "quarantine/dropped/vs_increments"

_FILE_METRICS_SCHEMA = (
    "source_system string, domain string, event_time timestamp, file_size_bytes bigint"
)


def stream_landing_to_bronze(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
    interval: str | None = None,
) -> DataFrame:
    """Ingest files as notifications arrive and return file metrics by source, domain and day.

    Each micro-batch uses the batch job's ingestion logic and tables, skipping files that are
    already ingested. The stream is therefore stateless and tolerates duplicate notifications,
    however late they arrive.
    """
    lake = Lake(spark, lake_root)
    notifications_df = Inputs(spark, data_dir).stream("landing_files")
    writer = notifications_df.writeStream.foreachBatch(
        lambda batch_df, _: ingest(lake, batch_df, environment)
    )
    run_streams(lake, {"landing_to_bronze": writer}, interval)

    admitted_df = BRONZE_FILES.read(lake, _FILE_METRICS_SCHEMA).withColumn(
        "is_admitted", lit(True)
    )
    rejected_df = DEAD_LETTERS.read(lake, _FILE_METRICS_SCHEMA).withColumn(
        "is_admitted", lit(False)
    )
    is_admitted = col("is_admitted")
    metrics = alias_columns(
        files_admitted=count_if(is_admitted),
        files_refused=count_if(~is_admitted),
        bytes_admitted=try_sum(when(is_admitted, col("file_size_bytes")).otherwise(0)),
    )
    arrival_date = utc_date("event_time").alias("arrival_date")
    return (
        admitted_df.union(rejected_df)
        .groupBy("source_system", "domain", arrival_date)
        .agg(*metrics)
    )


def stream_bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Append new bronze vital signs to silver or quarantine and return counts per source file."""
    inputs = Inputs(spark, data_dir, lake_root, sees_erased=True)
    lake = Lake(spark, lake_root)
    bronze_df = inputs.stream(VS.table)
    transforms = {
        STREAMED_VITALS_PATH: silver.to_silver,
        DROPPED_VITALS_PATH: silver.dropped_rows,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own directory, which replays overwrite and erasures purge."""
        filtered_df = inputs.visible(batch_df)
        audit_cols = {"processing_ts": now(), "processing_date": utc_date(now())}

        def write_table(table: str) -> None:
            writer = (
                transforms[table](VS, filtered_df)
                .withColumns(audit_cols)
                .write.mode("overwrite")
            )
            writer.partitionBy("processing_date").parquet(
                lake.path(f"{table}/batch={batch_id}")
            )

        run_for_each(spark, write_table, transforms)

    run_streams(
        lake,
        {STREAMED_VITALS_PATH: bronze_df.writeStream.foreachBatch(write_batch)},
        interval,
    )

    def read_output(table: str) -> DataFrame:
        schema = "file_id bigint, usubjid string"
        df = (
            lake.read(table, schema)
            if lake.exists(table)
            else literal_table(spark, [], schema)
        )
        return df.select(
            "file_id", "usubjid", lit(table == STREAMED_VITALS_PATH).alias("in_silver")
        )

    in_silver = col("in_silver")
    metrics = alias_columns(
        silver_rows=count_if(in_silver),
        quarantined_rows=count_if(~in_silver),
        subject_count=count_distinct(when(in_silver, col("usubjid"))),
    )
    output_df = read_output(STREAMED_VITALS_PATH).union(
        read_output(DROPPED_VITALS_PATH)
    )
    return output_df.groupBy("file_id").agg(*metrics)
