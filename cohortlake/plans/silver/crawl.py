"""Catalog the silver tables from their Parquet footers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    format_string,
    now,
    sort_array,
    struct,
)

from cohortlake.operators.warehouse import catalog
from cohortlake.plans.silver.load import bronze_to_silver_run
from cohortlake.session import run_for_each
from cohortlake.sources.lake import Lake
from cohortlake.sources.object_store import read_parquet_footers
from cohortlake.sources.scratch import materialize

SILVER_PARTITIONS = "metadata/silver_catalog/partitions"
SILVER_CATALOG = "metadata/silver_catalog/columns"
SILVER_CATALOG_LOG = "metadata/silver_catalog/log"


def silver_catalog_crawl(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Catalog silver schemas and date partitions, logging missing entries without deleting them.

    Only file metadata is read. Each table is registered for SQL as ``silver_<name>``. If the lake
    has neither silver tables nor a silver catalog, the bronze-to-silver load runs first.
    """
    lake = Lake(spark, lake_root)
    partitions_table = lake.atomic(SILVER_PARTITIONS)
    columns_table = lake.atomic(SILVER_CATALOG)
    if not (lake.exists("silver") or partitions_table.exists()):
        bronze_to_silver_run(spark, data_dir, lake.root)
    crawled_df = materialize(
        catalog.crawl_stored_partitions(
            read_parquet_footers(spark, lake.path("silver"))
        )
    )
    for table, entries_df, merge_key in (
        (partitions_table, crawled_df.drop("columns"), catalog.DAY_KEY),
        (
            columns_table,
            catalog.crawl_stored_columns(crawled_df),
            catalog.STORED_COLUMN_KEY,
        ),
    ):
        table.replace(
            catalog.merge_catalog_entries(entries_df, table.read(), merge_key)
            if table.exists()
            else entries_df
        )
    missing_df = catalog.find_missing_entries(
        partitions_table.read(), columns_table.read()
    )
    lake.append(SILVER_CATALOG_LOG, missing_df.withColumn("crawled_at", now()), "json")

    columns_by_table = (
        columns_table.read()
        .join(crawled_df, "table_name", "left_semi")
        .groupBy("table_name")
    )
    column_def = struct(
        "position", format_string("`%s` %s", "column_name", "dtype").alias("ddl")
    )
    schema_ddl = array_join(sort_array(collect_list(column_def))["ddl"], ", ")
    schemas = dict(columns_by_table.agg(schema_ddl).collect())
    run_for_each(
        spark,
        lambda t: lake.expose_days(f"silver_{t}", f"silver/{t}", schemas[t]),
        schemas,
    )
    return columns_table.read().drop("position")
