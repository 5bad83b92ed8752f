"""Package study data and audit evidence for a regulatory submission."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from cohortlake.functions.columns import alias_columns, build_struct
from cohortlake.functions.hashing import checksum, row_hash
from cohortlake.functions.paths import safe_folder_name
from cohortlake.operators.governance import evidence
from cohortlake.operators.governance.contract_gate import validate_file_contracts
from cohortlake.operators.relational.joins import union_all
from cohortlake.operators.warehouse.silver import to_silver
from cohortlake.session import run_for_each
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

UNATTRIBUTED = "unattributed_run_events"


def regulatory_audit_package(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    study: str | None = None,
) -> DataFrame:
    """Export standardized datasets with their validation, contract, lineage and run evidence.

    Each run writes a new package, for all studies or the given one, with a folder per item
    partitioned by study. Returns the manifest: each folder with its record count and checksum,
    computed by reading the export back. Empty items are listed with a count of 0 to expose gaps in
    the evidence. Events from runs that reference no study are exported as
    ``unattributed_run_events`` with a null study ID.
    """
    inputs = Inputs(spark, data_dir, lake_root, sees_erased=True)
    lake = Lake(spark, lake_root)
    package_dir = f"submissions/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    notices_df = inputs.read("landing_files")
    unfiltered_dfs = inputs.domains()
    study_filter = col("studyid") == study if study else lit(True)
    bronze_dfs = {
        domain: inputs.visible(df.filter(study_filter))
        for domain, df in unfiltered_dfs.items()
    }

    def build_contract_results() -> DataFrame:
        # Validate each file in full, even if it contains rows from other studies.
        results_df = validate_file_contracts(
            unfiltered_dfs, notices_df, inputs.read("contract_versions")
        )
        return evidence.contract_results_by_study(bronze_dfs, results_df)

    run_events_df = evidence.run_messages_by_study(
        unfiltered_dfs, inputs.read("run_events")
    )
    item_builders = {
        **{
            f"dataset_{d.name}": partial(to_silver, d, df)
            for d, df in bronze_dfs.items()
        },
        "validation_reports": partial(evidence.file_reports_by_study, bronze_dfs),
        "contract_results": build_contract_results,
        "lineage": partial(
            evidence.lineage_events,
            bronze_dfs,
            notices_df,
            inputs.read("lineage_events"),
        ),
        "run_events": lambda: run_events_df.filter(isnotnull("studyid") & study_filter),
        UNATTRIBUTED: lambda: run_events_df.filter(isnull("studyid")),
    }

    def export_item(item: str) -> DataFrame:
        df = item_builders[item]()
        table = f"{package_dir}/{item}"
        rebalanced_df = df.withColumn("study", safe_folder_name("studyid")).hint(
            "rebalance", "study"
        )
        rebalanced_df.write.partitionBy("study").parquet(lake.path(table))
        hash_cols = alias_columns(item=lit(item), row_hash=row_hash(df.columns))
        return lake.read(table, df.schema).select("studyid", *hash_cols)

    row_hashes_df = union_all(run_for_each(spark, export_item, item_builders).values())
    return lake.overwrite(
        f"{package_dir}/manifest", _build_manifest(row_hashes_df, item_builders), "json"
    )


def _build_manifest(row_hashes_df: DataFrame, item_names: Iterable[str]) -> DataFrame:
    entry = struct(
        "item", build_struct(record_count=count("*"), checksum=checksum("row_hash"))
    )
    item_stats = try_element_at("entries", "item")
    folder = format_string("%s/study=%s", "item", safe_folder_name("studyid"))
    manifest_cols = alias_columns(
        folder=when(item_stats.isNotNull(), folder),
        record_count=coalesce(item_stats["record_count"], lit(0)),
        checksum=item_stats["checksum"],
    )
    return (
        row_hashes_df.groupBy("studyid", "item")
        .agg(entry.alias("entry"))
        .groupBy("studyid")
        .agg(map_from_entries(collect_list("entry")).alias("entries"))
        .withColumn("item", explode(lit([*item_names])))
        .filter(isnull("studyid") | (col("item") != UNATTRIBUTED))
        .select("studyid", "item", *manifest_cols)
    )
