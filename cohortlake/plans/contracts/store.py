"""Contract registry and version comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lead, size

from cohortlake.functions.columns import alias_columns
from cohortlake.operators.governance import schema_changes
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

CONTRACT_DOCUMENTS = "metadata/schemas"


def contract_registry(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write contracts as JSON, then reload and list them with schema hashes and file counts."""
    inputs = Inputs(spark, data_dir)
    contracts = inputs.read("contract_versions")
    reloaded = Lake(spark, lake_root).overwrite(CONTRACT_DOCUMENTS, contracts, "json")
    files = inputs.read("landing_files").groupBy("contract_id")
    derived_columns = alias_columns(
        column_count=size("column_specs"),
        schema_hash=schema_changes.schema_hash(col("column_specs")),
        is_current=lead("contract_id").over(schema_changes.version_window()).isNull(),
    )
    return (
        reloaded.select("contract_id", "contract_name", "version", *derived_columns)
        .join(
            files.agg(count_distinct("file_id").alias("file_count")),
            "contract_id",
            "left",
        )
        .fillna(0, ["file_count"])
    )


def contract_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each contract version's columns, types and constraints against the previous version."""
    return schema_changes.diff_contract_versions(
        Inputs(spark, data_dir).read("contract_versions")
    )
