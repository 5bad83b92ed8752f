"""Ingestion of CSV, JSON and XML deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit

from cohortlake.domains import DM, VS, Domain
from cohortlake.functions.numbers import parse_integer_part
from cohortlake.operators.warehouse import deliveries, silver
from cohortlake.operators.warehouse.landing import validate_notices
from cohortlake.session import run_concurrently
from cohortlake.sources import files, landing_zone
from cohortlake.sources.daily_table import DailyTable, processing_day
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake
from cohortlake.sources.scratch import materialize

VITAL_SIGN_COLUMNS = {
    "usubjid": "string",
    "vstestcd": "string",
    "vsstresn": "double",
    "vsstresu": "string",
    "vsdtc": "string",
}


def landing_vitals_multi_format(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load CSV, JSON and XML vital signs into one bronze table and quarantine malformed records."""
    inputs = Inputs(spark, data_dir, lake_root)
    lake = Lake(spark, lake_root)
    parsed = _text_records(inputs, VS, VITAL_SIGN_COLUMNS)
    valid = parsed.filter(isnull("problem")).drop("problem", "text")
    malformed = parsed.filter(isnotnull("problem")).drop(*VITAL_SIGN_COLUMNS)
    bronze_vitals, _ = run_concurrently(
        spark,
        lambda: lake.overwrite("bronze/vs_text_deliveries", valid),
        lambda: lake.overwrite("quarantine/vs_text_deliveries", malformed),
    )
    return bronze_vitals


def silver_demographics_from_csv(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    processing_date: str | None = None,
) -> DataFrame:
    """Cast, standardize and filter demographics delivered as untyped CSV."""
    inputs = Inputs(spark, data_dir, lake_root)
    lake = Lake(spark, lake_root)
    partition_date = processing_day(processing_date)
    string_columns = dict.fromkeys(silver.SILVER_COLUMNS[DM], "string")
    records = (
        inputs.visible(_text_records(inputs, DM, string_columns))
        .withColumns({"age_text": col("age"), "age": parse_integer_part("age")})
        .withColumn("problem", coalesce("problem", silver.drop_reason(DM)))
    )
    valid = silver.standardize(DM, records.filter(isnull("problem")))
    table = DailyTable(lake, "silver/dm_csv")
    quarantine = DailyTable(lake, "quarantine/dm_csv")
    run_concurrently(
        spark,
        lambda: table.write(valid, partition_date),
        lambda: quarantine.write(records.filter(isnotnull("problem")), partition_date),
    )
    return table.read(partition_date, valid.schema)


def _text_records(
    inputs: Inputs, domain: Domain, columns: Mapping[str, str]
) -> DataFrame:
    """Parse and materialize records from notice payloads or a landing folder's accepted files."""
    notices = inputs.read("landing_files")
    if inputs.has_only_landing_folder():
        root = files.qualify_path(inputs.spark, inputs.folder)
        accepted = (
            validate_notices(notices)
            .filter("is_admitted")
            .filter(col("domain") == domain.name)
        )
        documents = landing_zone.read_text_documents(
            accepted.withColumn("path", concat(lit(f"{root}/"), "source_key"))
            .withColumnRenamed("file_extension", "file_format")
            .filter(col("file_format").isin(*deliveries.BODY_FORMATS[domain]))
        )
    else:
        documents = deliveries.extract_documents(notices, domain)
    return materialize(deliveries.read_records(documents, columns).drop("position"))
