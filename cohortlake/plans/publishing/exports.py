"""File exports of the bronze domains for downstream systems."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    now,
)

from cohortlake.domains import AE, DM, LB, VS, Domain
from cohortlake.functions.columns import alias_columns
from cohortlake.session import run_for_each, run_concurrently
from cohortlake.sources.documents import literal_table
from cohortlake.sources.formats import FILE_FORMATS
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import Lake

MANIFEST = "export/manifest"

# The column in each domain most likely to contain quotes, line breaks and special characters.
_FREE_TEXT_COLUMNS = {DM: "race", AE: "aeterm", VS: "vsorres", LB: "lborres"}
_CONTROL_TOTALS_SCHEMA = """domain string, file_format string, row_count bigint, subject_count bigint,
    null_texts bigint, text_chars bigint"""


def export_domain_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the four domains as CSV, JSON and Parquet, and reconcile each export with its source.

    CSV and JSON files are gzipped because uncompressed they are many times the size of the tables.
    The manifest is written last, and only if every export's control totals match its source.
    """
    bronze = Inputs(spark, data_dir, lake_root).domains()
    lake = Lake(spark, lake_root)

    def export_domain(target: tuple[Domain, str]) -> dict:
        domain, file_format = target
        table = f"export/{file_format}/{domain.name}"
        exported = lake.overwrite(table, bronze[domain], file_format, gzip=True)
        return _compute_control_totals(domain, exported)

    export_totals, source_totals = run_concurrently(
        spark,
        lambda: run_for_each(spark, export_domain, product(bronze, FILE_FORMATS)),
        lambda: run_for_each(
            spark,
            lambda domain: _compute_control_totals(domain, bronze[domain]),
            bronze,
        ),
    )
    results = []
    for (domain, file_format), totals in export_totals.items():
        if totals != source_totals[domain]:
            raise RuntimeError(
                f"The {file_format} export of {domain.code} has {totals}, not {source_totals[domain]}"
            )
        results.append({"domain": domain.code, "file_format": file_format, **totals})

    row_counts = {
        domain.code: totals["row_count"] for domain, totals in source_totals.items()
    }
    manifest_record = {"file_formats": FILE_FORMATS, "row_counts": row_counts}
    schema = "file_formats array<string>, row_counts map<string, bigint>"
    manifest = literal_table(spark, [manifest_record], schema).withColumn(
        "exported_at", now()
    )
    lake.overwrite(MANIFEST, manifest, "json")
    return literal_table(spark, results, _CONTROL_TOTALS_SCHEMA)


def _compute_control_totals(domain: Domain, df: DataFrame) -> dict:
    text_column = _FREE_TEXT_COLUMNS[domain]
    aggregations = alias_columns(
        row_count=count("*"),
        subject_count=count_distinct("usubjid"),
        null_texts=count_if(isnull(text_column)),
        text_chars=coalesce(F.sum(length(text_column)), lit(0)),
    )
    return df.agg(*aggregations).first().asDict()
