"""Column profiles of the bronze domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring

from cohortlake.domains import (
    ALL_DOMAINS,
    INGESTION_METADATA_COLUMNS,
    MEASUREMENT_DOMAINS,
    Domain,
)
from cohortlake.functions.dates import utc_date
from cohortlake.operators.governance.profiling import approximate_profile, exact_profile
from cohortlake.operators.relational.joins import union_all
from cohortlake.sources.inputs import Inputs


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, null and distinct counts for each source column of the bronze domains."""
    return union_all(
        _with_table_name(
            domain, exact_profile(df, df.drop(*INGESTION_METADATA_COLUMNS).columns)
        )
        for domain, df in Inputs(spark, data_dir).domains(ALL_DOMAINS).items()
    )


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the two largest domains by month and overall, approximating distinct counts for speed."""
    month = substring(utc_date("ingested_at").cast("string"), 1, 7)
    profiles_df = union_all(
        _with_table_name(domain, approximate_profile(df, month))
        for domain, df in Inputs(spark, data_dir).domains(MEASUREMENT_DOMAINS).items()
    )
    return profiles_df.withColumnRenamed("period", "arrival_month")


def _with_table_name(domain: Domain, profile_df: DataFrame) -> DataFrame:
    return profile_df.select(lit(domain.table).alias("table_name"), "*")
