"""Pseudonymization, generalization and erasure of personal data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from cohortlake.functions.columns import alias_columns
from cohortlake.functions.dates import completed_years, parse_date
from cohortlake.functions.hashing import hmac_sha256
from cohortlake.operators.relational.joins import lookup_join, union_all

DIRECT_IDENTIFIERS = ("usubjid", "subjid")


def pseudonymize(df: DataFrame, secret: str) -> DataFrame:
    """Replace direct subject identifiers with an HMAC ``subject_token``, without a shuffle."""
    tokenized = df.withColumn(
        "subject_token", hmac_sha256(df.sparkSession, secret, "usubjid")
    )
    return tokenized.drop(*DIRECT_IDENTIFIERS)


def token_vault(tables: Iterable[DataFrame], secret: str) -> DataFrame:
    """Return one row per subject ID with its token and its row count as ``token_rows``."""
    subject_ids = union_all(df.select("usubjid") for df in tables).filter(
        isnotnull("usubjid")
    )
    token = hmac_sha256(subject_ids.sparkSession, secret, "usubjid")
    row_counts = subject_ids.groupBy("usubjid").count()
    return row_counts.select(
        "usubjid", *alias_columns(subject_token=token, token_rows="count")
    )


def generalize_quasi_identifiers(forms: DataFrame, sites: DataFrame) -> DataFrame:
    """Generalize birth date to age at consent and site to region in enrollment forms."""
    age = completed_years(parse_date("birth_date"), parse_date("consent_date"))
    return lookup_join(forms, sites.select("siteid", "region"), ["siteid"]).select(
        "form_id", "studyid", "arm", age.alias("age_at_consent"), "region"
    )


def build_tombstones(erasure_requests: DataFrame) -> DataFrame:
    """Return the distinct ``usubjid`` values of subjects who requested erasure."""
    return erasure_requests.select("usubjid").filter(isnotnull("usubjid")).distinct()


def filter_tombstoned_rows(df: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return the rows that belong to tombstoned subjects."""
    return lookup_join(df, tombstones, ["usubjid"], "left_semi")


def erasure_counts(df: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return a single row with counts of total rows, tombstoned rows and tombstoned subjects."""
    erasure_flags = tombstones.withColumn("is_erased", lit(True))
    metrics = alias_columns(
        rows_before=F.sum("count"),
        rows_erased=F.sum(when(col("is_erased"), col("count"))),
        subjects_erased=count("is_erased"),
    )
    return (
        df.groupBy("usubjid")
        .count()
        .join(erasure_flags, "usubjid", "left")
        .agg(*metrics)
        .fillna(0)
    )
