"""Jobs that write de-identified copies of subject data."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlake.domains import ALL_DOMAINS, Domain
from cohortlake.operators.governance import privacy
from cohortlake.operators.relational.joins import (
    union_domains,
    with_shuffle_hash_hint,
    lookup_join,
)
from cohortlake.session import run_for_each, run_concurrently
from cohortlake.sources.inputs import Inputs
from cohortlake.sources.lake import DEVELOPMENT, Lake

SECRET_SETTING = "spark.cohortlake.pseudonym.secret"

_DEVELOPMENT_PLACEHOLDER = "development only"

logger = logging.getLogger(__name__)


def pseudonym_secret(spark: SparkSession, allow_placeholder: bool) -> str:
    """Return the configured secret or, if allowed, an insecure development-only placeholder."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    if not allow_placeholder:
        raise ValueError(
            f"{SECRET_SETTING} must be set, but for a scratch lake in development"
        )
    logger.warning(
        "%s is not set; the tokens are fit for development only", SECRET_SETTING
    )
    return _DEVELOPMENT_PLACEHOLDER


def pseudonymize_subjects(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    environment: str = DEVELOPMENT,
    vault_root: str | None = None,
) -> DataFrame:
    """Replace subject IDs in all domains with keyed tokens that keep the domains joinable.

    The ID-to-token vault is written to ``restricted/`` under ``vault_root`` (default: lake root).
    """
    secret = pseudonym_secret(
        spark, environment == DEVELOPMENT and not (lake_root or vault_root)
    )
    bronze = Inputs(spark, data_dir, lake_root).domains(ALL_DOMAINS)
    lake = Lake(spark, lake_root)
    vault_lake = Lake(spark, vault_root or lake.root)

    def write_pseudonymized(domain: Domain) -> DataFrame:
        tokenized = privacy.pseudonymize(bronze[domain], secret)
        return lake.overwrite(f"deidentified/{domain.name}", tokenized)

    token_mapping = privacy.token_vault(bronze.values(), secret)
    pseudonymized_tables, vault = run_concurrently(
        spark,
        partial(run_for_each, spark, write_pseudonymized, bronze),
        partial(vault_lake.overwrite, "restricted/token_vault", token_mapping),
    )
    tokens = union_domains(
        pseudonymized_tables, lambda _, df: df.select("row_id", "subject_token")
    )
    return lookup_join(
        tokens, with_shuffle_hash_hint(vault.drop("usubjid")), ["subject_token"]
    )


def generalize_enrollments(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """De-identify enrollments by generalizing birth date to age at consent and site to region."""
    inputs = Inputs(spark, data_dir)
    enrollments = privacy.generalize_quasi_identifiers(
        inputs.read("edc_enrollments"), inputs.read("study_sites")
    )
    return Lake(spark, lake_root).overwrite("deidentified/enrollments", enrollments)
