"""Standard columns, types and basic quality filters for the silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    max_by,
    nullif,
    substring,
    upper,
    when,
)
from pyspark.sql.types import DoubleType

from cohortlake.domains import AE, DM, LB, INGESTION_METADATA_COLUMNS, VS, Domain
from cohortlake.functions.columns import (
    all_of,
    all_not_null,
    first_matching_label,
    is_true,
    alias_columns,
    recode,
)
from cohortlake.functions.numbers import finite_or_null
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.versions import arrival_order, repeated_keys
from cohortlake.terminology import AGE_LIMITS, ANALYSED_SEXES, ARM_CODES

# Standard variables retained in silver, by domain.
SILVER_COLUMNS = {
    DM: """studyid domain usubjid subjid siteid age ageu sex race ethnic country arm armcd
        rfstdtc rfendtc""".split(),
    AE: """studyid domain usubjid aeseq aeterm aedecod aebodsys aesev aeser aerel aeout
        aestdtc aeendtc""".split(),
    VS: """studyid domain usubjid vsseq vstestcd vstest vsorres vsorresu vsstresn vsstresu
        vsnrind visitnum visit vsdtc""".split(),
    LB: """studyid domain usubjid lbseq lbtestcd lbtest lborres lborresu lbstresn lbstresu
        lbnrind lbornrlo lbornrhi visitnum visit lbdtc""".split(),
}

_UPPERCASE_COLUMNS = {"sex", "race", "aesev", "aeser"}
_GENDER_CODES = {"Male": "M", "Female": "F"}


def _requirements(domain: Domain) -> dict[str, Column]:
    """Return the conditions a silver row must satisfy, keyed by drop reason."""
    rules = {"missing_subject": isnotnull("usubjid")}
    if domain == DM:
        rules["invalid_age"] = col("age").between(*AGE_LIMITS)
        rules["invalid_sex"] = upper("sex").isin(*ANALYSED_SEXES)
    if domain == AE:
        rules["missing_term"] = isnotnull("aeterm")
    return rules


def passes_filters(domain: Domain) -> Column:
    """Check whether a bronze row passes the basic filters; a null condition counts as a failure."""
    return all_of(_requirements(domain).values())


def drop_reason(domain: Domain) -> Column:
    """Return the drop reason of the first filter a bronze row fails, or null if it passes all."""
    return first_matching_label(
        {reason: ~is_true(rule) for reason, rule in _requirements(domain).items()}
    )


def standardize(domain: Domain, rows: DataFrame) -> DataFrame:
    """Conform all rows to the silver schema, keeping any ingestion metadata columns."""
    schema = rows.schema

    def standardize_column(name: str) -> Column | str:
        if name == "domain":
            return lit(domain.code).alias(name)
        if name in _UPPERCASE_COLUMNS:
            return upper(name).alias(name)
        if name in ("age", domain.sequence):
            return col(name).try_cast("int").alias(name)
        return (
            finite_or_null(name).alias(name)
            if schema[name].dataType == DoubleType()
            else name
        )

    metadata_columns = [
        name for name in INGESTION_METADATA_COLUMNS if name in schema.names
    ]
    return rows.select(
        *metadata_columns, *map(standardize_column, SILVER_COLUMNS[domain])
    )


def to_silver(domain: Domain, rows: DataFrame) -> DataFrame:
    """Apply the basic filters to bronze rows and conform the result to the silver schema."""
    return standardize(domain, rows.filter(passes_filters(domain)))


def dropped_rows(domain: Domain, rows: DataFrame) -> DataFrame:
    """Return the unmodified bronze rows that fail the basic filters, with a ``drop_reason``."""
    return rows.filter(~is_true(passes_filters(domain))).withColumn(
        "drop_reason", drop_reason(domain)
    )


def find_duplicate_natural_keys(domain: Domain, rows: DataFrame) -> DataFrame:
    """Find natural keys with multiple versions, without shuffling full rows.

    Rows with a null in any key column are treated as distinct records.
    """
    latest = max_by("row_id", arrival_order()).alias("latest_row_id")
    return repeated_keys(
        rows.filter(all_not_null(*domain.natural_key)), domain.natural_key, latest
    )


def mark_superseded(
    domain: Domain, rows: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Add ``version_count`` and ``superseded_by``, which is null for a record's latest version."""
    columns = {
        "version_count": coalesce("version_count", lit(1)),
        "superseded_by": nullif("latest_row_id", "row_id"),
    }
    return (
        lookup_join(rows, duplicates, domain.natural_key)
        .withColumns(columns)
        .drop("latest_row_id")
    )


def enrollments_to_demographics(forms: DataFrame) -> DataFrame:
    """Map enrollment forms from the data capture system to the standard demographics schema."""
    subject_id = when(isnotnull("subject_no"), format_string("%04d", "subject_no"))
    dash = lit("-")
    return forms.select(
        *alias_columns(
            form_id="form_id",
            studyid="studyid",
            domain=lit(DM.code),
            usubjid=concat("studyid", dash, "siteid", dash, subject_id),
            subjid=subject_id,
            siteid="siteid",
            sex=coalesce(recode("gender", _GENDER_CODES), lit("U")),
            arm="arm",
            armcd=coalesce(recode("arm", ARM_CODES), substring("arm", 1, 5)),
        )
    )
