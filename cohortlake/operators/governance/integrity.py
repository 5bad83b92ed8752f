"""Cross-row and cross-domain integrity checks for keys, subjects, dates and terminology."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    upper,
    when,
)

from cohortlake.domains import INGESTION_METADATA_COLUMNS, Domain
from cohortlake.functions.columns import alias_columns, build_struct
from cohortlake.functions.dates import parse_date
from cohortlake.operators.relational.joins import (
    union_domains,
    with_shuffle_hash_hint,
    lookup_join,
)
from cohortlake.operators.relational.sieve import bloom_prefilter
from cohortlake.operators.relational.versions import repeated_keys
from cohortlake.terminology import CODE_LISTS, LAB_FLAGS, OUT_OF_RANGE_FLAGS


def sequence_number(domain: Domain) -> Column:
    """Return the sequence column of the domain's natural key, or null if it has none."""
    sequence = col(domain.sequence) if domain.sequence else lit(None)
    return sequence.cast("long").alias("sequence_number")


def find_duplicate_keys(domain: Domain, rows: DataFrame) -> DataFrame:
    """Find duplicate natural keys and count their rows, files and distinct variants.

    Duplicate keys are identified first, so full rows are compared only for those keys. A Bloom
    filter drops most other rows during the scan, so their payloads are never shuffled.
    """
    key_columns = domain.natural_key
    payload = struct(
        *(
            name
            for name in rows.columns
            if name not in (*INGESTION_METADATA_COLUMNS, *key_columns)
        )
    )
    metrics = alias_columns(
        row_count=count("*"),
        file_count=count_distinct("file_id"),
        variant_count=count_distinct(payload),
        first_ingested_at=F.min("ingested_at"),
        last_ingested_at=F.max("ingested_at"),
    )
    duplicate_keys = repeated_keys(rows, key_columns)
    candidates = bloom_prefilter(rows, duplicate_keys, key_columns)
    duplicates = lookup_join(
        candidates, with_shuffle_hash_hint(duplicate_keys), key_columns, "left_semi"
    )
    return duplicates.groupBy("usubjid", sequence_number(domain)).agg(*metrics)


def find_orphan_subjects(
    tables: Mapping[Domain, DataFrame], demographics: DataFrame
) -> DataFrame:
    """Find subject IDs in each domain that are null or missing from demographics."""
    subject_ids = (
        union_domains(tables, lambda _, df: df.select("usubjid", "ingested_at"))
        .groupBy("domain", "usubjid")
        .agg(
            *alias_columns(row_count=count("*"), first_ingested_at=F.min("ingested_at"))
        )
    )
    problem = when(isnull("usubjid"), "missing_id").otherwise("unknown_subject")
    return subject_ids.join(
        demographics.select("usubjid").distinct(), "usubjid", "left_anti"
    ).select(
        "domain", "usubjid", problem.alias("problem"), "row_count", "first_ingested_at"
    )


def find_events_before_enrollment(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Find bronze adverse events that start before the subject's enrollment date."""
    parsed_events = events.select(
        "row_id", "usubjid", "aeseq", parse_date("aestdtc").alias("start_date")
    )
    enrollments = subjects.select("usubjid", "site_id", "enrollment_date")
    return (
        lookup_join(parsed_events, enrollments, ["usubjid"], "inner")
        .select(
            "row_id", "usubjid", "aeseq", "site_id", "start_date", "enrollment_date"
        )
        .withColumn("days_early", datediff("enrollment_date", "start_date"))
        .filter(col("days_early") > 0)
    )


def find_terminology_violations(domain: Domain, rows: DataFrame) -> DataFrame:
    """Find values outside the domain's code lists and suggest fixes for case or padding errors."""

    def build_violation(column_name: str, terms: tuple[str, ...]) -> Column:
        normalized = trim(upper(column_name))
        violation = build_struct(
            column_name=lit(column_name),
            found_value=column_name,
            suggested_value=when(normalized.isin(*terms), normalized),
        )
        return when(~col(column_name).isin(*terms), violation)

    violations = array(
        *(build_violation(*entry) for entry in CODE_LISTS[domain.code].items())
    )
    return (
        rows.select(inline(violations))
        .filter(isnotnull("found_value"))
        .groupBy("column_name", "found_value", "suggested_value")
        .agg(count("*").alias("row_count"))
        .select("column_name", "found_value", "row_count", "suggested_value")
    )


def count_issues_by_site(
    measurements: Mapping[Domain, DataFrame], subjects: DataFrame
) -> DataFrame:
    """Count undated, out-of-range, miscoded and duplicate bronze rows by site and domain."""

    def flag_issues(domain: Domain, rows: DataFrame) -> DataFrame:
        flag = upper(domain.column("nrind"))
        return rows.select(
            "usubjid",
            when(isnotnull("usubjid"), col(domain.sequence)).alias("sequence"),
            parse_date(domain.column("dtc")).isNull().alias("missing_date"),
            flag.isin(*OUT_OF_RANGE_FLAGS).alias("outside_range"),
            (~flag.isin(*LAB_FLAGS)).alias("invalid_term"),
        )

    counts = {
        "row_count": count("*"),
        **{
            name: count_if(name)
            for name in ("missing_date", "outside_range", "invalid_term")
        },
        "duplicate_records": count("sequence") - count_distinct("sequence"),
    }
    return (
        union_domains(measurements, flag_issues)
        .groupBy("usubjid", "domain")
        .agg(*alias_columns(**counts))
        .join(subjects.select("usubjid", "site_id"), "usubjid", "left")
        .groupBy("site_id", "domain")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
