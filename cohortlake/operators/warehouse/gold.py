"""Dimension, fact and summary tables of the star schema, built from the silver layer.

Surrogate keys are derived from unique bronze row ids. Unlike hashes they cannot collide at any
scale, and unlike sequential ids they need no global sort and are stable across reruns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    dayofmonth,
    explode,
    isnotnull,
    min_by,
    month,
    quarter,
    sequence,
    substring,
    unix_date,
    weekday,
    year,
)

from cohortlake.domains import AE, LB, VS, Domain
from cohortlake.functions.columns import alias_columns
from cohortlake.functions.dates import date_key, parse_date
from cohortlake.operators.relational.joins import (
    with_shuffle_hash_hint,
    lookup_join,
    union_all,
)
from cohortlake.operators.relational.versions import arrival_order, current_versions

# Annual holidays (MM-dd), used unless a job supplies its own calendar.
DEFAULT_HOLIDAYS = ("01-01", "12-25")


@dataclass(frozen=True)
class Fact:
    """A fact table's name, surrogate key column and date column."""

    table: str
    key: str
    date: str


FACTS = {
    AE: Fact("fact_adverse_events", "ae_key", "start_date"),
    VS: Fact("fact_vital_signs", "vs_key", "measurement_date"),
    LB: Fact("fact_lab_results", "lb_key", "collection_date"),
}


def subject_keys(demographics: DataFrame) -> DataFrame:
    """Map each ``usubjid`` to its ``subject_key``, the id of its first row valid for silver."""
    return demographics.groupBy("usubjid").agg(_first_row_id())


def with_existing_subject_keys(subjects: DataFrame, existing: DataFrame) -> DataFrame:
    """Reuse the ``subject_key`` of each subject already present in ``existing``."""
    keys = with_shuffle_hash_hint(existing.selectExpr("usubjid", "subject_key AS _key"))
    joined = lookup_join(subjects, keys, ["usubjid"])
    return joined.withColumn("subject_key", coalesce("_key", "subject_key")).drop(
        "_key"
    )


def build_subject_dimension(
    demographics: DataFrame, order: Column | None = None
) -> DataFrame:
    """Build one row per subject from its latest silver row, keyed as in :func:`subject_keys`."""
    attributes = alias_columns(
        study_id="studyid",
        subject_id="subjid",
        site_id="siteid",
        age="age",
        sex="sex",
        race="race",
        ethnicity="ethnic",
        country="country",
        treatment_arm="arm",
        treatment_arm_code="armcd",
        enrollment_date=parse_date("rfstdtc"),
        end_date=parse_date("rfendtc"),
    )
    return current_versions(
        demographics, ["usubjid"], _first_row_id(), order=order
    ).select(
        "subject_key",
        "usubjid",
        *attributes,
        "row_id",
        "ingested_at",
        "first_ingested_at",
    )


def build_site_dimension(subjects: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one row per site and country in ``subjects``, keyed by its minimum ``subject_key``."""
    site_keys = subjects.groupBy("site_id", "country").agg(
        F.min("subject_key").alias("site_key")
    )
    # Each window partition has only one row per country, regardless of the site's subject count.
    conflict = (count("*").over(Window.partitionBy("site_id")) > 1).alias(
        "country_conflict"
    )
    enriched = lookup_join(
        site_keys, sites.selectExpr("siteid AS site_id", "region"), ["site_id"]
    )
    return enriched.select("site_key", "site_id", "country", "region", conflict)


def build_date_dimension(
    facts: Mapping[Domain, DataFrame], holidays: Sequence[str] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Build one row per day from the earliest to the latest fact date.

    Specify recurring holidays as ``MM-dd`` and one-off holidays as ``yyyy-MM-dd``.
    """
    dates = union_all(
        df.select(FACTS[domain].date).toDF("day") for domain, df in facts.items()
    )
    span = dates.agg(
        sequence(unix_date(F.min("day")), unix_date(F.max("day"))).alias("days")
    )
    day = date_from_unix_date("day_number")
    date_str = day.cast("string")
    return span.select(explode("days").alias("day_number")).select(
        *alias_columns(
            date_key=date_key(day),
            full_date=day,
            year=year(day),
            quarter=quarter(day),
            month=month(day),
            day=dayofmonth(day),
            is_weekend=weekday(day) >= 5,
            is_holiday=date_str.isin([*holidays])
            | substring(date_str, 6, 5).isin([*holidays]),
        )
    )


def to_fact_rows(domain: Domain, silver: DataFrame) -> DataFrame:
    """Map a domain's silver rows to gold column names and parsed dates, without dimension keys."""
    columns = _event_columns() if domain == AE else _measurement_columns(domain)
    key = col("row_id").alias(FACTS[domain].key)
    return silver.select("row_id", key, "usubjid", *columns, "ingested_at")


def link_subjects(facts: DataFrame, subjects: DataFrame) -> DataFrame:
    """Insert ``subject_key`` and ``has_subject`` before ``usubjid``, keeping unmatched facts."""
    columns = [
        name for name in facts.columns if name not in ("subject_key", "has_subject")
    ]
    insert_at = columns.index("usubjid")
    keys = with_shuffle_hash_hint(subjects.select("usubjid", "subject_key"))
    joined = lookup_join(facts.select(*columns), keys, ["usubjid"])
    has_subject = isnotnull("subject_key").alias("has_subject")
    return joined.select(
        *columns[:insert_at], "subject_key", has_subject, *columns[insert_at:]
    )


def with_site_key(subjects: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``site_key`` to each subject by joining on site and country."""
    join_keys = ["site_id", "country"]
    return lookup_join(subjects, sites.select(*join_keys, "site_key"), join_keys)


def link_all_dimensions(
    domain: Domain, facts: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add ``subject_key``, ``site_key`` and ``date_key``; each is null if there is no match.

    Needs only one join: ``subjects`` supplies ``site_key``, and ``date_key`` comes from the date.
    """
    keys = subjects.select("usubjid", "subject_key", "site_key")
    return lookup_join(facts, keys, ["usubjid"]).withColumn(
        "date_key", date_key(FACTS[domain].date)
    )


def subjects_by_site(subjects: DataFrame) -> DataFrame:
    """Aggregate subject counts and age statistics by site and treatment arm."""
    return subjects.groupBy("site_id", "treatment_arm").agg(
        *alias_columns(
            subject_count=count("*"),
            avg_age=avg("age"),
            min_age=F.min("age"),
            max_age=F.max("age"),
        )
    )


def _first_row_id() -> Column:
    return min_by("row_id", arrival_order()).alias("subject_key")


def _event_columns() -> list[Column]:
    start = parse_date("aestdtc")
    end = parse_date("aeendtc")
    return alias_columns(
        ae_sequence="aeseq",
        ae_term="aeterm",
        ae_preferred_term="aedecod",
        body_system="aebodsys",
        severity="aesev",
        is_serious="aeser",
        relationship="aerel",
        outcome="aeout",
        start_date=start,
        end_date=end,
        duration_days=datediff(end, start),
    )


def _measurement_columns(domain: Domain) -> list[Column]:
    lab_range = {"normal_range_low": "lbornrlo", "normal_range_high": "lbornrhi"}
    return alias_columns(
        test_code=domain.column("testcd"),
        test_name=domain.column("test"),
        result_value=domain.column("stresn"),
        result_unit=domain.column("stresu"),
        normal_range_indicator=domain.column("nrind"),
        **(lab_range if domain == LB else {}),
        visit_number="visitnum",
        visit_name="visit",
        **{FACTS[domain].date: parse_date(domain.column("dtc"))},
    )
