"""Study operations: site performance, data completeness and summary metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from cohortlake.domains import AE, DM, LB, VS, Domain
from cohortlake.functions.columns import alias_columns
from cohortlake.functions.numbers import percent, ratio
from cohortlake.operators.analysis.safety import events_per_subject, is_serious
from cohortlake.operators.relational.joins import (
    union_domains,
    lookup_join,
    combine_single_rows,
    union_all,
)
from cohortlake.terminology import DOSE_LEVELS, OUT_OF_RANGE_FLAGS

# Per gold table: the three columns to count nulls in, and the column used for completeness_pct.
_COMPLETENESS_FIELDS = {
    DM: (("age", "sex", "treatment_arm"), "treatment_arm"),
    AE: (("ae_term", "severity", "start_date"), "severity"),
    VS: (("test_code", "result_value", "measurement_date"), "result_value"),
    LB: (("test_code", "result_value", "collection_date"), "result_value"),
}
_DAYS_PER_MONTH = 30


def summarise_site_performance(subjects: DataFrame, events: DataFrame) -> DataFrame:
    """Summarise enrollment rate, adverse event reporting and completion by site.

    Site-level metrics are repeated for each country associated with the site.
    ``completed_subjects_pct`` is the percentage of subjects who completed the study.
    ``completion_rate_pct`` weights each completed subject by event count, matching the fan-out of
    a left join from subjects to events, so it may exceed 100.
    """
    site_window = Window.partitionBy("site_id")

    def sum_over_site(country_metric: Column) -> Column:
        return F.sum(country_metric).over(site_window)

    enrolled = sum_over_site(count("*"))
    first_date, last_date = (
        agg(agg("enrollment_date")).over(site_window) for agg in (F.min, F.max)
    )
    weight = when(isnotnull("end_date"), coalesce("ae_count", lit(1))).otherwise(0)
    metrics = alias_columns(
        enrolled_subjects=enrolled,
        subjects_per_month=ratio(
            enrolled * _DAYS_PER_MONTH, datediff(last_date, first_date), 2
        ),
        subjects_with_ae=sum_over_site(count("ae_count")),
        serious_ae_count=coalesce(sum_over_site(F.sum("serious_ae_count")), lit(0)),
        completed_subjects_pct=percent(sum_over_site(count("end_date")), enrolled, 1),
        completion_rate_pct=percent(sum_over_site(F.sum(weight)), enrolled, 1),
    )
    return (
        subjects.filter(isnotnull("site_id"))
        .join(events_per_subject(events), "usubjid", "left")
        .groupBy("site_id", "country")
        .agg(*metrics)
        .orderBy(desc("enrolled_subjects"), "site_id", "country")
    )


def enrollment_against_target(
    subjects: DataFrame, events: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute enrollment against target and the adverse event reporting rate by site.

    Includes every site that is registered or has subjects.
    """
    enrollment = (
        subjects.filter(isnotnull("site_id"))
        .join(events_per_subject(events), "usubjid", "left")
        .groupBy("site_id")
        .agg(*alias_columns(enrolled=count("*"), reporting=count("ae_count")))
    )
    registered_sites = sites.selectExpr(
        "siteid AS site_id", "true AS is_registered", "country", "enrollment_target"
    )
    enrolled = coalesce("enrolled", lit(0))
    target = col("enrollment_target")
    return registered_sites.join(enrollment, "site_id", "full").select(
        *alias_columns(
            site_id="site_id",
            is_registered=isnotnull("is_registered"),
            country="country",
            enrollment_target=target,
            enrolled=enrolled,
            pct_of_target=when(target > 0, percent(enrolled, target, 0)),
            ae_reporting_pct=percent("reporting", enrolled, 0),
        )
    )


def summarise_completeness(gold_tables: Mapping[Domain, DataFrame]) -> DataFrame:
    """Report null counts and completeness for each gold table.

    ``null_age``, ``null_sex`` and ``null_arm`` are named after the subject table's columns; other
    domains reuse these names for their own columns in ``_COMPLETENESS_FIELDS``.
    """

    def count_nulls(column: str) -> Column:
        return F.sum(isnull(column).cast("long"))

    def summarise_domain(domain: Domain, df: DataFrame) -> DataFrame:
        null_check_cols, completeness_col = _COMPLETENESS_FIELDS[domain]
        metrics = alias_columns(
            domain=lit(f"{domain.title} ({domain.code})"),
            total_records=count("*"),
            null_usubjid=count_nulls("usubjid"),
            **dict(
                zip(
                    ("null_age", "null_sex", "null_arm"),
                    map(count_nulls, null_check_cols),
                )
            ),
            completeness_pct=percent(count(completeness_col), count("*"), 1),
        )
        return df.agg(*metrics)

    return union_all(summarise_domain(domain, df) for domain, df in gold_tables.items())


def summarise_study(gold_tables: Mapping[Domain, DataFrame]) -> DataFrame:
    """Summarise enrollment, safety, volume and arms in one row, scanning each gold table once."""
    arm_counts = {
        f"{arm.lower()}_count": count_if(col("treatment_arm") == arm)
        for arm in DOSE_LEVELS
    }
    enrollment_metrics = alias_columns(
        total_enrolled=count("*"), active_sites=count_distinct("site_id")
    )
    safety_metrics = alias_columns(
        total_aes=count("*"),
        total_saes=count_if(is_serious()),
        subjects_with_sae=count_distinct(when(is_serious(), col("usubjid"))),
    )
    summary = combine_single_rows(
        gold_tables[DM].agg(*enrollment_metrics, *alias_columns(**arm_counts)),
        gold_tables[AE].agg(*safety_metrics),
        gold_tables[VS].agg(count("*").alias("total_vital_signs")),
        gold_tables[LB].agg(count("*").alias("total_lab_results")),
    )
    return summary.select(*summary.drop(*arm_counts).columns, *arm_counts)


def subject_overview(
    subjects: DataFrame, events: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return one row per subject with counts of adverse events, vital signs and lab results."""
    is_lab = col("domain") == LB.code
    is_abnormal = col("normal_range_indicator").isin(*OUT_OF_RANGE_FLAGS)
    counts = {
        "vital_count": count_if(~is_lab),
        "lab_count": count_if(is_lab),
        "abnormal_lab_count": count_if(is_lab & is_abnormal),
    }
    measurement_stats = measurements.groupBy("usubjid").agg(
        *alias_columns(**counts, last_measured=F.max("measured_on"))
    )
    return (
        subjects.select("usubjid", "site_id", "treatment_arm")
        .join(events_per_subject(events), "usubjid", "left")
        .join(measurement_stats, "usubjid", "left")
        .fillna(0, ["ae_count", "serious_ae_count", *counts])
    )


def volume_by_region_and_quarter(
    facts: Mapping[Domain, DataFrame], sites: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate facts with site and date keys by region and quarter, counting each exactly once."""
    keys = ["usubjid", "site_key", "date_key"]
    daily_groups = union_domains(facts, lambda _, df: df.select(*keys)).groupBy(
        "domain", *keys
    )
    with_quarter = lookup_join(
        daily_groups.count(), dates.select("date_key", "year", "quarter"), ["date_key"]
    )
    with_region = lookup_join(
        with_quarter, sites.select("site_key", "site_id", "region"), ["site_key"]
    )
    return with_region.groupBy("domain", "region", "year", "quarter").agg(
        *alias_columns(
            record_count=F.sum("count"),
            subject_count=count_distinct("usubjid"),
            site_count=count_distinct("site_id"),
        )
    )
