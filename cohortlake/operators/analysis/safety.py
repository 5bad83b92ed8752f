"""Adverse event analysis: incidence, severity, treatment arms and concomitant medications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    exp,
    get,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    upper,
    when,
)

from cohortlake.domains import AE
from cohortlake.functions.columns import all_not_null, is_true, alias_columns
from cohortlake.functions.dates import study_day, parse_date, utc_date
from cohortlake.functions.hashing import distinct_sketch, sketch_key
from cohortlake.functions.numbers import percent
from cohortlake.operators.analysis.cohort import join_subject_attributes
from cohortlake.operators.relational.intervals import find_overlapping_pairs
from cohortlake.operators.relational.joins import lookup_join
from cohortlake.operators.relational.ordering import with_row_number
from cohortlake.operators.relational.versions import arrival_order
from cohortlake.operators.warehouse.silver import passes_filters
from cohortlake.sources.scratch import materialize
from cohortlake.terminology import HIGH_DOSE, LOW_DOSE, PLACEBO, SEVERITIES

SIGNIFICANCE_LEVEL = 0.05
REPORTING_DEADLINE_DAYS = 15

EVENT_GROUP_COLUMNS = ["treatment_arm", "ae_preferred_term", "severity"]
_ARM_LABELS = {"placebo": PLACEBO, "low": LOW_DOSE, "high": HIGH_DOSE}


def is_serious() -> Column:
    """Return whether an adverse event fact is flagged as serious."""
    return col("is_serious") == "Y"


def events_per_subject(events: DataFrame) -> DataFrame:
    """Return the event count, serious event count and worst severity per subject with events."""
    severity_levels = lit(list(SEVERITIES))
    max_severity_rank = F.max(array_position(severity_levels, col("severity"))).cast(
        "int"
    )
    return events.groupBy("usubjid").agg(
        *alias_columns(
            ae_count=count("*"),
            serious_ae_count=count_if(is_serious()),
            worst_severity=get(severity_levels, max_severity_rank - 1),
        )
    )


def event_counts(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Aggregate event count, affected subjects and mean duration by arm, term and severity."""
    metrics = alias_columns(
        event_count=count("*"),
        subjects_affected=count_distinct("usubjid"),
        avg_duration_days=F.round(avg("duration_days"), 1),
    )
    return (
        join_subject_attributes(events, subjects, "treatment_arm")
        .groupBy(*EVENT_GROUP_COLUMNS)
        .agg(*metrics)
    )


def incidence_by_arm(
    events: DataFrame, subjects: DataFrame, min_events: int
) -> DataFrame:
    """Return per-arm incidence for :func:`event_counts` groups with at least ``min_events``."""
    arm_sizes = subjects.groupBy("treatment_arm").agg(count("*").alias("arm_subjects"))
    incidence = percent("subjects_affected", "arm_subjects", 2).alias(
        "pct_subjects_affected"
    )
    return (
        event_counts(events, subjects)
        .filter(col("event_count") >= min_events)
        .join(arm_sizes, "treatment_arm", "left")
        .select(
            *EVENT_GROUP_COLUMNS,
            "event_count",
            "subjects_affected",
            incidence,
            "avg_duration_days",
        )
        .orderBy(
            asc_nulls_last("treatment_arm"),
            desc("event_count"),
            *EVENT_GROUP_COLUMNS[1:],
        )
    )


def estimated_event_counts(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return exact event counts and HyperLogLog subject estimates by arm, term and severity."""
    estimate = hll_sketch_estimate(distinct_sketch(sketch_key("usubjid")))
    metrics = alias_columns(
        event_count=count("*"), subjects_estimate=least(estimate, count("*"))
    )
    grouped = join_subject_attributes(events, subjects, "treatment_arm").groupBy(
        *EVENT_GROUP_COLUMNS
    )
    return grouped.agg(*metrics).orderBy(desc("event_count"), *EVENT_GROUP_COLUMNS)


def serious_events(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """List serious events with the subject's site and arm, most recent first."""
    columns = (
        """row_id usubjid site_id treatment_arm ae_term ae_preferred_term body_system
        severity relationship outcome start_date end_date duration_days""".split()
    )
    enriched = join_subject_attributes(
        events.filter(is_serious()), subjects, "site_id", "treatment_arm"
    )
    return enriched.select(*columns).orderBy(desc_nulls_last("start_date"), "row_id")


def serious_by_body_system(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count serious events by body system, pivoted to one column per arm."""
    arm = col("treatment_arm")
    metrics = alias_columns(
        **{
            f"{label}_events": count_if(arm == name)
            for label, name in _ARM_LABELS.items()
        },
        other_events=count_if(~is_true(arm.isin(*_ARM_LABELS.values()))),
        total_events=count("*"),
        subjects_affected=count_distinct("usubjid"),
    )
    serious_with_arm = join_subject_attributes(
        events.filter(is_serious()), subjects, "treatment_arm"
    )
    return serious_with_arm.groupBy("body_system").agg(*metrics)


def detect_safety_signals(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compare each term's incidence across the three arms using Pearson's chi-square test."""
    arm = col("treatment_arm")
    randomised_subjects = subjects.filter(arm.isin(*_ARM_LABELS.values())).select(
        "usubjid", arm
    )
    arm_counts = [
        count_if(arm == name).alias(f"{label}_n") for label, name in _ARM_LABELS.items()
    ]
    term_counts = (
        events.filter(isnotnull("ae_preferred_term"))
        .select("usubjid", "ae_preferred_term")
        .distinct()
        .transform(join_subject_attributes, randomised_subjects, "treatment_arm")
        .groupBy("ae_preferred_term")
        .agg(*arm_counts)
        .withColumn(
            "arm_sizes", randomised_subjects.select(struct(*arm_counts)).scalar()
        )
    )
    cases = {label: col(f"{label}_n") for label in _ARM_LABELS}
    arm_sizes = {label: col(f"arm_sizes.{label}_n") for label in _ARM_LABELS}
    pooled_rate = try_divide(sum(cases.values()), sum(arm_sizes.values()))
    # Each arm's two contingency table cells contribute its squared deviation / binomial variance.
    chi_square = sum(
        try_divide(
            (cases[label] - size * pooled_rate) ** 2,
            size * pooled_rate * (1 - pooled_rate),
        )
        for label, size in arm_sizes.items()
    )
    percentages = {
        f"{label}_pct": percent(cases[label], size) for label, size in arm_sizes.items()
    }
    # With two degrees of freedom, the chi-square survival function is exp(-x / 2).
    return (
        term_counts.withColumns({**percentages, "chi_square": chi_square})
        .withColumn("p_value", exp(-col("chi_square") / 2))
        .withColumn("is_signal", is_true(col("p_value") < SIGNIFICANCE_LEVEL))
        .drop("arm_sizes")
    )


def derive_event_variables(reports: DataFrame, subjects: DataFrame) -> DataFrame:
    """Derive each bronze report's consecutive per-subject number, study days and seriousness."""
    is_severe_or_fatal = (upper("aesev") == "SEVERE") | (col("aeout") == "FATAL")
    serious_flag = when(is_severe_or_fatal, "Y").otherwise("N")
    derived_columns = alias_columns(
        start_date=parse_date("aestdtc"),
        end_date=parse_date("aeendtc"),
        derived_serious=serious_flag,
        serious_differs=~serious_flag.eqNullSafe(upper("aeser")),
    )
    events = reports.filter(passes_filters(AE)).select(
        "row_id", "usubjid", "aeseq", *derived_columns
    )
    sort_order = [asc_nulls_last(name) for name in ("start_date", "aeseq", "row_id")]
    numbered_events = with_row_number(events, ["usubjid"], sort_order, "event_number")
    study_days = alias_columns(
        start_day=study_day("start_date", "enrollment_date"),
        end_day=study_day("end_date", "enrollment_date"),
    )
    return lookup_join(
        numbered_events, subjects.select("usubjid", "enrollment_date"), ["usubjid"]
    ).select(
        "row_id",
        "usubjid",
        "event_number",
        *study_days,
        "derived_serious",
        "serious_differs",
    )


def join_concurrent_medications(events: DataFrame, medications: DataFrame) -> DataFrame:
    """Left join dated events to the subject's bronze medications on overlapping date ranges."""
    has_valid_dates = isnotnull("start_date") & ~is_true(
        col("end_date") < col("start_date")
    )
    dates = alias_columns(
        start_date=parse_date("cmstdtc"), end_date=parse_date("cmendtc")
    )
    valid_medications = medications.filter(all_not_null("usubjid", "cmtrt"))
    medication_intervals = valid_medications.select(
        "row_id", "usubjid", "cmtrt", *dates
    ).filter(has_valid_dates)
    event_intervals = events.selectExpr(
        "row_id AS ae_row_id",
        "usubjid",
        "ae_preferred_term AS aedecod",
        "start_date",
        "end_date",
    ).filter(has_valid_dates)
    output_columns = alias_columns(
        ae_row_id="left.ae_row_id",
        cm_row_id="right.row_id",
        usubjid="left.usubjid",
        aedecod="left.aedecod",
        cmtrt="right.cmtrt",
        started_during_event=col("right.start_date") >= col("left.start_date"),
    )
    pairs = materialize(
        find_overlapping_pairs(event_intervals, medication_intervals, "usubjid").select(
            *output_columns
        )
    )
    unmatched_events = event_intervals.join(
        pairs.select("ae_row_id").distinct(), "ae_row_id", "left_anti"
    )
    return pairs.unionByName(
        unmatched_events.drop("start_date", "end_date"), allowMissingColumns=True
    )


def check_reporting_deadlines(reports: DataFrame) -> DataFrame:
    """Check whether each serious event was reported on time, from batch or streaming bronze."""
    serious_reports = reports.filter(
        all_not_null("usubjid", "aeseq", "aeterm") & (upper("aeser") == "Y")
    )
    start_date = parse_date(min_by("aestdtc", arrival_order()))
    days_to_report = datediff(utc_date(F.min("ingested_at")), start_date)
    return serious_reports.groupBy("usubjid", "aeseq").agg(
        *alias_columns(
            report_count=count("*"),
            first_reported_at=F.min("ingested_at"),
            start_date=start_date,
            days_to_report=days_to_report,
            is_overdue=days_to_report > REPORTING_DEADLINE_DAYS,
        )
    )
