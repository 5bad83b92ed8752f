"""Vital sign trends across visits and treatment effects on blood pressure."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from cohortlake.functions.columns import all_not_null, alias_columns, build_struct
from cohortlake.functions.numbers import (
    FLOAT_TOLERANCE,
    round_statistic,
    student_t_p_value,
)
from cohortlake.operators.analysis.cohort import join_subject_attributes
from cohortlake.terminology import (
    BASELINE,
    DOSE_LEVELS,
    END_OF_TREATMENT,
    PHYSIOLOGICAL_LIMITS,
    PLACEBO,
    SCREENING,
)

PRESSURE_TESTS = ("SYSBP", "DIABP")
TRENDED_TESTS = (*PRESSURE_TESTS, "HR")


def filter_plausible_systolic(vitals: DataFrame) -> DataFrame:
    """Return the systolic blood pressure readings within physiological limits."""
    is_plausible = col("result_value").between(*PHYSIOLOGICAL_LIMITS["SYSBP"])
    return vitals.filter((col("test_code") == "SYSBP") & is_plausible)


def summarise_vital_trends(vitals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute summary statistics for blood pressure and heart rate by arm and visit."""
    flag = col("normal_range_indicator")
    metrics = alias_columns(
        measurement_count=count("*"),
        avg_value=round_statistic(avg("result_value"), 2),
        std_dev=round_statistic(stddev_samp("result_value"), 2),
        min_value=F.min("result_value"),
        max_value=F.max("result_value"),
        high_count=count_if(flag == "HIGH"),
        low_count=count_if(flag == "LOW"),
    )
    return (
        vitals.filter(col("test_code").isin(*TRENDED_TESTS))
        .transform(join_subject_attributes, subjects, "treatment_arm")
        .groupBy(
            "treatment_arm", "test_code", "test_name", "visit_name", "visit_number"
        )
        .agg(*metrics)
        .orderBy(*map(asc_nulls_last, ("treatment_arm", "test_code", "visit_number")))
    )


def baseline_and_endpoint(vitals: DataFrame) -> DataFrame:
    """Return baseline and end-of-treatment means per subject and test with rows at both visits."""
    visit = col("visit_name")
    metrics = alias_columns(
        baseline=avg(when(visit == BASELINE, col("result_value"))),
        endpoint=avg(when(visit == END_OF_TREATMENT, col("result_value"))),
        has_both=bool_or(visit == BASELINE) & bool_or(visit == END_OF_TREATMENT),
    )
    filtered_vitals = vitals.filter(visit.isin(BASELINE, END_OF_TREATMENT))
    return (
        filtered_vitals.groupBy("usubjid", "test_code")
        .agg(*metrics)
        .filter("has_both")
        .drop("has_both")
    )


def summarise_efficacy(vitals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute mean pre- and post-treatment blood pressure by arm, weighting subjects equally."""
    change = col("endpoint") - col("baseline")
    subject_metrics = {
        "avg_baseline": col("baseline"),
        "avg_endpoint": col("endpoint"),
        "avg_change": change,
        "pct_change": try_divide(change, "baseline") * 100,
    }
    means = {
        name: round_statistic(avg(value), 1) for name, value in subject_metrics.items()
    }
    return (
        baseline_and_endpoint(vitals.filter(col("test_code").isin(*PRESSURE_TESTS)))
        .join(subjects.select("usubjid", "treatment_arm"), "usubjid")
        .groupBy("treatment_arm", "test_code")
        .agg(*alias_columns(subject_count=count("*"), **means))
        .orderBy(asc_nulls_last("treatment_arm"), "test_code")
    )


def changes_from_baseline(vitals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the mean reading and unrounded change from baseline per subject, test and visit."""
    group_keys = ["usubjid", "test_code", "visit_name"]
    visit_means = (
        vitals.filter(all_not_null("test_code", "visit_name", "result_value"))
        .groupBy(*group_keys)
        .agg(*alias_columns(reading_count=count("*"), mean_value=avg("result_value")))
    )
    # Pre-aggregation limits the window to one row per visit, regardless of reading count.
    baseline = F.max(when(col("visit_name") == BASELINE, col("mean_value"))).over(
        Window.partitionBy("usubjid", "test_code")
    )
    return (
        join_subject_attributes(
            visit_means.withColumn("baseline_value", baseline),
            subjects,
            "treatment_arm",
        )
        .select(
            *group_keys,
            "treatment_arm",
            "reading_count",
            "mean_value",
            "baseline_value"
        )
        .withColumn("change_from_baseline", col("mean_value") - col("baseline_value"))
    )


def compare_systolic_to_placebo(vitals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Test each dose's mean change in systolic pressure against placebo at each visit."""
    arm = col("treatment_arm")
    change = col("change_from_baseline")
    summary = build_struct(n=count("*"), mean=avg(change), variance=var_samp(change))
    arm_stats = (
        changes_from_baseline(filter_plausible_systolic(vitals), subjects)
        .filter(arm.isin(*DOSE_LEVELS) & change.isNotNull())
        .filter(~col("visit_name").isin(SCREENING, BASELINE))
        .groupBy(arm, "visit_name")
        .agg(summary.alias("treated"))
    )
    treated = col("treated")
    control = col("control")
    placebo_stats = F.max(when(arm == PLACEBO, treated)).over(
        Window.partitionBy("visit_name")
    )
    comparison_columns = alias_columns(
        subject_count=treated["n"],
        mean_change=treated["mean"],
        placebo_count=coalesce(control["n"], lit(0)),
        placebo_mean_change=control["mean"],
        difference=treated["mean"] - control["mean"],
        p_value=F.round(_welch_p_value(treated, control), 4),
    )
    active_arms = arm_stats.withColumn("control", placebo_stats).filter(arm != PLACEBO)
    return active_arms.select(arm, "visit_name", *comparison_columns)


def _welch_p_value(stats_a: Column, stats_b: Column) -> Column:
    """Return the Welch's t-test p-value, or null if either variance is null or both are near 0."""
    squared_se_a, squared_se_b = (
        stats["variance"] / stats["n"] for stats in (stats_a, stats_b)
    )
    squared_se = squared_se_a + squared_se_b
    t_statistic = try_divide(stats_a["mean"] - stats_b["mean"], sqrt(squared_se))
    degrees_of_freedom = try_divide(
        squared_se**2,
        try_divide(squared_se_a**2, stats_a["n"] - 1)
        + try_divide(squared_se_b**2, stats_b["n"] - 1),
    )
    has_variance = sqrt(stats_a["variance"] + stats_b["variance"]) > FLOAT_TOLERANCE
    return when(has_variance, student_t_p_value(t_statistic, degrees_of_freedom))
