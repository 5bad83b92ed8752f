"""Reports on vital signs, lab results and visits."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.numbers import round_statistic
from cohortlake.operators.analysis import dose_models, labs, visits, vitals
from cohortlake.plans.gold.tables import StarSchema
from cohortlake.sources.documents import literal_table


def vital_sign_trends(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Summarise blood pressure and heart rate by visit and treatment arm."""
    star = StarSchema(spark, data_dir, lake_root)
    return vitals.summarise_vital_trends(star.vitals(), star.subjects())


def vital_change_from_baseline(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return each subject's vital signs per visit, with the change from baseline."""
    star = StarSchema(spark, data_dir, lake_root)
    changes = vitals.changes_from_baseline(star.vitals(), star.subjects())
    return changes.withColumn(
        "change_from_baseline", round_statistic("change_from_baseline", 6)
    )


def blood_pressure_efficacy(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the primary efficacy analysis: baseline and end-of-treatment blood pressure per arm."""
    star = StarSchema(spark, data_dir, lake_root)
    return vitals.summarise_efficacy(star.vitals(), star.subjects())


def blood_pressure_vs_placebo(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Test each dose's mean change in systolic pressure against placebo, at every visit."""
    star = StarSchema(spark, data_dir, lake_root)
    return vitals.compare_systolic_to_placebo(star.vitals(), star.subjects())


def blood_pressure_dose_model(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Fit a dose-response model for systolic pressure, adjusted for baseline and age."""
    star = StarSchema(spark, data_dir, lake_root)
    observations = dose_models.pressure_observations(star.vitals(), star.subjects())
    fit = dose_models.fit_least_squares(
        observations, "change", dose_models.PRESSURE_FEATURES
    )
    terms = [
        {
            "term": term,
            "coefficient": fit.coefficients.get(term),
            "std_error": fit.std_errors.get(term),
            "subject_count": fit.observations,
        }
        for term in (dose_models.INTERCEPT, *dose_models.PRESSURE_FEATURES)
    ]
    schema = "term string, coefficient double, std_error double, subject_count bigint"
    return literal_table(spark, terms, schema)


def labs_outside_range_top(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, *, top: int = 100
) -> DataFrame:
    """List the flagged lab results that are furthest outside their normal range."""
    star = StarSchema(spark, data_dir, lake_root)
    return labs.top_out_of_range_results(star.labs(), star.subjects(), top)


def lab_percentiles_approx(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate percentiles per lab test and arm, to show shifts and tails not visible in means."""
    star = StarSchema(spark, data_dir, lake_root)
    return labs.summarise_lab_distributions(star.labs(), star.subjects())


def significant_lab_abnormalities(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count the subjects per arm with clinically significant liver, kidney or blood findings."""
    star = StarSchema(spark, data_dir, lake_root)
    return labs.significant_findings(star.labs(), star.subjects())


def means_by_visit_wide(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Pivot mean lab and vital-sign results per arm to one column per main visit for monitoring."""
    star = StarSchema(spark, data_dir, lake_root)
    return visits.means_by_visit(star.measurements(), star.subjects())


def visit_calendar(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build each subject's visit calendar, with study days and the gaps between visits."""
    star = StarSchema(spark, data_dir, lake_root)
    return visits.build_visit_calendar(star.measurements(), star.subjects())
