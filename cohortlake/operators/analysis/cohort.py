"""Cohort enrollment and demographic summaries, and joins from facts to subject attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if, stddev_samp

from cohortlake.functions.columns import alias_columns
from cohortlake.functions.numbers import percent, round_statistic
from cohortlake.operators.relational.joins import lookup_join

CATEGORICAL_COLUMNS = ("treatment_arm", "sex", "race", "ethnicity", "country")


def join_subject_attributes(
    facts: DataFrame, subjects: DataFrame, *attributes: str
) -> DataFrame:
    """Add the given subject attributes to facts, dropping rows with no enrolled subject."""
    return lookup_join(
        facts, subjects.select("usubjid", *attributes), ["usubjid"], "inner"
    )


def enrollment_by_site(subjects: DataFrame) -> DataFrame:
    """Summarise subject counts, age, sex and enrollment dates by site and treatment arm."""
    metrics = alias_columns(
        subject_count=count("*"),
        avg_age=F.round(avg("age"), 1),
        min_age=F.min("age"),
        max_age=F.max("age"),
        male_count=count_if(col("sex") == "M"),
        female_count=count_if(col("sex") == "F"),
        first_enrollment=F.min("enrollment_date"),
        last_enrollment=F.max("enrollment_date"),
    )
    group_cols = ["site_id", "treatment_arm"]
    return (
        subjects.groupBy(*group_cols)
        .agg(*metrics)
        .orderBy(*map(asc_nulls_last, group_cols))
    )


def demographics_by_arm(subjects: DataFrame) -> DataFrame:
    """Summarise age, sex and race by treatment arm, with a total row even for empty input."""

    def count_matching(column: str, value: str) -> Column:
        return F.sum(col("subjects") * col(column).eqNullSafe(value).cast("long"))

    n = count("subjects")
    metrics = alias_columns(
        n=n,
        age_mean=F.round(avg("age"), 1),
        age_sd=round_statistic(stddev_samp("age"), 1),
        age_min=F.min("age"),
        age_max=F.max("age"),
        male_n=count_matching("sex", "M"),
        male_pct=percent(count_matching("sex", "M"), n, 1),
        female_n=count_matching("sex", "F"),
        female_pct=percent(count_matching("sex", "F"), n, 1),
        white_n=count_matching("race", "WHITE"),
        white_pct=percent(count_matching("race", "WHITE"), n, 1),
        black_n=count_matching("race", "BLACK OR AFRICAN AMERICAN"),
        asian_n=count_matching("race", "ASIAN"),
    )
    stacked_subjects = subjects.selectExpr(
        "stack(2, 'All Subjects', treatment_arm, 'Total', 'ALL') AS (category, treatment_arm)",
        *("1L AS subjects", "age", "sex", "race"),
    )
    total_placeholder = subjects.sparkSession.sql(
        "SELECT 'Total' AS category, 'ALL' AS treatment_arm"
    )
    return (
        stacked_subjects.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("category", "treatment_arm")
        .agg(*metrics)
        .orderBy("category", asc_nulls_last("treatment_arm"))
    )


def category_distribution(subjects: DataFrame) -> DataFrame:
    """Return the count and percentage of subjects for each value of each categorical attribute."""
    counts = (
        subjects.unpivot([], list(CATEGORICAL_COLUMNS), "attribute", "category")
        .groupBy("attribute", "category")
        .agg(count("*").alias("subject_count"))
    )
    total_subjects = subjects.select(count("*")).scalar()
    return counts.withColumn("pct", percent("subject_count", total_subjects, 1))
