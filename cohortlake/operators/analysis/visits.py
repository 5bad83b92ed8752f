"""Visit-level analysis derived from dated vital signs and lab results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, first, isnotnull, lag, when

from cohortlake.domains import Domain
from cohortlake.functions.columns import all_not_null, alias_columns
from cohortlake.functions.dates import study_day
from cohortlake.operators.analysis.cohort import join_subject_attributes
from cohortlake.operators.relational.joins import union_domains
from cohortlake.operators.warehouse.gold import FACTS
from cohortlake.terminology import MAIN_VISITS


def measurements(facts: Mapping[Domain, DataFrame]) -> DataFrame:
    """Union the vital sign and lab facts, aliasing their date columns to ``measured_on``."""
    common_columns = "usubjid test_code result_value normal_range_indicator visit_number visit_name".split()
    return union_domains(
        facts,
        lambda domain, df: df.selectExpr(
            *common_columns, f"{FACTS[domain].date} AS measured_on"
        ),
    )


def means_by_visit(measurements_df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Average the per-subject means by test and arm, pivoted to one column per main visit."""
    visit = col("visit_name")
    subject_means = {
        name.lower().replace(" ", "_"): avg(when(visit == name, col("result_value")))
        for name in MAIN_VISITS
    }
    return (
        measurements_df.filter(
            all_not_null("test_code", "result_value") & visit.isin(*MAIN_VISITS)
        )
        .groupBy("usubjid", "domain", "test_code")
        .agg(*alias_columns(**subject_means))
        .transform(join_subject_attributes, subjects, "treatment_arm")
        .groupBy("domain", "test_code", "treatment_arm")
        .agg(
            count("*").alias("subject_count"),
            *(avg(name).alias(name) for name in subject_means),
        )
    )


def build_visit_calendar(measurements_df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return one row per subject and visit with its date, study day and days between visits."""
    visits = (
        measurements_df.filter(isnotnull("visit_number"))
        .groupBy("usubjid", "visit_number")
        .agg(
            *alias_columns(
                record_count=count("measured_on"), visit_date=F.min("measured_on")
            )
        )
        .filter(col("record_count") > 0)
    )
    # Pre-aggregation limits the window to one row per visit, regardless of measurement count.
    visit_window = Window.partitionBy("usubjid").orderBy("visit_number")
    day_columns = alias_columns(
        study_day=study_day("visit_date", "enrollment_date"),
        days_since_previous=datediff(
            "visit_date", lag("visit_date").over(visit_window)
        ),
        days_since_first=datediff("visit_date", first("visit_date").over(visit_window)),
    )
    enrollments = subjects.select("usubjid", "enrollment_date")
    return visits.join(enrollments, "usubjid").select(*visits.columns, *day_columns)
