"""Lab results: outliers, distributions and clinically significant findings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    when,
)

from cohortlake.functions.columns import all_not_null, alias_columns
from cohortlake.functions.numbers import FLOAT_TOLERANCE, percent, round_statistic
from cohortlake.operators.analysis.cohort import join_subject_attributes
from cohortlake.terminology import BASELINE, OUT_OF_RANGE_FLAGS

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def top_out_of_range_results(
    labs: DataFrame, subjects: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` flagged results by percent deviation from the lab's reference limit."""
    value, low, high = map(
        col, ("result_value", "normal_range_low", "normal_range_high")
    )
    flag = col("normal_range_indicator")
    deviation = when(flag == "HIGH", try_divide(value - high, high)).otherwise(
        try_divide(low - value, low)
    )
    columns = """row_id usubjid site_id treatment_arm test_code test_name result_value result_unit
        normal_range_low normal_range_high normal_range_indicator visit_name collection_date"""
    return (
        labs.filter(flag.isin(*OUT_OF_RANGE_FLAGS))
        .transform(join_subject_attributes, subjects, "site_id", "treatment_arm")
        .select(
            *columns.split(),
            round_statistic(deviation * 100, 1).alias("pct_outside_range"),
        )
        .orderBy(F.abs("pct_outside_range").desc_nulls_last(), "row_id")
        .limit(top_n)
    )


def summarise_lab_distributions(labs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles by arm, test and unit."""
    percentiles = percentile_approx(
        "result_value", [*PERCENTILES.values()], _PERCENTILE_ACCURACY
    )
    metrics = alias_columns(
        result_count=count("*"),
        min_value=F.min("result_value"),
        max_value=F.max("result_value"),
        **{name: percentiles[index] for index, name in enumerate(PERCENTILES)},
    )
    return (
        labs.filter(all_not_null("test_code", "result_value"))
        .transform(join_subject_attributes, subjects, "treatment_arm")
        .groupBy("treatment_arm", "test_code", "result_unit")
        .agg(*metrics)
    )


def significant_findings(labs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count subjects per arm who met each hepatic, renal or hematology criterion at any visit."""
    test_codes = ("ALT", "CREAT", "HGB")
    alt, creat, hgb = (
        when(col("test_code") == code, col("result_value")) for code in test_codes
    )
    upper_limit = col("normal_range_high")
    baseline = avg(when(col("visit_name") == BASELINE, creat))
    criteria = {
        "ALT > 3x ULN": bool_or(
            (upper_limit > 0) & (alt - 3 * upper_limit >= FLOAT_TOLERANCE)
        ),
        "CREAT > 1.5x baseline": (baseline > 0)
        & (F.max(creat) - 1.5 * baseline >= FLOAT_TOLERANCE),
        "HGB < 10": 10 - F.min(hgb) >= FLOAT_TOLERANCE,
    }
    findings = (
        labs.filter(col("test_code").isin(*test_codes))
        .groupBy("usubjid")
        .agg(array(*criteria.values()).alias("met"))
    )
    affected_counts = array(
        *(count_if(get("met", index)) for index in range(len(criteria)))
    )
    counts_by_criterion = explode(map_from_arrays(lit([*criteria]), "affected"))
    return (
        subjects.join(findings, "usubjid", "left")
        .groupBy("treatment_arm")
        .agg(*alias_columns(arm_subjects=count("*"), affected=affected_counts))
        .select("*", counts_by_criterion.alias("criterion", "subjects_affected"))
        .select("criterion", "treatment_arm", "arm_subjects", "subjects_affected")
        .withColumn("pct_affected", percent("subjects_affected", "arm_subjects", 1))
    )
