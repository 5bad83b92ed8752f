"""Audit source-provided range flags and standardized results by recomputing them."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from cohortlake.domains import LB, VS, Domain
from cohortlake.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    recode,
)
from cohortlake.functions.numbers import finite_or_null
from cohortlake.terminology import NORMAL_RANGES

# Exact conversion factors to standard units.
KILOGRAMS_PER_POUND = Decimal("0.45359237")
CENTIMETRES_PER_INCH = Decimal("2.54")

# Per domain: default decimal places of standardized results, and the tests that use one more.
_DECIMALS = {VS: (0, ("TEMP", "WEIGHT", "HEIGHT")), LB: (1, ("CREAT",))}

_COLLECTED_NUMBER_PATTERN = r"^ *-?\d{1,9}(\.\d{1,9})? *\z"
_TOLERANCE = 1e-6


def range_flag(domain: Domain, test_code: Column, result: Column) -> Column:
    """Classify a result as LOW, NORMAL or HIGH; null if it or its reference range is missing."""
    ranges = NORMAL_RANGES[domain.code]
    low = recode(test_code, {test: float(bounds[0]) for test, bounds in ranges.items()})
    high = recode(
        test_code, {test: float(bounds[1]) for test, bounds in ranges.items()}
    )
    return first_matching_label(
        {"LOW": result < low, "NORMAL": result <= high, "HIGH": result > high}
    )


def summarise_flag_agreement(domain: Domain, rows: DataFrame) -> DataFrame:
    """Count bronze rows by test, recorded flag and derived flag."""
    test_code = col(domain.column("testcd"))
    group_keys = alias_columns(
        test_code=test_code,
        recorded_flag=domain.column("nrind"),
        derived_flag=range_flag(
            domain, test_code, finite_or_null(domain.column("stresn"))
        ),
    )
    flag_counts = rows.groupBy(*group_keys).agg(count("*").alias("row_count"))
    return flag_counts.withColumn(
        "agrees", is_true(col("recorded_flag") == col("derived_flag"))
    )


def standardized_result(domain: Domain) -> Column:
    """Convert the collected result to standard units, rounded half to even; null if non-numeric.

    Uses decimal arithmetic because floating-point error could round ties the wrong way.
    """
    raw_result = col(domain.column("orres"))
    test_code = col(domain.column("testcd"))
    value = trim(raw_result).try_cast("decimal(18,9)")
    if domain == VS:
        value = _convert_to_standard_unit(value, test_code, col("vsorresu"))
    decimals, high_precision_tests = _DECIMALS[domain]
    rounded = when(
        test_code.isin(*high_precision_tests), bround(value, decimals + 1)
    ).otherwise(bround(value, decimals))
    return when(raw_result.rlike(_COLLECTED_NUMBER_PATTERN), rounded.cast("double"))


def find_results_to_repair(domain: Domain, rows: DataFrame) -> DataFrame:
    """Find bronze rows whose standardized result is missing or differs from the recomputed one."""
    comparison_columns = alias_columns(
        test_code=domain.column("testcd"),
        recorded_value=finite_or_null(domain.column("stresn")),
        derived_value=standardized_result(domain),
    )
    # Treat a missing result as infinity so the filter evaluates the derived value only once.
    abs_diff = F.abs(coalesce("recorded_value", lit(math.inf)) - col("derived_value"))
    return (
        rows.select("row_id", "usubjid", *comparison_columns)
        .filter(isnotnull("test_code") & (abs_diff > _TOLERANCE))
        .withColumn(
            "problem", when(isnull("recorded_value"), "missing").otherwise("differs")
        )
    )


def _convert_to_standard_unit(value: Column, test_code: Column, unit: Column) -> Column:
    celsius = (value - Decimal(32)) * Decimal(5) / Decimal(9)
    return (
        when((test_code == "TEMP") & (unit == "F"), celsius)
        .when((test_code == "WEIGHT") & (unit == "LB"), value * KILOGRAMS_PER_POUND)
        .when((test_code == "HEIGHT") & (unit == "in"), value * CENTIMETRES_PER_INCH)
        .otherwise(value)
    )
