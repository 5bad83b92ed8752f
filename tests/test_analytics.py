"""Tests for approximations, models and sort orders that SQL parity tests cannot cover."""

import math

import numpy as np
import pytest

from cohortlake.operators.analysis import dose_models
from cohortlake.plans import analytics, quality
from cohortlake.plans.analytics.safety import RISK_MODEL
from tests.support import (
    SUBJECT,
    VITAL,
    make_bronze_rows,
    column,
    write_input_tables,
    make_df,
    read_json_lines,
    records,
    run_sql_file,
    two_sided_t_p_value,
)


@pytest.fixture(params=["larger_study_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_sql_rows(df, sql_name, data_dir, *key_cols):
    """Yield (result row, SQL row) pairs matched by key, asserting that shared columns agree."""
    sql_rows = {
        tuple(map(row.get, key_cols)): row
        for row in run_sql_file(sql_name, data_dir).to_pylist()
    }
    results = records(df)
    assert len(results) == len(sql_rows) > 0
    for row in results:
        sql_row = sql_rows.pop(tuple(map(row.get, key_cols)))
        shared_cols = row.keys() & sql_row.keys()
        assert {n: row[n] for n in shared_cols} == pytest.approx(
            {n: sql_row[n] for n in shared_cols}
        )
        yield row, sql_row


def test_approx_subject_counts_are_within_five_percent(spark, data_dir):
    df = analytics.adverse_event_subjects_approx(spark, data_dir)
    for row, exact in pair_with_sql_rows(
        df, "adverse_event_counts", data_dir, *df.columns[:3]
    ):
        assert 1 <= row["subjects_estimate"] <= row["event_count"]
        assert row["subjects_estimate"] == pytest.approx(
            exact["subjects_affected"], 0.05, 2
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    df = quality.table_profile_approx(spark, data_dir)
    for row, exact in pair_with_sql_rows(
        df, "exact_monthly_profile", data_dir, *df.columns[:3]
    ):
        assert row["distinct_estimate"] == pytest.approx(
            exact["distinct_count"], 0.05, 2
        )
        assert (row["distinct_estimate"] == 0) == (exact["distinct_count"] == 0)


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    df = analytics.lab_percentiles_approx(spark, data_dir)
    for row, exact in pair_with_sql_rows(
        df, "lab_values_by_arm", data_dir, *df.columns[:3]
    ):
        values, n = exact["results"], row["result_count"]
        assert (len(values), values[0], values[-1]) == (
            n,
            row["min_value"],
            row["max_value"],
        )
        for percentile in (5, 25, 50, 75, 95):
            min_rank = max(math.floor((percentile - 1) * n / 100) - 1, 0)
            max_rank = min(math.ceil((percentile + 1) * n / 100), n - 1)
            assert values[min_rank] <= row[f"p{percentile:02d}"] <= values[max_rank]


def test_placebo_comparison_matches_welch_t_test(spark, data_dir):
    df = analytics.blood_pressure_vs_placebo(spark, data_dir)
    for row, exact in pair_with_sql_rows(
        df, "systolic_changes_by_arm", data_dir, *df.columns[:2]
    ):
        sample_sizes = np.array([row["subject_count"], row["placebo_count"]])
        if sample_sizes.min() < 2:
            assert row["p_value"] is None
            continue
        se_squared = (
            np.array([exact["variance"], exact["placebo_variance"]]) / sample_sizes
        )
        dof = se_squared.sum() ** 2 / (se_squared**2 / (sample_sizes - 1)).sum()
        p_value = two_sided_t_p_value(
            row["difference"] / math.sqrt(se_squared.sum()), dof
        )
        assert row["p_value"] == pytest.approx(p_value, abs=5.1e-5)


def test_p_value_is_null_for_zero_variance_groups(spark, inbox):
    arms = {"a": "PLACEBO", "b": "PLACEBO", "c": "TREATMENT_LOW", "d": "TREATMENT_LOW"}
    readings = (
        {"usubjid": usubjid, "visit": visit, "vsstresn": baseline + change}
        for usubjid, baseline in zip(arms, [120.1, 130.7] * 2)
        for visit, change in (("BASELINE", 0), ("WEEK 4", -10.3))
    )
    subjects = make_bronze_rows(
        *({"usubjid": usubjid, "arm": arm} for usubjid, arm in arms.items()), **SUBJECT
    )
    data_dir = write_input_tables(
        inbox, raw_dm=subjects, raw_vs=make_bronze_rows(*readings, **VITAL)
    )
    assert column(analytics.blood_pressure_vs_placebo(spark, data_dir), "p_value") == [
        None
    ]


def test_pressure_model_matches_numpy_least_squares(spark, data_dir):
    observations = (
        run_sql_file("pressure_observations", data_dir).to_pandas().to_numpy(float)
    )
    design = np.column_stack([np.ones(len(observations)), observations[:, :-1]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, observations[:, -1])
    variances = rss / (len(design) - 4) * np.diag(np.linalg.inv(design.T @ design))
    fit = analytics.blood_pressure_dose_model(spark, data_dir).toArrow().to_pydict()
    assert fit["term"] == ["intercept", "dose", "baseline", "age"]
    assert fit["coefficient"] == pytest.approx(coefficients)
    assert fit["std_error"] == pytest.approx(np.sqrt(variances))
    assert fit["subject_count"] == [len(design)] * 4


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 2.0, 3.0), (2.0, 1.0, 5.0), (4.0, 4.0, 4.0)],
        [(0.1, float(n), n * n / 3) for n in range(50)],
        [(n / 7, 1 + n / 3, n * n / 3) for n in range(50)],
    ],
    ids=["too few rows", "constant feature", "collinear features"],
)
def test_degenerate_fit_returns_no_estimates(spark, rows):
    observations_df = make_df(spark, "a double, b double, y double", rows).repartition(
        3
    )
    assert dose_models.fit_least_squares(
        observations_df, "y", ["a", "b"]
    ) == dose_models.LinearFit(len(rows), {}, {})


def test_risk_model_converges_to_maximum_likelihood(spark, data_dir, lake):
    scored_df = analytics.adverse_event_dose_model(spark, data_dir, lake.root)
    pairs = list(
        pair_with_sql_rows(scored_df, "serious_event_observations", data_dir, "usubjid")
    )
    design = np.array(
        [[1, s["dose"], s["age"], s["is_female"]] for _, s in pairs], dtype=float
    )
    outcome, risk = (
        np.array([row[n] for row, _ in pairs]) for n in ("had_serious_event", "risk")
    )
    assert design.T @ (outcome - risk) == pytest.approx(np.zeros(4), abs=1e-7)

    (model,) = read_json_lines(lake.path(RISK_MODEL))
    weights = [
        model["coefficients"][term]
        for term in ("intercept", *dose_models.RISK_FEATURES)
    ]
    assert risk == pytest.approx(1 / (1 + np.exp(-design @ weights)))
    assert model["converged"]
    assert model["odds_ratio_per_dose_step"] == pytest.approx(math.exp(weights[1]))


@pytest.mark.parametrize("affected_from", [0, 50, 999])
def test_risk_is_valid_probability_under_perfect_separation(spark, affected_from):
    rows = [(1, age, 0, age >= affected_from) for age in range(20, 80)]
    df = make_df(
        spark, "dose int, age int, is_female int, had_serious_event boolean", rows
    )
    fit = dose_models.fit_serious_event_risk(df)
    assert not fit.converged
    risk = dose_models.predicted_risk(fit.coefficients)
    expected = sorted(float(row[-1]) for row in rows)
    assert column(df.withColumn("risk", risk), "risk") == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("name", "ascending", "descending"),
    [
        ("enrollment_summary", ["site_id", "treatment_arm"], []),
        ("demographics_table", ["category", "treatment_arm"], []),
        ("adverse_events_by_arm", ["treatment_arm"], ["event_count"]),
        ("adverse_event_subjects_approx", [], ["event_count"]),
        ("serious_event_listing", [], ["start_date"]),
        ("vital_sign_trends", ["treatment_arm", "test_code", "visit_number"], []),
        ("blood_pressure_efficacy", ["treatment_arm", "test_code"], []),
        ("site_performance", [], ["enrolled_subjects"]),
    ],
)
def test_reports_are_sorted_with_nulls_last(
    spark, odd_data, name, ascending, descending
):
    keys = (
        getattr(analytics, name)(spark, odd_data)
        .toArrow()
        .select(ascending + descending)
    )
    order = [
        (key, "ascending" if key in ascending else "descending")
        for key in keys.column_names
    ]
    assert keys.to_pylist() == keys.sort_by(order).to_pylist()
