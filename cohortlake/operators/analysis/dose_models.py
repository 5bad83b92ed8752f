"""Dose-response models.

Spark aggregates the subjects into sufficient statistics of bounded size: one row of moments for
least squares, and a few hundred dose, age and sex groups for logistic regression. Models are fitted
on the driver from these statistics, so a fit scans the data once regardless of the iteration count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    isnotnull,
    lit,
)

from cohortlake.functions.columns import alias_columns, recode
from cohortlake.operators.analysis.safety import is_serious
from cohortlake.operators.analysis.vitals import (
    baseline_and_endpoint,
    filter_plausible_systolic,
)
from cohortlake.terminology import AGE_LIMITS, DOSE_LEVELS

INTERCEPT = "intercept"
PRESSURE_FEATURES = ("dose", "baseline", "age")
RISK_FEATURES = ("dose", "age", "is_female")

_SINGULARITY_TOLERANCE = 1e-10
_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-10
# Beyond these log-odds, a Newton step can round to zero even though the likelihood has no maximum.
_SATURATION_LOG_ODDS = 30


@dataclass(frozen=True)
class LinearFit:
    """Coefficients and standard errors by term; both are empty if the fit is not unique."""

    observations: int
    coefficients: Mapping[str, float]
    std_errors: Mapping[str, float]


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients by term and a convergence flag; separable outcomes prevent convergence."""

    coefficients: Mapping[str, float]
    converged: bool


def prepare_dosed_subjects(subjects: DataFrame) -> DataFrame:
    """Select randomised subjects with a valid age, adding ``dose`` level and ``is_female`` (0/1)."""
    features = alias_columns(
        dose=recode("treatment_arm", DOSE_LEVELS),
        is_female=col("sex").eqNullSafe("F").cast("int"),
    )
    return subjects.select("usubjid", "treatment_arm", "age", *features).filter(
        isnotnull("dose") & col("age").between(*AGE_LIMITS)
    )


def pressure_observations(vitals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute each dosed subject's systolic pressure ``change`` from baseline to end of treatment."""
    pressures = baseline_and_endpoint(filter_plausible_systolic(vitals))
    change = col("endpoint") - col("baseline")
    return pressures.join(prepare_dosed_subjects(subjects), "usubjid").withColumn(
        "change", change
    )


def build_risk_observations(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return one row per dosed subject with a ``had_serious_event`` flag."""
    serious_event_counts = events.filter(is_serious()).groupBy("usubjid").count()
    observations = prepare_dosed_subjects(subjects).join(
        serious_event_counts, "usubjid", "left"
    )
    return observations.withColumn("had_serious_event", isnotnull("count")).drop(
        "count"
    )


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Fit ordinary least squares with an intercept, using centred moments for numerical stability."""
    columns = [*features, target]
    n, means, covariances = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(array(*(covar_pop(a, b) for b in columns)) for a in columns)),
    ).first()
    if n <= len(columns):
        return LinearFit(n, {}, {})
    x_mean, y_mean = np.array(means[:-1]), means[-1]
    scatter = n * np.array(covariances)
    gram = scatter[:-1, :-1]
    cross_products = scatter[:-1, -1]
    if _is_singular(gram / n, x_mean):
        return LinearFit(n, {}, {})

    gram_inv = np.linalg.inv(gram)
    slopes = gram_inv @ cross_products
    residual_variance = max(scatter[-1, -1] - slopes @ cross_products, 0.0) / (
        n - len(columns)
    )
    estimates = np.append(y_mean - slopes @ x_mean, slopes)
    variances = residual_variance * np.append(
        1 / n + x_mean @ gram_inv @ x_mean, np.diag(gram_inv)
    )
    terms = [INTERCEPT, *features]
    return LinearFit(
        n,
        dict(zip(terms, estimates.tolist())),
        dict(zip(terms, np.sqrt(variances).tolist())),
    )


def fit_serious_event_risk(observations: DataFrame) -> LogisticFit:
    """Fit a maximum-likelihood logistic model to the output of :func:`build_risk_observations`."""
    # Safe to collect: 3 doses x 121 ages x 2 sexes gives at most 726 groups.
    counts = observations.groupBy(*RISK_FEATURES).agg(
        count("*"), count_if("had_serious_event")
    )
    table = np.array(sorted(counts.collect()), dtype=float).reshape(
        -1, len(counts.columns)
    )
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    weights, converged = _maximise_likelihood(
        design, trials=table[:, -2], cases=table[:, -1]
    )
    return LogisticFit(
        dict(zip([INTERCEPT, *RISK_FEATURES], weights.tolist())), converged
    )


def predicted_risk(coefficients: Mapping[str, float]) -> Column:
    """Return the predicted probability for each row of :func:`build_risk_observations`."""
    linear_terms = (col(name) * coefficients[name] for name in RISK_FEATURES)
    return 1 / (1 + exp(-sum(linear_terms, lit(coefficients[INTERCEPT]))))


def _is_singular(covariance: np.ndarray, means: np.ndarray) -> bool:
    """Check for constant or collinear features, within floating-point tolerance."""
    std_devs = np.sqrt(np.diag(covariance).clip(min=0))
    if np.any(std_devs <= _SINGULARITY_TOLERANCE * (1 + np.abs(means))):
        return True
    return (
        np.linalg.eigvalsh(covariance / np.outer(std_devs, std_devs))[0]
        < _SINGULARITY_TOLERANCE
    )


def _maximise_likelihood(
    design: np.ndarray, trials: np.ndarray, cases: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Damped Newton steps. They stay finite for collinear features and separable outcomes."""

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return cases @ np.logaddexp(0, -log_odds) + (trials - cases) @ np.logaddexp(
            0, log_odds
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T @ (design * (trials * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(
            hessian, design.T @ (cases - trials * probs), rcond=None
        )[0]
        while loss(weights + step) > loss(weights) * (1 + _CONVERGENCE_TOLERANCE):
            step /= 2
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights, bool(
                np.all(np.abs(design @ weights) < _SATURATION_LOG_ODDS)
            )
    return weights, False
