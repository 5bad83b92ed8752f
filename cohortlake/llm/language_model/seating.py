"""Blocked Gibbs step for the Chinese restaurant process: resample the table count of each dish.

Predictions depend on a seating arrangement only through the number of tables per dish. The total
weight of all arrangements of c customers at t tables is the generalised Stirling number S(c, t), so
t can be sampled directly from its conditional distribution (Buntine and Hutter, 2010). A dish with
a billion customers then costs no more than one with a few hundred.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Up to this many customers, use exact Stirling numbers and evaluate every possible table count.
MAX_EXACT_CUSTOMERS = 256

_CELL_BATCH_SIZE = 1 << 16

LogRatio = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Prior:
    """The parameters of a Pitman-Yor process."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def new_table(self, tables: np.ndarray) -> np.ndarray:
        """Return the weight of opening a new table, given the restaurant's table count."""
        return self.strength + self.discount * tables

    def old_tables(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the weight of joining any of a dish's existing tables (its discounted count)."""
        return customers - self.discount * tables


def sample_tables(
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent_probability: np.ndarray,
    prior: Prior,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, conditioned on the other dishes' tables in its restaurant."""

    def sample_batch(
        dish_idx: np.ndarray, width: int, log_ratio: LogRatio
    ) -> np.ndarray:
        count, others, parent_prob = (
            values[dish_idx, None]
            for values in (customers, other_tables, parent_probability)
        )

        def log_odds(tables: np.ndarray) -> np.ndarray:
            """Return log(P(tables + 1) / P(tables))."""
            return np.log(prior.new_table(others + tables) * parent_prob) + log_ratio(
                count, tables
            )

        start, stride = np.ones_like(count), 1
        if width > MAX_EXACT_CUSTOMERS:
            start, stride = _grid_around_mode(log_odds, count)
        candidates = start + stride * np.arange(width)
        steps = stride * log_odds(candidates[:, :-1] + (stride - 1) // 2)
        log_weights = np.pad(steps.cumsum(axis=1), ((0, 0), (1, 0)))
        cum_weights = np.exp(
            log_weights - log_weights.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        grid_idx = (cum_weights < cum_weights[:, -1:] * rng.random(count.shape)).sum(
            axis=1, keepdims=True
        )
        return np.minimum(start + stride * grid_idx, count).ravel()

    tables = np.ones_like(customers)
    widths = np.minimum(
        1 << np.ceil(np.log2(customers)).astype(int), 2 * MAX_EXACT_CUSTOMERS
    )
    for width in np.unique(widths[widths > 1]).tolist():
        if width > MAX_EXACT_CUSTOMERS:
            log_ratio = make_saddle_point_log_ratio(prior.discount)
        else:
            log_ratio = make_exact_log_ratio(prior.discount, width)
        dish_idx = np.flatnonzero(widths == width)
        for batch in np.array_split(
            dish_idx, len(dish_idx) * width // _CELL_BATCH_SIZE + 1
        ):
            tables[batch] = sample_batch(batch, width, log_ratio)
    return tables


def make_exact_log_ratio(discount: float, max_customers: int) -> LogRatio:
    """Return a function that computes log(S(c, t + 1) / S(c, t)) for c up to ``max_customers``."""
    tables = np.arange(1, max_customers + 1)
    log_stirling = np.full((max_customers + 1, max_customers + 2), -np.inf)
    log_stirling[1, 1] = 0
    for count in range(1, max_customers):
        join_term = log_stirling[count, 1 : count + 1] + np.log(
            count - discount * tables[:count]
        )
        log_stirling[count + 1, 1 : count + 1] = np.logaddexp(
            log_stirling[count, :count], join_term
        )
        log_stirling[count + 1, count + 1] = 0
    log_ratios = log_stirling[:, 1:] - np.where(
        np.isinf(log_stirling[:, :-1]), 0, log_stirling[:, :-1]
    )
    return lambda customers, tables: log_ratios[customers, tables]


def make_saddle_point_log_ratio(discount: float) -> LogRatio:
    """Return a saddle-point approximation of log(S(c, t + 1) / S(c, t)).

    The relative error is negligible for large customer counts.

    S(c, t) t! / c! is the coefficient of x^c in F(x)^t, with F(x) = (1 - (1 - x)^d) / d. So the
    ratio is F(x) / t at the x for which the mean table size x F'(x) / F(x) equals c / t.
    """
    log_1mx = -np.exp(np.linspace(-14, 6.5, 2048))
    f = -np.expm1(discount * log_1mx) / discount
    log_excess_grid = np.log(
        -np.expm1(log_1mx) * np.exp((discount - 1) * log_1mx) / f - 1
    )

    def log_ratio(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        log_excess = np.log(np.maximum(customers - tables, 1) / tables)
        estimate = np.interp(log_excess, log_excess_grid, np.log(f)) - np.log(tables)
        return np.where(tables < customers, estimate, -np.inf)

    return log_ratio


def _grid_around_mode(
    log_odds: Callable[[np.ndarray], np.ndarray], customers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stride of a wide grid around the most likely table count."""
    low, high = np.ones_like(customers), customers
    while np.any(low < high):
        mid = (low + high) // 2
        is_increasing = (log_odds(mid) > 0) & (low < high)
        low = np.where(is_increasing, mid + 1, low)
        high = np.where(is_increasing, high, mid)
    stride = np.ceil(np.sqrt(low) / 16).astype(np.int64)
    return np.maximum(low - MAX_EXACT_CUSTOMERS * stride, 1), stride
