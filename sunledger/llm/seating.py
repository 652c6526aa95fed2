"""Gibbs sampling routines for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish, so a Gibbs step resamples
all customers of a dish at once. Conditional on the rest, c customers occupy t tables with probability proportional
to S(c, t) * rate ** t, where S is the generalised Stirling number (Teh, "A Bayesian Interpretation of Interpolated
Kneser-Ney", 2006) and ``rate`` is the weight of a new table.
"""

import math

import numpy as np

# Dishes with up to this many customers are sampled with exact Stirling numbers; larger ones use a normal approximation.
EXACT_CUSTOMERS = 128

# Candidate values for the shared strength parameter, with a uniform prior.
STRENGTH_GRID = np.geomspace(0.25, 4096, 29)

_BISECTION_STEPS = 50


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return a matrix whose ``[c, t]`` entry is the log total weight of all seatings of c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n in range(1, max_customers):
        prev_row = log_stirling[n, 1 : n + 1]
        log_stirling[n + 1, 1 : n + 1] = prev_row + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 2 : n + 2] = np.logaddexp(
            log_stirling[n + 1, 2 : n + 2], prev_row
        )
    return log_stirling


def sample_index(log_weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample an index along the last axis with probability proportional to its weight."""
    cum_weights = np.cumsum(
        np.exp(log_weights - log_weights.max(axis=-1, keepdims=True)), axis=-1
    )
    return (
        cum_weights < cum_weights[..., -1:] * rng.random((*cum_weights.shape[:-1], 1))
    ).sum(axis=-1)


def _sample_tables_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    Table sizes form a Poisson process, tilted so that the expected customer count matches the observed count.
    """
    low = np.full(len(customers), -600.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        exceeds_observed = (
            rates * -np.expm1(mid) * np.exp((discount - 1) * mid) > customers
        )
        low = np.where(exceeds_observed, mid, low)
        high = np.where(exceeds_observed, high, mid)
    tilt = np.exp(low)
    mean = rates * -np.expm1(discount * low) / discount
    dispersion = tilt + (1 - tilt) * (1 - discount)
    # Second-order correction, blended towards the minimum of one table when nearly all customers share a table.
    single_table_weight = np.exp(-customers * tilt)
    correction = single_table_weight + (1 - single_table_weight) * (1 - tilt) * (
        1 - discount
    ) / (2 * dispersion**2)
    samples = rng.normal(
        mean + correction, np.sqrt(np.maximum(mean - customers * tilt / dispersion, 0))
    )
    return np.clip(np.rint(samples), 1, customers)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the table count of each dish. The count is deterministic for dishes with fewer than two customers."""
    tables = np.minimum(customers, 1)
    log_stirling = log_stirling_numbers(EXACT_CUSTOMERS, discount)
    pending = np.flatnonzero(customers > 1)
    max_customers = 2
    while max_customers <= EXACT_CUSTOMERS:
        in_batch = customers[pending] <= max_customers
        dishes = pending[in_batch]
        pending = pending[~in_batch]
        log_rate_terms = np.log(np.maximum(rates[dishes], np.finfo(float).tiny))[
            :, None
        ] * np.arange(max_customers)
        tables[dishes] = 1 + sample_index(
            log_stirling[customers[dishes], 1 : max_customers + 1] + log_rate_terms, rng
        )
        max_customers *= 2
    tables[pending] = _sample_tables_approx(
        customers[pending], rates[pending], discount, rng
    )
    return tables


def _log_rising_factorial(start: float, steps: np.ndarray, counts: np.ndarray) -> float:
    base = math.lgamma(start)
    return sum(
        count * (math.lgamma(start + step) - base)
        for step, count in zip(steps.tolist(), counts.tolist())
    )


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of each ``STRENGTH_GRID`` value given restaurant totals; additive across partitions."""
    customer_hist = np.unique(customers, return_counts=True)
    table_hist = np.unique(tables, return_counts=True)
    return np.array(
        [
            _log_rising_factorial(strength / discount, *table_hist)
            - _log_rising_factorial(strength, *customer_hist)
            for strength in STRENGTH_GRID
        ]
    )
