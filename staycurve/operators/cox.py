"""Cox proportional hazards regression on binary flags, using Breslow's method for ties."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from staycurve.operators.risk_sets import RiskSets
from staycurve.runtime import materialize, create_local_frame

# Subjects are counted per combination of flags, so the work doubles with each flag.
MAX_FLAGS = 10

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-9


class _FitState(NamedTuple):
    objective: float
    gradient: np.ndarray
    information: np.ndarray


def fit_flag_hazard_ratios(
    subjects: DataFrame, flags: Sequence[str], l2_penalty: float = 1
) -> DataFrame:
    """Estimate each flag's adjusted ``hazard_ratio`` and the ``std_error`` of its coefficient.

    The log partial likelihood is penalized by ``l2_penalty / 2`` times the sum of squared
    coefficients, which keeps the maximum unique when flags are constant or collinear. Each Newton
    step takes one pass over the data.
    """
    if not 0 < len(flags) <= MAX_FLAGS or l2_penalty <= 0:
        raise ValueError(
            f"Cox regression takes 1 to {MAX_FLAGS} flags and a positive penalty."
        )
    bit_masks = 1 << np.arange(len(flags))
    combinations = np.arange(2 ** len(flags))

    def one_hot_encode(flag_values: np.ndarray) -> np.ndarray:
        return (flag_values @ bit_masks)[:, None] == combinations

    covariates = array(*flags).alias("traits")
    training_df = materialize(
        subjects.select(lit(0).alias("group"), "time_us", "event", covariates)
    )
    risk_sets = RiskSets(training_df, training_df.count(), len(flags), one_hot_encode)

    coefficients = np.zeros(len(flags))
    information = l2_penalty * np.eye(len(flags))
    if risk_sets.members:
        design = ((combinations[:, None] & bit_masks) > 0).astype(float)
        # Use an observed combination as the reference so that a constant flag's column is exactly 0.
        design = design - design[risk_sets.members[0].argmax()]
        coefficients, information = _maximize_likelihood(risk_sets, design, l2_penalty)

    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    return create_local_frame(
        subjects.sparkSession,
        zip(flags, np.exp(coefficients), std_errors),
        "flag string, hazard_ratio double, std_error double",
    )


def _maximize_likelihood(
    risk_sets: RiskSets, design: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the penalized log partial likelihood using Newton's method with step halving."""
    coefficients = np.zeros(design.shape[1])
    fit = _evaluate_likelihood(risk_sets, design, coefficients, l2_penalty)
    step = np.linalg.solve(fit.information, fit.gradient)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step, fit.information
        candidate = _evaluate_likelihood(
            risk_sets, design, coefficients + step, l2_penalty
        )
        if candidate.objective >= fit.objective - 1e-12 * abs(fit.objective):
            coefficients, fit = coefficients + step, candidate
            step = np.linalg.solve(fit.information, fit.gradient)
        else:
            step = step / 2
    raise ArithmeticError(
        f"Cox regression did not converge in {_MAX_ITERATIONS} steps."
    )


def _evaluate_likelihood(
    risk_sets: RiskSets, design: np.ndarray, coefficients: np.ndarray, l2_penalty: float
) -> _FitState:
    log_hazards = design @ coefficients
    hazards = np.exp(log_hazards)

    def compute_likelihood_terms(
        at_risk: np.ndarray, n_events: np.ndarray
    ) -> np.ndarray:
        total_hazard = at_risk @ hazards
        weights = at_risk * hazards / total_hazard[:, None]
        means = weights @ design
        return np.r_[
            n_events @ np.log(total_hazard),
            n_events @ weights,
            ((means.T * n_events) @ means).ravel(),
        ]

    log_totals, expected, mean_outer_products = np.split(
        risk_sets.total(compute_likelihood_terms)[0], [1, 1 + len(design)]
    )
    observed = risk_sets.events[0]
    identity = np.eye(len(coefficients))
    information = (design.T * expected) @ design - mean_outer_products.reshape(
        identity.shape
    )
    return _FitState(
        observed @ log_hazards
        - log_totals[0]
        - l2_penalty * (coefficients @ coefficients) / 2,
        design.T @ (observed - expected) - l2_penalty * coefficients,
        information + l2_penalty * identity,
    )
