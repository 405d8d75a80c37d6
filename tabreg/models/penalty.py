"""The penalised least-squares objective and solvers that minimise it from precomputed moments."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

import numpy as np

from tabreg.config import Settings
from tabreg.models.moments import Moments

_TOLERANCE = 1e-10
_DAMPING = 1e-11
_MIN_PIVOT = 1e-3


@dataclass(frozen=True)
class Penalty:
    """Regularization settings for the MLlib objective ``MSE/2 + L*A*sum|c*w| + L*(1-A)*sum((c*w)^2)/(2*s)``.

    w is the weight vector, L is ``reg_param``, A is ``elastic_net`` and s is the label's standard deviation.
    c is the feature's standard deviation if ``standardize`` is set, otherwise 1. The intercept isn't penalised.
    """

    reg_param: float
    elastic_net: float = 0.0
    standardize: bool = True
    fit_intercept: bool = True
    max_iter: int = 100

    @property
    def lasso(self) -> float:
        """The L1 regularization strength."""
        return self.reg_param * self.elastic_net

    @property
    def ridge(self) -> float:
        """The L2 regularization strength."""
        return self.reg_param * (1 - self.elastic_net)

    @classmethod
    def linear(cls, settings: Settings = Settings()) -> Penalty:
        """Build the penalty for the elastic-net linear model."""
        return cls(
            settings.reg_param,
            settings.elastic_net,
            settings.standardize,
            settings.fit_intercept,
            settings.max_iter,
        )

    @classmethod
    def glm(cls, settings: Settings = Settings()) -> Penalty:
        """Build the penalty for the Gaussian generalized linear model: ridge on standardized weights."""
        return cls(
            settings.reg_param, 0.0, True, settings.fit_intercept, settings.max_iter
        )


def fit_elastic_net(
    moments: Moments, label_idx: int, features: list[int], penalty: Penalty
) -> tuple[np.ndarray, float]:
    """Regress the term at ``label_idx`` on the terms indexed by ``features`` and return the weights and intercept.

    Constant features and features eliminated by the L1 penalty get a weight of exactly 0.
    """
    mean, varies = moments.mean, moments.varies
    std = np.sqrt(np.maximum(moments.scatter.diagonal(), 0) / moments.n)
    weights = np.zeros(len(mean))
    free_terms = [term for term in features if varies[term]]
    if not varies[label_idx] and (penalty.fit_intercept or penalty.ridge):
        return weights[features], (
            float(moments.low[label_idx]) if penalty.fit_intercept else 0.0
        )

    # Solving for standardized weights keeps the system well scaled regardless of feature units.
    cross_products = moments.scatter / moments.n + (
        0 if penalty.fit_intercept else np.outer(mean, mean)
    )
    scale = std[free_terms]
    penalty_factors = np.ones(len(free_terms)) if penalty.standardize else 1 / scale
    hessian = cross_products[np.ix_(free_terms, free_terms)] / np.outer(scale, scale)
    if penalty.ridge:
        hessian += np.diag(penalty.ridge / std[label_idx] * penalty_factors**2)
    rhs = cross_products[free_terms, label_idx] / scale
    l1 = penalty.lasso * penalty_factors
    solution = (
        _coordinate_descent(hessian, rhs, l1, penalty.max_iter)
        if l1.any()
        else solve_normal_equations(hessian, rhs)
    )
    weights[free_terms] = solution / scale
    return weights[features], (
        float(mean[label_idx] - weights @ mean) if penalty.fit_intercept else 0.0
    )


def solve_normal_equations(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations. Weight is split across unpenalised collinear features."""
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    scaled = hessian / np.outer(scale, scale)
    # When the solution is unique, a direct solve is much faster than SVD.
    with suppress(np.linalg.LinAlgError):
        if np.linalg.cholesky(scaled).diagonal().min(initial=1) > _MIN_PIVOT:
            return np.linalg.solve(scaled, rhs / scale) / scale
    return np.linalg.lstsq(scaled, rhs / scale, rcond=1e-12)[0] / scale


def _coordinate_descent(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise ``w'Hw/2 - rhs'w + l1'|w|`` by coordinate descent, where H is ``hessian``.

    Coordinate descent finds the signs of the weights quickly but converges slowly on correlated
    features, so each sweep is followed by an active-set solve with those signs fixed.
    """

    def objective(weights: np.ndarray) -> float:
        return weights @ hessian @ weights / 2 - rhs @ weights + l1 @ np.abs(weights)

    weights = np.zeros(len(rhs))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for term, row in enumerate(hessian):
            rho = rhs[term] - row @ weights + row[term] * weights[term]
            weights[term] = (rho - np.clip(rho, -l1[term], l1[term])) / row[term]
        if np.abs(weights - prev_weights).max() <= _TOLERANCE * np.abs(weights).max():
            break
        weights = min(
            weights, _solve_active_set(hessian, rhs, l1, weights), key=objective
        )
    return weights


def _solve_active_set(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Optimize ``initial_weights`` with fixed signs, removing each weight that reaches 0 from the active set.

    With collinear features, the fixed-sign problem may have no optimum. Damping then produces a large
    step in a direction that only reduces the penalty, truncated when one of their weights reaches 0.
    """
    weights = initial_weights.copy()
    while (active := np.flatnonzero(weights)).size:
        current = weights[active]
        signs = np.sign(weights[active])
        block = hessian[np.ix_(active, active)]
        neg_gradient = rhs[active] - l1[active] * signs - block @ current
        candidate = current + np.linalg.solve(
            block + np.diag(_DAMPING * block.diagonal()), neg_gradient
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if not sign_flips.size:
            weights[active] = candidate
            break
        step_sizes = current[sign_flips] / (current[sign_flips] - candidate[sign_flips])
        weights[active] = current + step_sizes.min() * (candidate - current)
        weights[active[sign_flips[step_sizes.argmin()]]] = 0.0
    return weights
