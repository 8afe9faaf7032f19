"""Regularised linear models, fitted and evaluated using moments aggregated by Spark."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from stationml.models.moments import Moments
from stationml.models.settings import Linear
from stationml.schema import FEATURES, VARIABLES

_MAX_SWEEPS = 20_000
_TOLERANCE = 1e-10
_MAX_GAP = 1e-4


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Predicts ``intercept + sum(coefficient * feature / scale)``; a scale of 0 drops its term.

    Scales are the features' standard deviations, so coefficients are in degrees per standard
    deviation.
    """

    features: tuple[str, ...]
    params: dict[str, float]
    scales: np.ndarray
    coefficients: np.ndarray
    intercept: float
    family: str = Linear.family

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients in degrees per unit of each unscaled feature."""
        zeros = np.zeros(len(self.features))
        return np.divide(
            self.coefficients, self.scales, out=zeros, where=self.scales != 0
        )

    def prediction(self) -> Column:
        """Return the prediction as a Spark column expression."""
        terms = zip(self.features, self.slopes.tolist())
        return sum((col(name) * slope for name, slope in terms), lit(self.intercept))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix with one row per model feature."""
        return self.intercept + self.slopes @ inputs

    def mean_squared_error(self, moments: Moments) -> float:
        """Return the exact mean squared error on the rows summarised by ``moments``."""
        weights = np.zeros(len(VARIABLES))
        weights[0] = 1
        weights[[VARIABLES.index(name) for name in self.features]] = -self.slopes
        bias = weights @ moments.mean - self.intercept
        return float(bias**2 + max(weights @ moments.covariance() @ weights, 0))

    def rmse(self, moments: Moments) -> float | None:
        """Return the root mean squared error, or None if there are no rows."""
        return self.mean_squared_error(moments) ** 0.5 if moments.n else None

    def r2(self, moments: Moments) -> float | None:
        """Return the coefficient of determination, or None if the temperature is constant."""
        variance = float(moments.covariance()[0, 0])
        return 1 - self.mean_squared_error(moments) / variance if variance else None


def fit_linear(
    moments: Moments, settings: Linear = Linear(), features: Sequence[str] = FEATURES
) -> LinearModel:
    """Fit a linear model by minimising `objective`, the same loss as MLlib's LinearRegression.

    Constant features get a coefficient of 0. If the label is constant, all coefficients are 0.
    """
    if not moments.n:
        raise ValueError("cannot fit a model without rows")
    selected = np.array([VARIABLES.index(name) for name in features])
    covariance = moments.covariance()
    std = np.sqrt(covariance.diagonal())
    varying = selected[std[selected] > 0]
    slopes = np.zeros(len(VARIABLES))
    if std[0] > 0 and len(varying):
        l1, l2 = _penalty_weights(settings, std[0])
        correlation = covariance[np.ix_(varying, varying)] / np.outer(
            std[varying], std[varying]
        )
        hessian = correlation + l2 * np.eye(len(varying))
        label_cov = covariance[varying, 0] / std[varying]
        slopes[varying] = _minimise(hessian, label_cov, l1) / std[varying]
    scales = moments.sample_std()[selected]
    coefficients = slopes[selected] * scales
    intercept = moments.mean[0] - slopes @ moments.mean
    return LinearModel(
        tuple(features), settings.params(), scales, coefficients, float(intercept)
    )


def objective(model: LinearModel, moments: Moments, settings: Linear) -> float:
    """Return half the mean squared error plus the elastic-net penalty on standardised slopes."""
    std = np.sqrt(moments.covariance().diagonal())
    standardised = (
        model.slopes * std[[VARIABLES.index(name) for name in model.features]]
    )
    l1, l2 = _penalty_weights(settings, std[0])
    penalty = l1 * np.abs(standardised).sum() + l2 * (standardised @ standardised) / 2
    return model.mean_squared_error(moments) / 2 + float(penalty)


def _penalty_weights(settings: Linear, label_std: float) -> tuple[float, float]:
    """Return the L1 and L2 penalty weights."""
    l2 = settings.reg_param * (1 - settings.elastic_net_param)
    return settings.reg_param * settings.elastic_net_param, l2 / (label_std or 1.0)


def _minimise(hessian: np.ndarray, label_cov: np.ndarray, l1: float) -> np.ndarray:
    """Return the ``u`` that minimises ``u @ hessian @ u / 2 - label_cov @ u + l1 * sum(abs(u))``.

    Coordinate descent alone converges slowly because month and day of year are nearly collinear.
    It is therefore only used to find the signs; given those, the optimum solves a linear system.
    """
    if not l1:
        return np.linalg.lstsq(hessian, label_cov)[0]
    coef = np.zeros(len(label_cov))
    for _ in range(_MAX_SWEEPS):
        for i, row in enumerate(hessian):
            residual_cov = label_cov[i] - row @ coef + row[i] * coef[i]
            coef[i] = (residual_cov - min(max(residual_cov, -l1), l1)) / row[i]
        signs, active = np.sign(coef), coef != 0
        rhs = label_cov - l1 * signs
        solution = np.zeros(len(label_cov))
        solution[active] = np.linalg.lstsq(
            hessian[np.ix_(active, active)], rhs[active]
        )[0]
        kkt_violation = np.abs(rhs - hessian @ solution) - l1 * ~active
        if (
            np.array_equal(np.sign(solution), signs)
            and kkt_violation.max() <= _TOLERANCE * np.abs(label_cov).max()
        ):
            return solution
    if _relative_gap(hessian, label_cov, l1, coef) > _MAX_GAP:
        raise ArithmeticError(f"the lasso fit did not converge in {_MAX_SWEEPS} sweeps")
    return coef


def _relative_gap(
    hessian: np.ndarray, label_cov: np.ndarray, l1: float, coef: np.ndarray
) -> float:
    """Return an upper bound on the optimality gap, relative to the maximum loss reduction."""
    gradient = hessian @ coef - label_cov
    kkt_violation = np.where(
        coef, np.abs(gradient + l1 * np.sign(coef)), np.abs(gradient) - l1
    )
    max_reduction = label_cov @ np.linalg.lstsq(hessian, label_cov)[0] / 2
    l1_norm = np.abs(coef).sum()
    optimum_norm_bound = (
        coef @ (gradient - label_cov) / 2 + max_reduction
    ) / l1 + l1_norm
    return max(kkt_violation.max(), 0) * (l1_norm + optimum_norm_bound) / max_reduction
