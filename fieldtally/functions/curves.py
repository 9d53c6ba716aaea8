"""Least-squares fitting of species-area curves to counts already aggregated by area in Spark.

Each family is a linear combination of one or two terms with up to three nonlinear shape parameters. For fixed
shape parameters the weights can be solved exactly, so only the shape parameters are optimised: first by a wide
grid search, which needs no initial guess, then by damped Gauss-Newton iteration. The families are those
compared in Tjørve, "Shapes and functions of species-area curves" (2003, 2009).
"""

import sys
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CurveFamily(NamedTuple):
    """A curve model. ``terms(x, *shapes)`` evaluates its basis functions at ``x = log(area / typical area)``."""

    terms: Callable[..., list]
    shape_grids: tuple[np.ndarray, ...] = ()


class FitResult(NamedTuple):
    """Fitted curve parameters. ``misfit`` is the weighted residual sum of squares against the means.

    ``converged`` is false if the fit was still improving after ``MAX_STEPS`` iterations.
    """

    shapes: np.ndarray
    weights: np.ndarray
    misfit: float
    converged: bool = True


_WIDE_SLOPE_GRID = np.sinh(np.linspace(-5, 5, 201)) / 2
_SLOPE_GRID = np.array([-1, -0.3, 0.1, 0.3, 0.6, 1, 2])
_MIDPOINT_GRID = np.linspace(-6, 9, 11)
MAX_STEPS = 300

FAMILIES = {
    "power": CurveFamily(lambda x, z: [np.exp(z * x)], (_WIDE_SLOPE_GRID,)),
    "power_with_offset": CurveFamily(
        lambda x, z: [np.exp(z * x), x**0], (_SLOPE_GRID,)
    ),
    "extended_power": CurveFamily(
        lambda x, z, curvature: [np.exp(z * x + curvature * x**2)],
        (_SLOPE_GRID, _SLOPE_GRID / 10),
    ),
    "persistence": CurveFamily(
        lambda x, z, decay: [np.exp(z * x - decay * np.exp(x))],
        (_SLOPE_GRID, _SLOPE_GRID / 100),
    ),
    "linear": CurveFamily(lambda x: [np.exp(x), x**0]),
    "logarithmic": CurveFamily(lambda x: [x, x**0]),
    "kobayashi": CurveFamily(
        lambda x, mid: [np.logaddexp(0, x - mid)], (_MIDPOINT_GRID,)
    ),
    "monod": CurveFamily(lambda x, mid: [1 / (1 + np.exp(mid - x))], (_MIDPOINT_GRID,)),
    "rational": CurveFamily(
        lambda x, mid: [1 / (1 + np.exp(mid - x)), x**0], (_MIDPOINT_GRID,)
    ),
    "negative_exponential": CurveFamily(
        lambda x, mid: [-np.expm1(-np.exp(x - mid))], (_MIDPOINT_GRID,)
    ),
    "asymptotic": CurveFamily(
        lambda x, mid: [-np.expm1(-np.exp(x - mid)), x**0], (_MIDPOINT_GRID,)
    ),
    "hill": CurveFamily(
        lambda x, mid, z: [1 / (1 + np.exp(mid - z * x))], (_MIDPOINT_GRID, _SLOPE_GRID)
    ),
    "weibull": CurveFamily(
        lambda x, mid, z: [-np.expm1(-np.exp(z * x - mid))],
        (_MIDPOINT_GRID, _SLOPE_GRID),
    ),
    "chapman_richards": CurveFamily(
        lambda x, mid, z: [(-np.expm1(-np.exp(x - mid))) ** z],
        (_MIDPOINT_GRID, _SLOPE_GRID),
    ),
    "gompertz": CurveFamily(
        lambda x, mid, lag: [np.exp(-np.exp(lag - np.exp(x - mid)))],
        (_MIDPOINT_GRID, _SLOPE_GRID),
    ),
    "logistic": CurveFamily(
        lambda x, mid, lag: [1 / (1 + np.exp(lag - np.exp(x - mid)))],
        (_MIDPOINT_GRID, _SLOPE_GRID),
    ),
}


def predict(family: CurveFamily, fit: FitResult, x: np.ndarray) -> np.ndarray:
    """Evaluate the fitted curve at ``x``. Ignores overflow, which can occur as a curve approaches its asymptote."""
    with np.errstate(over="ignore"):
        return np.column_stack(family.terms(x, *fit.shapes)) @ fit.weights


def fit_curve(
    family: CurveFamily, x: np.ndarray, means: np.ndarray, cell_counts: np.ndarray
) -> FitResult:
    """Fit a curve to ``means`` by least squares, weighting each mean by the number of cells at that ``x``."""
    sqrt_counts = np.sqrt(cell_counts)
    target = means * sqrt_counts

    def solve_weights(shapes: np.ndarray) -> tuple[FitResult, np.ndarray]:
        with np.errstate(all="ignore"):
            design_matrix = (
                np.column_stack(family.terms(x, *shapes)) * sqrt_counts[:, None]
            )
            scale = np.abs(design_matrix).max(axis=0)
            if not np.isfinite(design_matrix / scale).all():
                return FitResult(shapes, np.zeros(len(scale)), np.inf), target
            weights = np.linalg.lstsq(design_matrix / scale, target)[0]
            residuals = target - (design_matrix / scale) @ weights
            return (
                FitResult(shapes, weights / scale, float(residuals @ residuals)),
                residuals,
            )

    grid_fits = (
        solve_weights(np.array(shapes)) for shapes in product(*family.shape_grids)
    )
    best, residuals = min(
        grid_fits,
        key=lambda fit: (np.float32(fit[0].misfit), np.abs(fit[0].shapes).sum()),
    )
    if not family.shape_grids:
        return best
    damping, epsilon = 1e-3, 1e-6
    for _ in range(MAX_STEPS):
        perturbed_residuals = (
            solve_weights(best.shapes + epsilon * axis)[1]
            for axis in np.eye(len(best.shapes))
        )
        jacobian = np.column_stack(
            [(perturbed - residuals) / epsilon for perturbed in perturbed_residuals]
        )
        hessian = jacobian.T @ jacobian
        step = np.linalg.lstsq(
            hessian + damping * np.diag(np.diag(hessian)), -jacobian.T @ residuals
        )[0]
        trial, trial_residuals = solve_weights(best.shapes + step)
        if trial.misfit < best.misfit * (1 - 1e-13):
            best, residuals, damping = trial, trial_residuals, damping / 5
        elif (damping := damping * 10) > 1e6:
            return best
    return best._replace(converged=False)
