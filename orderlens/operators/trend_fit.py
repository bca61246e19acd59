"""Fit a forecasting model to a single monthly time series inside a Spark task.

Uses the additive model from Taylor and Letham, "Forecasting at Scale" (The American Statistician,
2018): a continuous piecewise-linear trend with a Laplace prior on its slope changes, plus yearly Fourier
seasonality with a normal prior, fitted by maximum a posteriori (MAP) estimation.
"""

import datetime

import numpy as np
import pandas as pd

MODEL_SCHEMA = (
    "first_month date, last_month date, training_months int, level double, daily_slope double, "
    "changepoints array<date>, slope_changes array<double>, month_effects array<double>, "
    "noise_sd double, drift_variance double, typical_size double, relative_error double, converged boolean"
)

MAX_CHANGEPOINTS = 25
# Limit changepoints to this initial fraction of the history so there is enough data to estimate the final slope.
CHANGEPOINT_RANGE = 0.8
SEASONALITY_PRIOR_SCALE = 10.0

# Noise floor, relative to the largest absolute value. Keeps the system nonsingular when the model fits exactly.
_MIN_NOISE_SD = 1e-3
_TOLERANCE = 1e-5
# Maximum iterations before a fit is reported as not converged. Fits normally take at most a few thousand.
_PATIENCE = 1_000_000
# Measure forecast error with a rolling-origin backtest over the last year, using a four-month horizon.
_CALIBRATION_CUTOFFS = (4, 8, 12)
_CALIBRATION_HORIZON = 4

# Monthly data resolves only six harmonics, and the sine of the sixth is zero in every month.
_ANGLES = np.outer(np.arange(12), np.arange(1, 7)) * (2 * np.pi / 12)
_MONTH_BASIS = np.hstack([np.cos(_ANGLES), np.sin(_ANGLES[:, :-1])])


def fit_series(history: pd.DataFrame, changepoint_prior_scale: float) -> dict:
    """Fit a series of at least two ``ds, y`` rows and return ``MODEL_SCHEMA`` values in units of currency and days."""
    history = history.sort_values("ds")
    model = _fit(history, changepoint_prior_scale) | {
        "typical_size": history["y"].abs().mean()
    }
    errors = []
    for cutoff in _CALIBRATION_CUTOFFS:
        if len(history) - cutoff >= 2 and model["typical_size"]:
            backtest_model = _fit(history[:-cutoff], changepoint_prior_scale)
            holdout = history[-cutoff:][:_CALIBRATION_HORIZON]
            model["converged"] &= backtest_model["converged"]
            for month, sales in zip(holdout["ds"], holdout["y"]):
                trend = _trend_at(backtest_model, month)
                error = sales - trend - backtest_model["month_effects"][month.month - 1]
                errors.append(error / max(abs(trend), model["typical_size"]))
    return model | {
        "relative_error": float(np.sqrt(np.mean(np.square(errors)))) if errors else 0.0
    }


def _trend_at(model: dict, month: datetime.date) -> float:
    slope_changes = zip(model["changepoints"], model["slope_changes"])
    base_trend = (
        model["level"] + model["daily_slope"] * (month - model["first_month"]).days
    )
    return base_trend + sum(
        delta * max((month - changepoint).days, 0)
        for changepoint, delta in slope_changes
    )


def _fit(history: pd.DataFrame, changepoint_prior_scale: float) -> dict:
    months = pd.DatetimeIndex(history["ds"].to_numpy("datetime64[D]"))
    days = (months - months[0]).days.to_numpy()
    span_days = days[-1]
    y_scale = history["y"].abs().max() or 1.0
    time = days / span_days
    target = history["y"].to_numpy() / y_scale

    last_candidate = int(len(history) * CHANGEPOINT_RANGE) - 1
    knots = (
        np.linspace(0, last_candidate, min(MAX_CHANGEPOINTS, last_candidate) + 1)
        .round()
        .astype(int)[1:]
    )
    hinges = np.maximum(time[:, None] - time[knots], 0)
    design = np.column_stack(
        [np.ones_like(time), time, hinges, _MONTH_BASIS[months.month - 1]]
    )
    delta_slice = slice(2, 2 + len(knots))
    weights, effective_dof, converged = _posterior_mode(
        design, target, delta_slice, changepoint_prior_scale
    )

    # Assume future slope changes have the same frequency and magnitude as the fitted ones. The variance
    # they add to a forecast grows with the cube of the horizon in days.
    mean_abs_delta = np.abs(weights[delta_slice]).mean() if len(knots) else 0.0
    return {
        "first_month": history["ds"].iloc[0],
        "last_month": history["ds"].iloc[-1],
        "training_months": len(history),
        "level": weights[0] * y_scale,
        "daily_slope": weights[1] * y_scale / span_days,
        "changepoints": history["ds"].iloc[knots].tolist(),
        "slope_changes": weights[delta_slice] * y_scale / span_days,
        "month_effects": _MONTH_BASIS @ weights[delta_slice.stop :] * y_scale,
        "noise_sd": _estimate_noise_sd(target, target - design @ weights, effective_dof)
        * y_scale,
        "drift_variance": 2
        * len(knots)
        * (mean_abs_delta * y_scale) ** 2
        / (3 * float(span_days) ** 3),
        "converged": converged,
    }


def _posterior_mode(
    design: np.ndarray, target: np.ndarray, delta_slice: slice, prior_scale: float
) -> tuple[np.ndarray, float, bool]:
    """Return the MAP coefficients, the effective degrees of freedom and whether the fit converged.

    Each iteration solves a ridge regression that replaces the Laplace prior on each slope change with the normal
    prior tangent to it at the current estimate. Level and slope are not penalised, so the fit is never
    worse than the least-squares line.
    """
    penalised = np.arange(design.shape[1]) >= delta_slice.start
    prior_sd = np.where(penalised, SEASONALITY_PRIOR_SCALE, 1.0)
    prior_sd[delta_slice] = prior_scale
    gram = design.T @ design
    moments = design.T @ target
    weights = np.zeros_like(moments)
    noise_variance = _MIN_NOISE_SD**2
    for _ in range(_PATIENCE):
        scaled_gram = gram * np.outer(prior_sd, prior_sd)
        system = scaled_gram + np.diag(noise_variance * penalised)
        previous_weights = weights
        weights = prior_sd * np.linalg.solve(system, prior_sd * moments)
        if converged := bool(np.abs(weights - previous_weights).max() < _TOLERANCE):
            break
        residuals = target - design @ weights
        noise_variance = max(residuals @ residuals / len(target), _MIN_NOISE_SD**2)
        prior_sd[delta_slice] = np.sqrt(prior_scale * np.abs(weights[delta_slice]))
    return weights, float(np.trace(np.linalg.solve(system, scaled_gram))), converged


def _estimate_noise_sd(
    target: np.ndarray, residuals: np.ndarray, effective_dof: float
) -> float:
    """Estimate the predictive standard deviation for a new month, including coefficient uncertainty.

    Falls back to the sample standard deviation of the series if there are too few residual degrees of freedom.
    """
    residual_dof = len(target) - effective_dof
    if residual_dof < 2:
        return float(np.std(target, ddof=1))
    return float(
        np.sqrt(
            residuals @ residuals / residual_dof * (1 + effective_dof / len(target))
        )
    )
