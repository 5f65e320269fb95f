"""Probability calibration metrics and recalibration with Platt scaling."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from accountwatch.functions.literals import sql_double, sql_text
from accountwatch.functions.metrics import floor_thousandths
from accountwatch.operators.evaluation import MODEL, MODEL_AND_SPLIT
from accountwatch.operators.lookup import collect_bounded
from accountwatch.schema import LABEL, PROBABILITY

MAX_MODELS = 1_000
MAX_PASSES = 100

# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
_STEP_TOLERANCE = 1e-5

_CLIPPED = f"least(greatest({PROBABILITY}, 0.000001D), 0.999999D)"
_LOG_ODDS = f"ln({_CLIPPED} / (1 - {_CLIPPED}))"


def calibration_bins(scores_df: DataFrame) -> DataFrame:
    """Compute the mean probability, positive rate and Brier score for each non-empty probability bin of width 0.1."""
    bin_idx = F.least(F.floor(floor_thousandths(PROBABILITY) / 100), F.lit(9)).cast(
        "int"
    )
    return scores_df.groupBy(*MODEL_AND_SPLIT, bin_idx.alias("bin")).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"avg({PROBABILITY}) AS mean_probability"),
        F.expr(f"avg({LABEL}) AS positive_rate"),
        F.expr(f"avg(pow({PROBABILITY} - {LABEL}, 2)) AS brier_score"),
    )


def fit_recalibration(validation_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Fit a slope and intercept on each model's log-odds, minimising cross-entropy against Platt's smoothed targets.

    All models are fitted together: each iteration uses a single aggregation to compute every model's Newton step.
    """
    log_odds_df = validation_df.selectExpr(MODEL, LABEL, f"{_LOG_ODDS} AS x")
    stats_df = log_odds_df.groupBy(MODEL).agg(
        F.expr(f"count_if({LABEL} = 1) AS positives"),
        F.expr(f"count_if({LABEL} = 0) AS negatives"),
        F.expr("avg(x) AS center"),
        F.expr("if(min(x) < max(x), stddev_pop(x), 0D) AS spread"),
    )
    fits = {
        stats.pop(MODEL): _Fit.start(**stats)
        for stats in collect_bounded(stats_df, MAX_MODELS, "models").to_pylist()
    }
    for _ in range(MAX_PASSES):
        unconverged = {name: fit for name, fit in fits.items() if not fit.done}
        if not unconverged:
            return {name: fit.line() for name, fit in fits.items()}
        for derivatives in _derivatives(log_odds_df, unconverged):
            fits[derivatives[MODEL]].advance(derivatives)
    raise RuntimeError(f"The recalibration did not converge in {MAX_PASSES} passes")


def recalibration_effect(scores_df: DataFrame) -> DataFrame:
    """Fit Platt scaling on each model's validation split and report its test Brier score before and after."""
    coefficients = fit_recalibration(scores_df.where("split = 'validation'"))
    calibrated_sql = f"1 / (1 + exp(-(slope * {_LOG_ODDS} + intercept)))"
    with_coefficients_df = scores_df.withColumn(
        "line", _lookup_by_model(coefficients)
    ).selectExpr("*", "line[0] AS slope", "line[1] AS intercept")
    return with_coefficients_df.groupBy(MODEL, "slope", "intercept").agg(
        F.expr(
            f"avg(pow({PROBABILITY} - {LABEL}, 2)) FILTER (WHERE split = 'test') AS brier_before"
        ),
        F.expr(
            f"avg(pow({calibrated_sql} - {LABEL}, 2)) FILTER (WHERE split = 'test') AS brier_after"
        ),
    )


@dataclass
class _Fit:
    """Damped Newton solver state for one model. ``point`` is the slope and intercept on the standardised log-odds."""

    center: float
    spread: float
    targets: tuple[float, float]
    point: np.ndarray
    step: np.ndarray
    done: bool
    loss: float = math.inf

    @classmethod
    def start(
        cls, positives: int, negatives: int, center: float, spread: float
    ) -> "_Fit":
        """Initialise with the best intercept-only fit, which is already optimal if all log-odds are equal."""
        targets = 1 / (negatives + 2), (positives + 1) / (positives + 2)
        base_rate = (negatives * targets[0] + positives * targets[1]) / (
            positives + negatives
        )
        initial_point = np.array([0.0, math.log(base_rate / (1 - base_rate))])
        return cls(
            center, spread or 1.0, targets, initial_point, np.zeros(2), done=not spread
        )

    def trial(self) -> tuple[float, ...]:
        return (*(self.point + self.step), self.center, self.spread, *self.targets)

    def advance(self, trial_result: Row) -> None:
        """Accept the trial point and compute the next Newton step, or halve the step if the loss increased."""
        if trial_result.loss > self.loss * (1 + 1e-12):
            self.step /= 2
            return
        self.point, self.loss = self.point + self.step, trial_result.loss
        self.step = -np.linalg.lstsq(
            np.reshape(trial_result.hessian, (2, 2)), trial_result.gradient, rcond=None
        )[0]
        self.done = bool(np.abs(self.step).max() < _STEP_TOLERANCE)

    def line(self) -> tuple[float, float]:
        slope, intercept = self.point + self.step
        return float(slope / self.spread), float(
            intercept - slope * self.center / self.spread
        )


def _derivatives(log_odds_df: DataFrame, fits: dict[str, _Fit]) -> list[Row]:
    """Compute the mean loss, gradient and Hessian at each model's trial point."""
    trials_df = log_odds_df.withColumn(
        "t", _lookup_by_model({name: fit.trial() for name, fit in fits.items()})
    )
    predictions_df = trials_df.where(F.col(MODEL).isin(*fits)).selectExpr(
        MODEL,
        "(x - t[2]) / t[3] AS u",
        "t[0] * u + t[1] AS z",
        f"t[4 + {LABEL}] AS target",
        "1 / (1 + exp(-z)) AS p",
    )
    hessian_sql = ", ".join(
        f"avg(p * (1 - p) * {factor})" for factor in ("u * u", "u", "u", "1")
    )
    derivatives_df = predictions_df.groupBy(MODEL).agg(
        F.expr("avg(greatest(z, 0D) + log1p(exp(-abs(z))) - target * z) AS loss"),
        F.expr("array(avg((p - target) * u), avg(p - target)) AS gradient"),
        F.expr(f"array({hessian_sql}) AS hessian"),
    )
    return derivatives_df.collect()


def _lookup_by_model(values_by_model: dict[str, tuple[float, ...]]) -> Column:
    entries = (
        f"{sql_text(name)}, array({', '.join(map(sql_double, values))})"
        for name, values in values_by_model.items()
    )
    return F.expr(
        f"cast(map({', '.join(entries)}) AS map<string, array<double>>)[{MODEL}]"
    )
