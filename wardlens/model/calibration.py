"""Platt scaling to convert class-balanced scores into calibrated probabilities."""

import math

import numpy as np
from pyspark.sql import DataFrame

from wardlens.functions.columns import literal, named_columns
from wardlens.functions.measures import sigmoid
from wardlens.model.newton import Derivatives, minimise
from wardlens.operators.frames import create_small_df
from wardlens.schema import LABEL
from wardlens.sources.workspace import checkpoint

_SCHEMA = (
    "rows_used bigint, intercept double, slope double, observed_rate double, "
    "mean_before double, mean_after double, brier_before double, brier_after double"
)


def recalibrate(scored_df: DataFrame) -> DataFrame:
    """Fit `intercept + slope * log_odds` to the 0/1 labels by unregularized maximum likelihood.

    Returns one row with the coefficients, plus the mean probability and Brier score before and
    after calibration. A finite, unique maximum exists only if the two classes' scores overlap;
    otherwise the coefficients and post-calibration metrics are null.
    """
    points_df = checkpoint(scored_df.selectExpr("log_odds AS z", f"{LABEL} AS y"))
    overlap_expr = (
        "max(if(y = 0, z, NULL)) > min(if(y = 1, z, NULL)) "
        "AND max(if(y = 1, z, NULL)) > min(if(y = 0, z, NULL))"
    )
    summary_cols = named_columns(
        rows="count(*)", rate="avg(y)", middle="avg(z)", overlap=overlap_expr
    )
    raw_stats = points_df.agg(
        *summary_cols, *named_columns(**_calibration_metric_exprs("z"))
    ).first()
    intercept = slope = mean_after = brier_after = None
    if raw_stats.overlap:
        # MLlib's solver stops near 1e-8, too early for the mean to match the observed rate.
        centred_df = points_df.selectExpr(f"z - {literal(raw_stats.middle)} AS x", "y")
        initial_params = np.array(
            [math.log(raw_stats.rate / (1 - raw_stats.rate)), 0.0]
        )
        ((centred_intercept, slope),) = minimise(
            lambda params: {0: _compute_logistic_loss(centred_df, *params[0])},
            [initial_params],
            1e-13,
        )
        intercept = centred_intercept - slope * raw_stats.middle
        calibrated_log_odds = f"{literal(intercept)} + {literal(slope)} * z"
        mean_after, brier_after = points_df.agg(
            *named_columns(**_calibration_metric_exprs(calibrated_log_odds))
        ).first()
    row = (
        raw_stats.rows,
        intercept,
        slope,
        raw_stats.rate,
        raw_stats.mean,
        mean_after,
        raw_stats.brier,
        brier_after,
    )
    return create_small_df(scored_df.sparkSession, [row], _SCHEMA)


def _calibration_metric_exprs(log_odds: str) -> dict[str, str]:
    return {
        "mean": f"avg({sigmoid(log_odds)})",
        "brier": f"avg(pow({sigmoid(log_odds)} - y, 2))",
    }


def _compute_logistic_loss(
    points_df: DataFrame, intercept: float, slope: float
) -> Derivatives:
    """Compute the mean logistic loss of `intercept + slope * x` and its derivatives in one pass."""
    logits_df = points_df.selectExpr(
        "*", f"{literal(intercept)} + {literal(slope)} * x AS t"
    )
    agg_cols = named_columns(
        loss="avg(greatest(t, 0D) - y * t + log1p(exp(-abs(t))))",
        gradient="array(avg(p - y), avg((p - y) * x))",
        curvature="array(avg(p * (1 - p)), avg(p * (1 - p) * x), avg(p * (1 - p) * x * x))",
    )
    stats = logits_df.selectExpr("*", f"{sigmoid('t')} AS p").agg(*agg_cols).first()
    hessian = np.array([stats.curvature[:2], stats.curvature[1:]])
    return Derivatives(stats.loss, np.array(stats.gradient), hessian)
