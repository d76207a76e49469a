"""Train class-balanced logistic regression models.

The objective is the sum of class-weighted logistic losses plus an L2 penalty of 1 / (2c) times the
sum of squared weights, excluding the intercept. Numeric features are standardized first, and every
observed category is one-hot encoded.

Training cost is dominated by passes over the data: about six for a typical model of around 100
terms, and a few dozen with many rare categories. All models in a cross-validation or backtest share
these passes. The algorithm is the same at any cardinality; only the model size grows with it.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wardlens.errors import InvalidModel, InvalidSettingError
from wardlens.functions.columns import named_columns
from wardlens.model import logistic_loss, newton
from wardlens.model.preprocessing import (
    ClassBalance,
    Scaling,
    count_categories,
    pool_moments,
    segment_moments,
)
from wardlens.model.risk_model import INTERCEPT, RiskModel, Term
from wardlens.operators.lookups import with_lookup_value
from wardlens.schema import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES
from wardlens.session import run_concurrently
from wardlens.sources.workspace import cached

_LEADING_TERMS = 1 + len(NUMERIC_FEATURES)
_TOLERANCE = 1e-10
_WARM_START_TOLERANCE = 1e-6

# (feature, value) pairs in descending order of frequency.
Categories = list[tuple[str, str]]


class FitSpec(NamedTuple):
    """A model's training segments and inverse regularization strength `c`."""

    segments: frozenset[int]
    c: float = 1.0


class _TrainingProblem(NamedTuple):
    """A fit spec with the scaling and class balance computed from its training rows."""

    fit: FitSpec
    scaling: Scaling
    balance: ClassBalance


def fit_model(rows: DataFrame, c: float = 1.0) -> RiskModel:
    """Fit a model on rows with the 13 features and a 0/1 label. Scans the input three times."""
    return fit_models(rows, "0L", [FitSpec(frozenset([0]), c)])[0]


def fit_models(
    rows: DataFrame, segment_expr: str, specs: Sequence[FitSpec]
) -> list[RiskModel]:
    """Fit one model per spec on its segments. `segment_expr` is an integer SQL expression.

    Scaling and class weights are computed from each model's training rows. Categories that appear
    only in other segments get a weight of 0.
    """
    if any(not spec.c > 0 for spec in specs):
        raise InvalidSettingError("c must be positive")
    rows = rows.selectExpr(f"{segment_expr} AS segment", LABEL, *FEATURES)
    moments, categories = run_concurrently(
        rows.sparkSession,
        [partial(segment_moments, rows), partial(_collect_categories, rows)],
    )
    problems = [
        _TrainingProblem(
            spec,
            *pool_moments(
                [stats for stats in moments if stats.segment in spec.segments]
            ),
        )
        for spec in specs
    ]
    if not all(0 < balance.positives < balance.rows for _, _, balance in problems):
        raise InvalidModel("Training needs both readmitted and not readmitted claims")

    solutions = (
        _solve(rows, pool_moments(moments)[0], categories, problems) if problems else []
    )
    return [
        _build_model(weights, problem.scaling, categories)
        for weights, problem in zip(solutions, problems, strict=True)
    ]


def _collect_categories(rows: DataFrame) -> Categories:
    counts = count_categories(rows).toArrow()
    sort_keys = [
        ("count", "descending"),
        ("feature_no", "ascending"),
        ("value", "ascending"),
    ]
    return list(
        zip(
            *counts.sort_by(sort_keys).select(["feature", "value"]).to_pydict().values()
        )
    )


def _solve(
    rows: DataFrame,
    common: Scaling,
    categories: Categories,
    problems: Sequence[_TrainingProblem],
) -> list[np.ndarray]:
    """Solve for each problem's weights, sharing one cached copy of the data scaled by `common`."""
    positions = {name: {} for name in CATEGORICAL_FEATURES}
    for position, (name, value) in enumerate(categories, _LEADING_TERMS):
        positions[name][value] = float(position)
    for name in positions:
        rows = with_lookup_value(rows, name, positions[name], f"{name}_position")
    leading_columns = named_columns(intercept="1D", **common.scaled())
    encoded_df = rows.select(
        "segment", LABEL, *leading_columns, *(f"{name}_position" for name in positions)
    )
    with cached(logistic_loss.pack(encoded_df, _LEADING_TERMS)) as blocks:
        partitions = blocks.select(spark_partition_id()).distinct().count()
        evaluate = partial(_penalised_losses, blocks, partitions, common)
        initial_weights = _compute_initial_weights(
            evaluate, problems, _LEADING_TERMS + len(categories)
        )
        return newton.minimise(partial(evaluate, problems), initial_weights, _TOLERANCE)


def _compute_initial_weights(
    evaluate: Callable, problems: Sequence[_TrainingProblem], num_terms: int
) -> list[np.ndarray]:
    """Return initial weights. Fits differing only in c warm-start from a coarse fit at the median c."""
    groups = defaultdict(list)
    for problem in sorted(problems, key=lambda problem: problem.fit.c):
        groups[problem.fit.segments].append(problem)
    initial_weights = [np.zeros(num_terms)] * len(groups)
    if len(groups) < len(problems):
        median_problems = [group[len(group) // 2] for group in groups.values()]
        initial_weights = newton.minimise(
            partial(evaluate, median_problems), initial_weights, _WARM_START_TOLERANCE
        )
    weights_by_segments = dict(zip(groups, initial_weights, strict=True))
    return [weights_by_segments[problem.fit.segments] for problem in problems]


def _penalised_losses(
    blocks: DataFrame,
    partitions: int,
    common: Scaling,
    problems: Sequence[_TrainingProblem],
    trials: Mapping[int, np.ndarray],
) -> dict[int, newton.Derivatives]:
    """Compute each trial's regularized loss and derivatives, under its own scaling, in one pass.

    Trials with the same segments and weights differ only in their penalty, so they are
    deduplicated before aggregation.
    """
    candidates = {}
    first_id_by_key = {}
    candidate_ids = {}
    for model_id, weights in trials.items():
        spec, scaling, balance = problems[model_id]
        candidate_id = candidate_ids[model_id] = first_id_by_key.setdefault(
            (spec.segments, weights.tobytes()), model_id
        )
        rescaled_weights = _convert_weights(
            _build_rescaling_matrix(scaling, common, _LEADING_TERMS), weights
        )
        candidates[candidate_id] = logistic_loss.Candidate(
            rescaled_weights, spec.segments, balance.weights
        )
    derivatives = logistic_loss.derivatives(
        blocks, partitions, _LEADING_TERMS, candidates
    )
    results = {}
    for model_id, candidate_id in candidate_ids.items():
        unregularized = derivatives[candidate_id]
        weights = trials[model_id]
        hessian_size = len(unregularized.hessian)
        transform = _build_rescaling_matrix(
            problems[model_id].scaling, common, hessian_size
        )
        penalty = np.r_[0, np.full(len(weights) - 1, 1 / problems[model_id].fit.c)]
        results[model_id] = newton.Derivatives(
            unregularized.loss + penalty @ weights**2 / 2,
            _convert_weights(transform.T, unregularized.gradient) + penalty * weights,
            transform.T @ unregularized.hessian @ transform
            + np.diag(penalty[:hessian_size]),
            unregularized.diagonal + penalty[hessian_size:],
        )
    return results


def _convert_weights(transform: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.r_[transform @ vector[: len(transform)], vector[len(transform) :]]


def _build_rescaling_matrix(
    scaling: Scaling, common: Scaling, num_terms: int
) -> np.ndarray:
    """Build the matrix that converts the first `num_terms` weights from `scaling` to `common`."""
    transform = np.identity(num_terms)
    for index, name in enumerate(NUMERIC_FEATURES, start=1):
        transform[index, index] = common.spreads[name] / scaling.spreads[name]
        transform[0, index] = (
            common.centers[name] - scaling.centers[name]
        ) / scaling.spreads[name]
    return transform


def _build_model(
    weights: np.ndarray, scaling: Scaling, categories: Categories
) -> RiskModel:
    terms = [
        (INTERCEPT, 0.0, 1.0),
        *(
            (name, scaling.centers[name], scaling.spreads[name])
            for name in NUMERIC_FEATURES
        ),
        *((f"{name}={value}", 0.0, 1.0) for name, value in categories),
    ]
    weighted_terms = zip(terms, weights.tolist(), strict=True)
    return RiskModel(Term(*term, weight) for term, weight in weighted_terms)
