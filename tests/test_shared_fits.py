"""Fits that differ only in regularization strength share their early iterations."""

import pytest

from tests.support import features
from wardlens.functions.columns import literal, named_columns
from wardlens.model import logistic_loss, training
from wardlens.schema import LABEL


def test_regularization_grid_shares_derivative_evaluations(spark, monkeypatch):
    column_exprs = {name: literal(value) for name, value in features().items()}
    column_exprs |= {"age": "id % 80", LABEL: "int(pmod(hash(id), 100) < id % 80)"}
    df = spark.range(0, 40_000, 1, 2).select(*named_columns(**column_exprs))
    evaluated_candidates = []
    original_derivatives = logistic_loss.derivatives

    def spy_derivatives(blocks, partitions, leading, candidates):
        evaluated_candidates.extend(candidates)
        return original_derivatives(blocks, partitions, leading, candidates)

    monkeypatch.setattr(logistic_loss, "derivatives", spy_derivatives)
    standalone_model = training.fit_model(df, c=0.01)
    single_fit_evaluations = len(evaluated_candidates)
    fit_specs = [
        training.FitSpec(frozenset([0]), c) for c in (0.01, 0.1, 1.0, 10.0, 100.0)
    ]
    most_regularized, *_, least_regularized = training.fit_models(df, "0L", fit_specs)
    assert (
        len(evaluated_candidates) - single_fit_evaluations < 3 * single_fit_evaluations
    )
    assert most_regularized.slope("age") == pytest.approx(
        standalone_model.slope("age"), rel=1e-7
    )
    assert most_regularized.slope("age") < least_regularized.slope("age")
