"""Single-node reference implementations of the model math, used to verify the distributed ones."""

import numpy as np
import pandas as pd

from wardlens.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def build_design_matrix(df, terms):
    columns = []
    for term in terms.itertuples():
        feature, separator, value = term.term.partition("=")
        if term.term == "intercept":
            raw = np.ones(len(df))
        elif feature not in (CATEGORICAL_FEATURES if separator else NUMERIC_FEATURES):
            raw = np.full(len(df), term.center)
        else:
            raw = (df[feature] == value if separator else df[feature]).to_numpy(float)
        columns.append((raw - term.center) / (term.spread or 1))
    return np.column_stack(columns)


def predict_probabilities(df, terms):
    return sigmoid(
        (build_design_matrix(df, terms) * terms.weight.to_numpy()).sum(axis=1)
    )


def _class_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def objective(df, terms, c=1.0):
    labels = df[LABEL].to_numpy()
    log_odds = build_design_matrix(df, terms) @ terms.weight.to_numpy()
    loss = _class_weights(labels) @ (np.logaddexp(0, log_odds) - labels * log_odds)
    return loss + (terms.weight[terms.term != "intercept"] ** 2).sum() / (2 * c)


def fit_reference_model(df, c=1.0):
    """Minimize the objective iteratively, using a fixed upper bound on the Hessian."""
    term_specs = [("intercept", 0.0, 1.0)]
    for name in NUMERIC_FEATURES:
        scale = df[name].std(ddof=0) if df[name].nunique() > 1 else 1.0
        term_specs.append((name, df[name].mean(), scale))
    term_specs += [
        (f"{n}={value}", 0.0, 1.0) for n in CATEGORICAL_FEATURES for value in set(df[n])
    ]
    terms = pd.DataFrame(term_specs, columns=["term", "center", "spread"])
    x = build_design_matrix(df, terms)
    labels = df[LABEL].to_numpy()
    sample_weights = _class_weights(labels)
    penalty = np.r_[0, np.full(len(terms) - 1, 1 / c)]
    inverse_hessian_bound = np.linalg.inv(
        (x.T * sample_weights) @ x / 4 + np.diag(penalty)
    )
    weights = np.zeros(len(terms))
    for _ in range(5000):
        gradient = (
            x.T @ (sample_weights * (sigmoid(x @ weights) - labels)) + penalty * weights
        )
        if np.abs(gradient).max() < 1e-8:
            return terms.assign(weight=weights)
        weights -= inverse_hessian_bound @ gradient
    raise AssertionError("The brute-force fit did not converge")


def roc_auc(scores, labels, tie_tolerance=0.0, tie_weight=0.5):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    if not score_diffs.size:
        return None
    return np.where(
        np.abs(score_diffs) <= tie_tolerance, tie_weight, score_diffs > 0
    ).mean()
