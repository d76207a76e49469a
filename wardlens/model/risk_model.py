"""A logistic regression model of readmission risk, stored as a small table of terms.

The log-odds are the sum of weight * (x - center) / spread over all terms. For `intercept`, x is 1.
For a numeric feature, x is the feature's value. For `feature=value`, x is 1 if the categorical
feature equals that value and 0 otherwise, so unseen categories contribute nothing.

A single table therefore stores the scaling, vocabulary and coefficients for any number of
categories. Scoring looks up each category's effect and adds the other terms in a SQL expression,
so no Python runs on the executors.
"""

import math
import os
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import InvalidModel, MissingInput
from wardlens.functions.bands import risk_bucket
from wardlens.functions.columns import identifier, literal, lookup, named_columns
from wardlens.functions.measures import sigmoid
from wardlens.operators.frames import require_columns, create_small_df
from wardlens.operators.lookups import with_lookup_value
from wardlens.schema import (
    CATEGORICAL_FEATURES,
    CLAIM_FEATURES,
    FEATURES,
    MEMBER_FEATURES,
    NUMERIC_FEATURES,
    RISK_MODEL,
)
from wardlens.sources.tables import Source, has_table, read_table, write_table

MODEL_VERSION = "1.0.0"
DEFAULT_MODEL_PATH = "models/readmission_model"
INTERCEPT = "intercept"


class Term(NamedTuple):
    """One row of the model table."""

    name: str
    center: float
    spread: float
    weight: float

    @property
    def slope(self) -> float:
        """The change in log-odds per unscaled unit. A spread of 0 is treated as 1."""
        return self.weight / (self.spread or 1.0)


class RiskModel:
    """A validated set of model terms. Terms for unknown features are retained but have no effect.

    The log-odds equal `base`, plus `slope * (x - center)` for the terms in `numeric`, plus the
    entry in `categorical` for each categorical feature's value.
    """

    def __init__(self, terms: Iterable[Term]):
        self.terms = tuple(terms)
        if not self.terms:
            raise InvalidModel("The model is empty")
        self.base = 0.0
        self.numeric: dict[str, Term] = {}
        self.categorical: dict[str, dict[str, float]] = {
            name: {} for name in CATEGORICAL_FEATURES
        }
        for term in self.terms:
            self._add(term)
        if len({term.name for term in self.terms}) < len(self.terms):
            raise InvalidModel("The model lists a term twice")

    def _add(self, term: Term) -> None:
        if None in term or not all(map(math.isfinite, term[1:])):
            raise InvalidModel(
                f"The model's term {term.name} holds a null or non-finite number"
            )
        feature, separator, value = term.name.partition("=")
        if term.name == INTERCEPT:
            self.base += term.slope * (1 - term.center)
        elif term.name in NUMERIC_FEATURES:
            self.numeric[term.name] = term
        elif separator and feature in CATEGORICAL_FEATURES:
            self.base -= term.slope * term.center
            self.categorical[feature][value] = term.slope

    @classmethod
    def load(cls, spark: SparkSession, source: Source | None = None) -> "RiskModel":
        """Load the `risk_model` table from `source`, which defaults to `resolve_model_path()`."""
        source = source or resolve_model_path()
        try:
            model_df = read_table(spark, source, "risk_model")
        except MissingInput:
            raise MissingInput(
                f"No readmission model in {source}. Train one first"
            ) from None
        return cls(map(Term, *model_df.toArrow().to_pydict().values()))

    @classmethod
    def for_job(
        cls, spark: SparkSession, source: Source, model_path: str | None
    ) -> "RiskModel":
        """Load from `model_path`, MODEL_PATH, `source` or the default path, in order of precedence.

        An explicit `risk_model` entry in a source mapping takes precedence over MODEL_PATH.
        """
        has_model_entry = isinstance(source, Mapping) and "risk_model" in source
        resolved_path = (
            model_path
            if has_model_entry
            else resolve_model_path(model_path, default="")
        )
        if resolved_path or not (
            has_model_entry or has_table(spark, source, "risk_model")
        ):
            return cls.load(spark, resolved_path)
        return cls.load(spark, source)

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Write the model to the `risk_model` table in `output_dir`, overwriting any existing one."""
        write_table(
            self.as_table(spark).coalesce(1), f"{output_dir}/risk_model.parquet"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms as a DataFrame with columns term, center, spread and weight."""
        return create_small_df(spark, self.terms, RISK_MODEL)

    def slope(self, feature: str) -> float:
        """Return the change in log-odds per unit increase in a numeric feature."""
        return self.numeric[feature].slope if feature in self.numeric else 0.0

    def with_effects(
        self, df: DataFrame, features: Iterable[str] = FEATURES
    ) -> DataFrame:
        """Add a `<feature>_effect` column per categorical feature, as required by `contribution`."""
        for name in features:
            if name in self.categorical:
                df = with_lookup_value(
                    df, name, self.categorical[name], f"{name}_effect"
                )
        return df

    def contribution(self, feature: str) -> str:
        """Return a SQL expression for a feature's log-odds contribution. Apply `with_effects` first."""
        return (
            f"{feature}_effect"
            if feature in self.categorical
            else self._scaled(feature)
        )

    def member_part(self) -> str:
        """Return a SQL expression for `base` plus the member-level feature contributions."""
        return f"({' + '.join([literal(self.base), *map(self.contribution, MEMBER_FEATURES)])})"

    def claim_part(self) -> str:
        """Return a SQL expression for the sum of the claim-level feature contributions."""
        return f"({' + '.join(map(self.contribution, CLAIM_FEATURES))})"

    def log_odds_among(
        self, categories: Mapping[str, Collection[str]], prefix: str = ""
    ) -> str:
        """Return a SQL expression for the log-odds, inlining a small set of known `categories`.

        It needs no join, so with a prefix such as "record." it can read a struct inside an array.
        """

        def build_contribution_expr(name: str) -> str:
            if name not in self.categorical:
                return self._scaled(name, prefix)
            effects = {
                value: self.categorical[name].get(value, 0.0)
                for value in categories[name]
            }
            return lookup(effects, prefix + name, 0.0)

        member_expr = " + ".join(
            [literal(self.base), *map(build_contribution_expr, MEMBER_FEATURES)]
        )
        return f"(({member_expr}) + ({' + '.join(map(build_contribution_expr, CLAIM_FEATURES))}))"

    def score(self, df: DataFrame) -> DataFrame:
        """Add an unrounded `probability` column. The input must contain all 13 features."""
        require_columns(df, FEATURES)
        probability = named_columns(
            probability=sigmoid(f"{self.member_part()} + {self.claim_part()}")
        )
        return self.with_effects(df).select(*map(identifier, df.columns), *probability)

    def _scaled(self, feature: str, prefix: str = "") -> str:
        if feature not in self.numeric:
            return literal(0.0)
        term = self.numeric[feature]
        return f"{literal(term.slope)} * (double({prefix}{feature}) - {literal(term.center)})"


def resolve_model_path(
    path: str | None = None, default: str = DEFAULT_MODEL_PATH
) -> str:
    """Return `path`, falling back to the MODEL_PATH environment variable and then `default`."""
    return path or os.environ.get("MODEL_PATH") or default


def prediction_exprs(probability: str = "probability") -> dict[str, str]:
    """Return SQL expressions for the probability (four decimals), risk bucket and model version."""
    return {
        "risk_probability": f"rint({probability} * 10000) / 10000",
        "risk_bucket": risk_bucket(probability),
        "model_version": literal(MODEL_VERSION),
    }
