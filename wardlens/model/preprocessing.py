"""Preprocessing fitted on training data: feature scaling, class weights and category vocabulary."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from wardlens.functions.columns import literal, sql_literals, named_columns, record
from wardlens.operators.frames import create_small_df
from wardlens.operators.joins import lookup_join, with_size_stats
from wardlens.operators.ranking import number_rows
from wardlens.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each numeric feature."""

    centers: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaling":
        """Load scaling parameters from a DataFrame produced by `as_table`."""
        rows = df.take(len(NUMERIC_FEATURES))
        return cls(
            {r.feature: r.center for r in rows}, {r.feature: r.spread for r in rows}
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one (feature, center, spread) row per numeric feature."""
        rows = [
            (name, self.centers[name], self.spreads[name]) for name in NUMERIC_FEATURES
        ]
        return create_small_df(
            spark, rows, "feature string, center double, spread double"
        ).coalesce(1)

    def scaled(self) -> dict[str, str]:
        """Return a SQL expression for the z-score of each numeric feature."""
        return {
            name: f"({name} - {literal(self.centers[name])}) / {literal(self.spreads[name])}"
            for name in NUMERIC_FEATURES
        }


@dataclass(frozen=True)
class ClassBalance:
    """The total and positive-class row counts of a training set."""

    rows: int
    positives: int

    @property
    def weights(self) -> tuple[float, float]:
        """The class weights for labels 0 and 1, giving each class half of the total weight."""
        half_count = self.rows / 2
        return half_count / max(self.rows - self.positives, 1), half_count / max(
            self.positives, 1
        )

    def weight(self) -> str:
        """Return a SQL expression for a row's class weight."""
        return f"array({sql_literals(self.weights)})[{LABEL}]"


def fit_scaling(rows: DataFrame) -> tuple[Scaling, ClassBalance]:
    """Compute the scaling parameters and class balance over all rows in a single pass."""
    return pool_moments(segment_moments(rows.selectExpr("*", "0 AS segment")))


def segment_moments(rows: DataFrame) -> list[Row]:
    """Collect counts and feature moments per `segment` (e.g. fold or quarter) for `pool_moments`."""
    moment_exprs = {
        name: record(
            low=f"min({name})",
            high=f"max({name})",
            mean=f"avg({name})",
            var=f"var_pop({name})",
        )
        for name in NUMERIC_FEATURES
    }
    aggregations = named_columns(
        rows="count(*)", positives=f"count_if({LABEL} = 1)", **moment_exprs
    )
    return rows.groupBy("segment").agg(*aggregations).collect()


def pool_moments(segments: Sequence[Row]) -> tuple[Scaling, ClassBalance]:
    """Pool segment statistics into scaling and class balance. Constant features get a spread of 1."""
    rows = sum(segment.rows for segment in segments)
    means, stddevs = {}, {}
    for name in NUMERIC_FEATURES:
        weighted_stats = [(segment.rows / rows, segment[name]) for segment in segments]
        # Rounding in pooled means can give a constant feature a stddev of 1e-17, so compare min and max.
        bounds = {
            bound for _, stats in weighted_stats for bound in (stats.low, stats.high)
        }
        if len(bounds) <= 1:
            means[name], stddevs[name] = float(min(bounds, default=0)), 1.0
            continue
        mean = means[name] = math.fsum(
            weight * stats.mean for weight, stats in weighted_stats
        )
        variances = (
            weight * (stats.var + (stats.mean - mean) ** 2)
            for weight, stats in weighted_stats
        )
        stddevs[name] = math.sqrt(math.fsum(variances))
    positives = sum(segment.positives for segment in segments)
    return Scaling(means, stddevs), ClassBalance(rows, positives)


def count_categories(rows: DataFrame) -> DataFrame:
    """Return the row `count` per categorical `feature`, its `feature_no`, and non-null `value`."""
    struct_exprs = ", ".join(
        record(feature_no=str(index), feature=literal(name), value=name)
        for index, name in enumerate(CATEGORICAL_FEATURES)
    )
    unpivoted_df = rows.selectExpr(f"inline(array({struct_exprs}))").filter(
        "value IS NOT NULL"
    )
    return unpivoted_df.groupBy("feature_no", "feature", "value").count()


def fit_vocabulary(rows: DataFrame) -> DataFrame:
    """Assign each observed category a zero-based `position`, ordered by feature, then code point."""
    indexed_df, _ = number_rows(
        count_categories(rows), ["feature_no", "value"], "place"
    )
    return indexed_df.selectExpr("feature", "value", "int(place - 1) AS position")


def one_hot_encode(rows: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add `width` and `active_indexes`, the sparse one-hot encoding of each row.

    Null and unseen values set no indicator. The vocabulary can be of any size: a feature's lookup
    table is broadcast only if it fits within the broadcast threshold.
    """
    encoded_df = rows
    vocabulary_size = vocabulary_df.count()
    for name in CATEGORICAL_FEATURES:
        lookup_df = vocabulary_df.filter(f"feature = '{name}'")
        lookup_df = lookup_df.selectExpr(
            f"value AS {name}", f"position AS {name}_position"
        )
        encoded_df = lookup_join(
            encoded_df, with_size_stats(lookup_df), [name], "left", unique=True
        )
    position_columns = ", ".join(f"{name}_position" for name in CATEGORICAL_FEATURES)
    return encoded_df.select(
        *rows.columns,
        *named_columns(
            width=str(vocabulary_size),
            active_indexes=f"array_compact(array({position_columns}))",
        ),
    )
