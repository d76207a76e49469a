"""Look up values in a driver-side mapping, such as a model's categories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlens.functions.columns import lookup
from wardlens.operators.frames import create_small_df
from wardlens.operators.joins import estimated_bytes, lookup_join
from wardlens.sources.workspace import stage

# Spark searches a map literal linearly. Above this many entries, a hash join is faster.
_MAX_LINEAR_SEARCH_SIZE = 32


def with_lookup_value(
    df: DataFrame, key: str, mapping: Mapping[str, float], name: str
) -> DataFrame:
    """Add column `name` with the mapped value for `key`, or 0. The mapping may be of any size."""
    if len(mapping) <= _MAX_LINEAR_SEARCH_SIZE:
        return df.selectExpr("*", f"{lookup(mapping, key, 0.0)} AS {name}")
    lookup_df = create_small_df(
        df.sparkSession, mapping.items(), f"{key} string, {name} double"
    )
    if sum(map(len, mapping)) > estimated_bytes(lookup_df):
        # Spark assumes strings are short. Stage the lookup so broadcasting uses its actual size.
        lookup_df = stage(lookup_df)
    joined = lookup_join(df, lookup_df, [key], "left", unique=True)
    return joined.selectExpr(f"* EXCEPT ({name})", f"coalesce({name}, 0D) AS {name}")
