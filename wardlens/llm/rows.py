"""Helpers for sampling and filtering documents while preserving arbitrary extra columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.operators.frames import require_columns
from wardlens.operators.sieves import sift


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all columns in a `row` struct to avoid name collisions."""
    require_columns(docs, ["doc_id", "text"])
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", "struct(*) AS row"
    )


def anti_join(df: DataFrame, exclusions: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left anti join against a materialized table, shuffling only the rows that might match."""
    candidates, unmatched = sift(df, exclusions, on)
    return unmatched.unionByName(
        candidates.join(exclusions.select(*on), list(on), "left_anti")
    )


def sample_ids(df: DataFrame, sample_size: int) -> list[int]:
    """Sample up to `sample_size` document ids by hash, so the result depends only on the ids."""
    ids = df.filter("doc_id IS NOT NULL").select("doc_id")
    hashed_ids = ids.selectExpr("doc_id", f"xxhash64(doc_id) / {2.0**64} + 0.5 AS draw")
    # Prefilter by hash so tasks return only likely candidates instead of `sample_size` ids each.
    candidates = hashed_ids.filter(
        f"draw <= {(2 * sample_size + 50) / max(ids.count(), 1)}D"
    ).distinct()
    return [
        row.doc_id for row in candidates.orderBy("draw", "doc_id").take(sample_size)
    ]
