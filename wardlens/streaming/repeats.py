"""Streaming deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Every key stays in the state store, since a watermark would let late duplicates through. Unlike
    an aggregation, a streaming `dropDuplicates` shuffles every row, sending all duplicates of a hot
    key to one task. Each Arrow batch is deduplicated before the shuffle to reduce this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_at": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
