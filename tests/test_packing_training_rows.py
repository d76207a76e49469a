"""Tests that model fitting buffers a bounded number of rows in Python."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from wardlens.model import logistic_loss


@pytest.mark.parametrize("batch_rows", [777, 10_000, 1_000_000])
def test_packing_preserves_rows_with_bounded_memory_at_any_batch_size(batch_rows):
    ids = np.arange(1_000_000)
    table = pa.table(
        {"segment": ids % 5, "label": ids % 2, "x": ids * 1.0, "position": ids % 7}
    )
    pack_batches = logistic_loss.pack(
        SimpleNamespace(mapInArrow=lambda func, _: func), leading=1
    )
    sums = np.zeros((5, 3))
    tracemalloc.start()
    try:
        for batch in pack_batches(iter(table.to_batches(batch_rows))):
            block = np.frombuffer(batch["block"].buffers()[2]).reshape(-1, 3)
            sums[batch["segment"][0].as_py()] += block.sum(axis=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    ids_by_segment = (ids[segment::5] for segment in range(5))
    assert sums.tolist() == [
        [(row_ids % 2).sum(), row_ids.sum(), (row_ids % 7).sum()]
        for row_ids in ids_by_segment
    ]
    assert peak_bytes < table.nbytes / 6
