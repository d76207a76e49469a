"""Zstandard dictionary training."""

from collections.abc import Sequence

import zstandard

_SEGMENT_BYTES = 200
_MATCH_BYTES = 8
_MIN_SAMPLES = 10


def train_dictionary(samples: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most `size` bytes. With too little data, concatenate the samples."""
    samples = [sample for sample in samples if len(sample) >= _MATCH_BYTES]
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) <= size:
        return b"".join(samples)[:size]
    dictionary = zstandard.train_dictionary(
        size, samples, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=level, split_point=1.0
    )
    return dictionary.as_bytes()
