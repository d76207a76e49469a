"""Bloom filter pre-filtering, to avoid shuffling rows that cannot have a matching key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wardlens.functions.columns import identifier, named_columns

# Maximum number of (word index, bitmask) rows in the Bloom filter, regardless of the key count.
_WORDS = 2**19


def sift(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches.

    The keys are aggregated into a bounded-size Bloom filter, which is broadcast to avoid shuffling
    `rows`. The false positive rate grows beyond a few million keys. Matching is null-safe, and the
    key columns must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"{key_hash} & {_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (32, 40)
    )
    bloom_filter = keys.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_set=f"bit_or({bitmask})")
    )
    hashed = rows.select("*", *named_columns(_word=word_index, _bits=bitmask))
    joined = hashed.join(broadcast(bloom_filter), "_word", "left")
    may_match = "(coalesce(_set, 0L) & _bits) = _bits"
    columns = list(map(identifier, rows.columns))
    return joined.filter(may_match).select(*columns), joined.filter(
        f"NOT {may_match}"
    ).select(*columns)
