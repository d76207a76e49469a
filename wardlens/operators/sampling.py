"""Exact-size random splits and samples, reproducible regardless of row order and partitioning."""

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from wardlens.errors import InvalidSettingError
from wardlens.functions.columns import named_columns
from wardlens.functions.draws import RandomDraws
from wardlens.operators.ranking import (
    SOURCE_PARTITION,
    number_rows,
    with_source_partition,
)
from wardlens.operators.sieves import sift
from wardlens.session import shuffle_partitions
from wardlens.sources.workspace import stage

_COPIES_PER_TASK = 50_000
_RANDOM_KEY_BITS = 60
_BITS_PER_PASS = 10

PartSizes = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def _with_random_key(df: DataFrame, seed: int, distinct: bool) -> DataFrame:
    """Stage the rows and add `_draw`, a random key that differs even between duplicate rows.

    The key is derived from the row's content and its index among its duplicates. Only a content
    hash is shuffled to find candidate duplicates; all other rows avoid the shuffle.
    """
    content_hash = RandomDraws(seed, ", ".join(df.columns)).bits("content")
    hashed = stage(df.select("*", *named_columns(_content=content_hash)))
    duplicate_hashes = (
        hashed.groupBy("_content").count().filter("count > 1").select("_content")
    )
    if distinct or (duplicate_hashes := stage(duplicate_hashes)).isEmpty():
        numbered = hashed.selectExpr("*", "1L AS _copy")
    else:
        candidates, unique_rows = sift(hashed, duplicate_hashes, ["_content"])
        numbered = unique_rows.selectExpr("*", "1L AS _copy").union(
            _number_duplicates(candidates)
        )
    key_expr = f"shiftrightunsigned(xxhash64(_content, _copy), {64 - _RANDOM_KEY_BITS}) AS _draw"
    return numbered.selectExpr(*df.columns, key_expr)


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add `_copy`, a one-based index within each group of identical rows.

    Duplicates are aggregated to a count rather than shuffled to one task, and large groups are
    exploded back into rows across many tasks.
    """
    groups = stage(df.groupBy(*df.columns).agg(*named_columns(_copies="count(*)")))
    chunks = groups.filter(f"_copies <= {_COPIES_PER_TASK}").selectExpr(
        "*", "1L AS _first"
    )
    large_groups = groups.filter(f"_copies > {_COPIES_PER_TASK}")
    if large_groups.count():
        chunk_starts = f"explode(sequence(1L, _copies, {_COPIES_PER_TASK}L)) AS _first"
        num_partitions = shuffle_partitions(df.sparkSession)
        chunks = chunks.union(
            large_groups.selectExpr("*", chunk_starts).repartition(
                num_partitions, "_first"
            )
        )
    index_expr = f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK - 1}, _copies))) AS _copy"
    return chunks.selectExpr(*df.columns, index_expr)


def exact_random_split(
    df: DataFrame, stratum: str, sizes: PartSizes, seed: int, distinct: bool = False
) -> DataFrame:
    """Randomly split each stratum into parts of exact size, numbered from 0 in `part`.

    `stratum` is a non-null integer column. `sizes` maps the row counts per stratum to each
    stratum's part sizes. Every row gets a random key, and the split boundaries are found by
    counting keys, without a sort. Set `distinct` for rows known to be unique to get the same
    result while skipping duplicate detection.
    """
    keyed_df = _with_random_key(df, seed, distinct)
    boundary_flags = [
        f"int({stratum} = {boundary.stratum} AND _draw >= {boundary.prefix << boundary.open_bits}L)"
        for boundary in _find_split_boundaries(keyed_df, stratum, sizes)
    ]
    return keyed_df.selectExpr(
        *df.columns, f"{' + '.join(['0', *boundary_flags])} AS part"
    )


@dataclass
class _SplitBoundary:
    """A split boundary at row offset `remaining` within the random keys that start with `prefix`."""

    stratum: int
    remaining: int
    prefix: int = 0
    open_bits: int = _RANDOM_KEY_BITS

    def narrow(self, counts: Mapping[tuple[int, int], int]) -> None:
        """Resolve the next bits of the prefix, given row counts per stratum and extended prefix."""
        base = self.prefix << _BITS_PER_PASS
        sizes = (
            counts.get((self.stratum, base + bucket), 0)
            for bucket in range(2**_BITS_PER_PASS)
        )
        offsets = list(accumulate(sizes, initial=0))
        bucket = bisect_right(offsets, self.remaining) - 1
        self.prefix, self.remaining = base + bucket, self.remaining - offsets[bucket]
        self.open_bits -= _BITS_PER_PASS


def _find_split_boundaries(
    keyed_df: DataFrame, stratum: str, sizes: PartSizes
) -> list[_SplitBoundary]:
    """Find the split boundaries by radix selection.

    Each pass counts 1,024 buckets per boundary. Four or five passes are enough for 10^12 rows.
    """

    def count_prefixes(df: DataFrame, open_bits: int) -> dict[tuple[int, int], int]:
        prefix = named_columns(prefix=f"_draw >> {open_bits - _BITS_PER_PASS}")
        return {
            row[:2]: row[2] for row in df.groupBy(stratum, *prefix).count().collect()
        }

    counts = count_prefixes(keyed_df, _RANDOM_KEY_BITS)
    totals: dict[int, int] = {}
    for (value, _), count in counts.items():
        totals[value] = totals.get(value, 0) + count
    boundaries = [
        _SplitBoundary(value, end)
        for value, parts in sizes(totals).items()
        for end in accumulate(parts[:-1])
    ]
    unresolved = boundaries
    while True:
        for boundary in unresolved:
            boundary.narrow(counts)
        unresolved = [boundary for boundary in unresolved if boundary.remaining]
        if not unresolved:
            return boundaries
        open_bits = unresolved[0].open_bits
        if not open_bits:
            raise InvalidSettingError(
                "Two rows drew the same number at a boundary; use another seed"
            )
        range_filter = " OR ".join(
            f"({stratum} = {boundary.stratum} AND _draw >> {open_bits} = {boundary.prefix})"
            for boundary in unresolved
        )
        counts = count_prefixes(keyed_df.filter(range_filter), open_bits)


def stratified_split(
    df: DataFrame, label: str, seed: int, test_percent: int = 20, distinct: bool = False
) -> DataFrame:
    """Add `split_name` (train or test), preserving the class ratio of a 0/1 label in both splits.

    The test split gets `test_percent` of the rows, rounded up.
    """

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        total = max(sum(counts.values()), 1)
        test_size = -(-total * test_percent // 100)
        test_positives = (2 * test_size * counts.get(1, 0) + total) // (2 * total)
        test_counts = {0: test_size - test_positives, 1: test_positives}
        return {
            value: [test_counts[value], count - test_counts[value]]
            for value, count in counts.items()
        }

    if not 0 < test_percent < 100:
        raise InvalidSettingError("test_percent must lie between 0 and 100")
    return exact_random_split(df, label, get_split_sizes, seed, distinct).selectExpr(
        *df.columns, "if(part = 0, 'test', 'train') AS split_name"
    )


def stratified_folds(df: DataFrame, label: str, seed: int, folds: int) -> DataFrame:
    """Add a zero-based `fold` column. For each label, fold sizes differ by at most one."""

    def get_fold_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            value: [(count + fold) // folds for fold in range(folds)]
            for value, count in counts.items()
        }

    if folds < 2:
        raise InvalidSettingError("There must be at least two folds")
    return exact_random_split(df, label, get_fold_sizes, seed).withColumnRenamed(
        "part", "fold"
    )


def sample_with_replacement(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly with replacement, numbered by `draw_no`.

    Rows are numbered in content order and each draw joins to a random row number, so the join keys
    are uniform regardless of data skew. Empty input yields an empty sample.
    """
    numbered, row_count = number_rows(
        with_source_partition(df), [*df.columns, SOURCE_PARTITION], "_row_no"
    )
    row_index = RandomDraws(seed, "id").below("row", max(row_count, 1))
    draws = df.sparkSession.range(1, size + 1).select(
        *named_columns(draw_no="id", _row_no=f"{row_index} + 1")
    )
    return draws.join(numbered, "_row_no").select("draw_no", *df.columns)
