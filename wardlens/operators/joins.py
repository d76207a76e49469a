"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and never on the right side of a left join. Many lookups here are aggregates, so hot keys
are detected and salted explicitly unless the caller indicates that this is unnecessary.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from wardlens.functions.columns import is_in_null_safe, all_not_null, is_in
from wardlens.operators.sieves import sift
from wardlens.session import shuffle_partitions
from wardlens.sources.workspace import stage

# Hot keys are detected on a sample. Sampling only affects salting; every row is still joined.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10

# Salts hash to arbitrary tasks, so split a hot key into buckets much smaller than one task.
_SALTS_PER_TASK = 64

# Maximum number of keys to push down to a Parquet scan for row group pruning.
_MAX_LISTED_KEYS = 1000

# Below this size, shuffling a table is faster than building a prefilter and scanning it twice.
_MIN_PREFILTER_BYTES = 8 * 2**20

# Maps each hot key's 64-bit hash to its number of salts.
HotKeys = dict[int, int]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def with_size_stats(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup for accurate size statistics, unless it can already be broadcast.

    Spark estimates a filtered or aggregated lookup to be about as large as its input, and would
    shuffle the other side of the join before finding it is small. Staging exposes its actual size.
    """
    return lookup if fits_broadcast(lookup) else stage(lookup)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    unique: bool = False,
    unique_facts: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Join facts to a lookup, broadcasting it if small enough and salting hot keys otherwise.

    `how` is inner, left, left_semi or left_anti. Hot key detection costs one scan per side. Set
    `unique` (lookup) or `unique_facts` to skip it for a side with one row per key. Set `splittable`
    to skip both for an inner join of two plain scans whose result isn't grouped by the join key,
    since AQE handles skew in those joins.
    """
    if fits_broadcast(lookup):
        # Without the hint, AQE may turn this into an unsalted shuffle join.
        return facts.join(broadcast(lookup), list(on), how)
    lookup = lookup.filter(all_not_null(on))
    fact_keys = facts.select(*on)
    if fits_broadcast(fact_keys):
        # For a small fact table, such as a micro-batch, shuffle only the matching lookup rows.
        lookup = lookup.join(broadcast(fact_keys), list(on), "left_semi")
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*on).distinct()
        unique = True
    if splittable and _is_skew_join_enabled(facts.sparkSession):
        return facts.join(lookup, list(on), how)
    hot_fact_keys = {} if unique_facts else _find_hot_keys(facts, on)
    return _salted_join(
        facts,
        lookup,
        on,
        how,
        hot_fact_keys,
        {} if unique else _find_hot_keys(lookup, on),
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, exact: bool = True
) -> DataFrame:
    """Keep rows whose key is in `keys` (null-safe). Small key sets are pushed down to the scan.

    With `exact=False`, the result may include false positives, but the rows are scanned once and
    never shuffled, regardless of the number of keys.
    """
    keys = keys.select(key)
    key_values = [value for (value,) in keys.take(_MAX_LISTED_KEYS + 1)]
    if len(key_values) <= _MAX_LISTED_KEYS:
        return rows.filter(is_in_null_safe(key, key_values))
    if exact or fits_broadcast(keys):
        return null_safe_join(rows, keys, [key], "left_semi")
    # Equal values of different types, such as int and bigint, have different hashes.
    cast_keys = keys.select(col(key).try_cast(rows.schema[key].dataType))
    candidates, _ = sift(rows, cast_keys, [key])
    return candidates


def null_safe_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    unique_facts: bool = False,
) -> DataFrame:
    """Run a null-safe `lookup_join`. For a left or inner join, lookup keys must be unique."""
    key_struct = f"struct({', '.join(on)}) AS _key"
    facts = facts.selectExpr("*", key_struct)
    lookup = lookup.selectExpr("*", key_struct).drop(*on)
    joined = lookup_join(
        facts, lookup, ["_key"], how, unique=True, unique_facts=unique_facts
    )
    return joined.drop("_key")


def sparse_join(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a left `null_safe_join` optimized for few matches, shuffling only candidate rows.

    `facts` may be scanned twice, so it must be deterministic.
    """
    if fits_broadcast(lookup) or estimated_bytes(facts) < _MIN_PREFILTER_BYTES:
        return null_safe_join(facts, lookup, on, "left")
    candidates, unmatched = sift(facts, lookup, on)
    joined = null_safe_join(candidates, lookup, on, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def flag_matches(
    facts: DataFrame, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column that is true if the row's key is in the lookup. Nulls never match."""
    keys = lookup.select(key).distinct().withColumn(flag_column, lit(True))
    joined = lookup_join(facts, keys, [key], "left", unique=True)
    return joined.withColumn(flag_column, expr(f"{flag_column} IS NOT NULL"))


def with_next_occurrence(
    rows: DataFrame, key: str, of: str, after: str, name: str
) -> DataFrame:
    """Add column `name` with the key's earliest `of` later than `after` (an as-of self-join).

    Rows and events are unioned into one timeline per key and scanned in descending order to avoid a
    pairwise join. A hot key's rows are salted, and its distinct events are replicated to each salt.
    """
    hot_keys = _find_hot_keys(rows, [key])
    is_hot = _key_hash_in_expr([key], hot_keys)
    events = rows.selectExpr(key, f"{of} AS _at", f"{of} AS _event").filter(
        "_event IS NOT NULL"
    )
    events = events.filter(f"NOT {is_hot}").union(events.filter(is_hot).distinct())
    probes = _with_salt(
        rows.selectExpr("*", f"{after} AS _at"), [key], dealt=hot_keys, copied={}
    )
    timeline = probes.unionByName(
        _with_salt(events, [key], dealt={}, copied=hot_keys), allowMissingColumns=True
    )
    next_event_expr = (
        f"min(_event) OVER (PARTITION BY {key}, _salt "
        "ORDER BY _at DESC NULLS FIRST, _event NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    )
    with_next_event = timeline.selectExpr("*", f"{next_event_expr} AS {name}")
    return with_next_event.filter("_event IS NULL").select(*rows.columns, name)


def hot_key_expr(rows: DataFrame, key: str, tasks: int) -> str:
    """Return a SQL predicate for keys that would fill at least half a task, given `tasks` tasks."""
    return _key_hash_in_expr([key], _find_hot_keys(rows, [key], tasks))


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(conf_key).lower() == "true" for conf_key in conf_keys)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates the other side's matching rows."""
    right_hot_keys = {
        key: num_salts
        for key, num_salts in right_hot_keys.items()
        if key not in left_hot_keys
    }
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(on), how)
    left = _with_salt(left, on, dealt=left_hot_keys, copied=right_hot_keys)
    right = _with_salt(right, on, dealt=right_hot_keys, copied=left_hot_keys)
    joined = left.join(right.withColumn("_matched", lit(True)), [*on, "_salt"], how)
    if how == "left":
        # A replicated left row matches under at least one salt, so drop its unmatched replicas.
        joined = joined.filter(
            f"_matched OR NOT {_key_hash_in_expr(on, right_hot_keys)}"
        )
    return joined.drop("_salt", "_matched")


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], tasks: int | None = None
) -> HotKeys:
    """Find keys with at least half an average task's rows. There are at most two per task.

    Salt counts are proportional to each key's row count, which bounds the total replication.
    """
    tasks = tasks or shuffle_partitions(df.sparkSession)
    sample_df = df.selectExpr(f"{_key_hash_expr(on)} AS key").sample(
        _SAMPLE_FRACTION, seed=0
    )
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(2 * tasks + 1)
    )
    samples_per_task = key_counts.pop(None, 0) / tasks
    return {
        key: 2 ** math.ceil(math.log2(_SALTS_PER_TASK * count / samples_per_task))
        for key, count in key_counts.items()
        if count >= max(samples_per_task / 2, _MIN_SAMPLE_HITS)
    }


def _with_salt(
    df: DataFrame, on: Sequence[str], dealt: HotKeys, copied: HotKeys
) -> DataFrame:
    """Add `_salt`: one salt per row for `dealt` keys, a replica per salt for `copied` keys, else 0.

    For `dealt` keys, the salt is a hash of the input partition id and one column value. Unlike a
    random salt, it is stable on task retry, and it can split identical rows across partitions.
    """
    salt_source = next((name for name in df.columns if name not in on), "0")
    salt_expr = f"pmod(hash(spark_partition_id(), {salt_source}), {_salt_count_expr(on, dealt)})"
    replicate_expr = (
        f"explode(sequence(_salt, _salt + {_salt_count_expr(on, copied)} - 1))"
    )
    salted = df.withColumn("_salt", expr(salt_expr if dealt else "0"))
    return salted.withColumn("_salt", expr(replicate_expr)) if copied else salted


def _salt_count_expr(on: Sequence[str], hot_keys: HotKeys) -> str:
    cases = " ".join(
        f"WHEN {_key_hash_in_expr(on, [key for key in hot_keys if hot_keys[key] == count])} THEN {count}"
        for count in sorted(set(hot_keys.values()))
    )
    return f"CASE {cases} ELSE 1 END" if hot_keys else "1"


def _key_hash_expr(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _key_hash_in_expr(on: Sequence[str], key_hashes: Iterable[int]) -> str:
    return is_in(_key_hash_expr(on), key_hashes)
