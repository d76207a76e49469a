"""Detect benchmark contamination in training text by winnowing, using only Spark built-ins.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and selects the minimum
hash in each span of words as a fingerprint. Two texts that share a whole span select the same
n-gram from it, so joining on fingerprints finds every shared span using only a quarter of the
n-grams. Each candidate is then extended to the full benchmark window and verified by exact match.

The benchmark side of both joins has a bounded number of rows per key, so neither a passage common
to most documents nor a template common to all items causes a join explosion.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    transform,
    translate,
    when,
)

from wardlens.errors import InvalidSettingError
from wardlens.functions.columns import named_columns
from wardlens.llm.array_columns import index_range, let
from wardlens.llm.rows import with_row_struct, anti_join
from wardlens.llm.tasks import materialize, spread, select_texts
from wardlens.operators.frames import require_columns
from wardlens.operators.sieves import sift

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Key on both id and text hash to distinguish rows with duplicate or null ids.
_ROW_KEY = "struct(doc_id, xxhash64(text) AS text_hash) AS row_key"

# `pick` packs a fingerprint into the high 32 bits and its first word's index into the low 32 bits.
_FINGERPRINT = "int(shiftright(pick, 32)) AS fingerprint"
_FINGERPRINT_POSITION = f"int(pick & {2**32 - 1})"

_WORDS_COVERED = """aggregate(
    array_sort(collect_set(struct(start, start + length AS stop))),
    struct(0L AS words, 0 AS reach),
    (seen, span) -> struct(
        seen.words + greatest(span.stop - greatest(span.start, seen.reach), 0) AS words,
        greatest(seen.reach, span.stop) AS reach)
).words"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    ASCII letters are lowercased. A document word is a hit if a matching window covers it. Returns
    one row per input row: `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted as strings) and
    `contaminated`, which is true if there are hits covering at least `min_hit_percent` of the words.

    Null text is treated as empty. Each row is evaluated on its own text regardless of its id. Items
    with a null id still produce hits but are omitted from `item_ids`, which is deduplicated. Other
    columns are ignored.
    """
    texts = spread(select_texts(docs))
    matches = _find_matches(texts, benchmark, window_words, min_hit_percent).drop(
        "n_words"
    )
    n_words = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    word_counts = texts.select("doc_id", expr(_ROW_KEY), n_words.alias("n_words"))
    return word_counts.join(matches, "row_key", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "contaminated IS TRUE AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    matches = _find_matches(
        spread(select_texts(docs)), benchmark, window_words, min_hit_percent
    )
    contaminated_keys = materialize(matches.filter("contaminated").select("row_key"))
    keyed_docs = with_row_struct(docs).selectExpr(_ROW_KEY, "row")
    return anti_join(keyed_docs, contaminated_keys, ["row_key"]).select("row.*")


def winnow(words: Column, span: int) -> Column:
    """Return the minimum n-gram hash, packed with its position, for each `span` consecutive words.

    Ties go to the leftmost n-gram.
    """
    ngram_size = _ngram_size(span)

    def pack_ngram_hash(start: Column) -> Column:
        fingerprint = F.hash(
            lit(span), *(words[start + offset] for offset in range(ngram_size))
        )
        return shiftleft(fingerprint.cast("long"), 32) + start

    def sliding_min(hashes: Column) -> Column:
        return transform(
            index_range(size(words) - span + 1),
            lambda i: least(
                *(hashes[i + offset] for offset in range(span - ngram_size + 1))
            ),
        )

    hashes = transform(index_range(size(words) - ngram_size + 1), pack_ngram_hash)
    return hashes if ngram_size == span else let(hashes, sliding_min)


def _ngram_size(span: int) -> int:
    return min(span, max(3, (span + 1) // 2))


def _words(text_col: str) -> Column:
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_PATTERN), 0)


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    """Return one row per `row_key` whose text contains a benchmark window."""
    if window_words < 1:
        raise InvalidSettingError("window_words must be at least 1")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    # Materialize both tables so Spark uses their actual sizes to decide whether to broadcast.
    seeds = materialize(windows.select("fingerprint", "lead", "length").distinct())
    passages = materialize(
        windows.groupBy("passage").agg(collect_set("item_id").alias("item_ids"))
    )
    fingerprints = _fingerprint_documents(texts, spans or [window_words], window_words)
    seed_matches = sift(fingerprints, seeds, ["fingerprint"])[0].join(
        seeds, "fingerprint"
    )
    candidates = seed_matches.filter("picked >= lead").selectExpr(
        "row_key",
        "n_words",
        "picked - lead AS start",
        "least(length, n_words - picked + lead) AS length",
        "concat_ws(' ', slice(context, picked - lead - context_start + 1, length)) AS passage",
    )
    matches = (
        candidates.join(passages, "passage")
        .groupBy("row_key", "n_words")
        .agg(
            *named_columns(
                n_hit=_WORDS_COVERED,
                item_ids="array_sort(array_distinct(flatten(collect_set(item_ids))))",
            )
        )
    )
    return matches.withColumn(
        "contaminated", expr(f"100 * n_hit >= {min_hit_percent}L * n_words")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each window's text, its fingerprint, and the fingerprint's word offset (`lead`).

    Short items use a smaller `span`, rounded down to a power of two to limit the distinct sizes.
    """
    require_columns(benchmark, ["item_id", "text"])
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    items = items.select("item_id", _words("text").alias("words"))
    words, n_words = col("words"), size("words")
    spans = [
        window_words,
        *(2**power for power in reversed(range(window_words.bit_length()))),
    ]
    fingerprints = coalesce(
        *(when(n_words >= span, winnow(words, span)) for span in spans)
    )
    fingerprinted = items.select(
        "item_id",
        "words",
        least(n_words, lit(window_words)).alias("length"),
        coalesce(*(when(n_words >= span, span) for span in spans)).alias("span"),
        fingerprints.alias("picks"),
    )
    return (
        fingerprinted.selectExpr("*", "posexplode_outer(picks) AS (start, pick)")
        .filter("start + length <= size(words)")
        .selectExpr(
            "item_id",
            "span",
            "length",
            _FINGERPRINT,
            f"{_FINGERPRINT_POSITION} - start AS lead",
            "concat_ws(' ', slice(words, start + 1, length)) AS passage",
        )
    )


def _fingerprint_documents(
    texts: DataFrame, spans: Sequence[int], window_words: int
) -> DataFrame:
    """Return each document's winnowed fingerprints, with enough context to verify a window."""
    max_lead = max(span - _ngram_size(span) for span in spans)
    tokenized = texts.select(expr(_ROW_KEY), _words("text").alias("words"))
    fingerprints = concat(
        *(array_distinct(winnow(col("words"), span)) for span in spans)
    )
    # Use explode_outer: with explode, Spark infers a filter that evaluates the array a second time.
    return (
        tokenized.withColumn("picks", fingerprints)
        .selectExpr("row_key", "words", "explode_outer(picks) AS pick")
        .selectExpr(
            "row_key",
            "size(words) AS n_words",
            _FINGERPRINT,
            f"{_FINGERPRINT_POSITION} AS picked",
            f"greatest(picked - {max_lead}, 0) AS context_start",
            f"slice(words, context_start + 1, {max_lead + window_words}) AS context",
        )
    )
