"""Quality filtering of documents whose statistics are far from typical text in any language.

Each document is described by two histograms: character classes and a language's most frequent
words. Each is compared with the language's reference distribution by Jensen-Shannon distance, which
ranges from 0 (identical) to 1 (disjoint). References are fitted on a corpus rather than hard-coded,
so the rules apply to any language with whitespace-delimited words.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wardlens.functions.columns import named_columns
from wardlens.llm.arrays import as_bytes, splitmix64, run_offsets, segment_sums
from wardlens.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    spread,
    filter_by_text,
)
from wardlens.llm.words import Words
from wardlens.operators.frames import require_columns

CHARACTER_CLASSES = (
    "space",
    "break",
    "markup",
    "letter",
    "capital",
    "digit",
    "stop",
    "symbol",
    "broken",
)
MARKUP_CHARS = "#*$%&|<>"

_CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "stop",
    "C": "broken",
}
_REPEAT_NGRAM_SIZE = 3

_QUALITY_RESULT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, class_distance double, "
    "word_distance double, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated word trigrams. Short texts deviate from the reference through sampling noise, so each
    distance threshold is relaxed by `noise_allowance` times the expected sampling divergence. The
    two thresholds apply jointly: the squared distance-to-threshold ratios must sum to at most 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.28
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of character classes and common words in a language."""

    lang: str | None
    classes: dict[str, float]
    words: dict[bytes, float]


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 16,
    min_reference_words: int = 1000,
    max_languages: int = 1000,
) -> list[LanguageReference]:
    """Fit reference distributions for each `lang` on all prose-like documents.

    A document qualifies if it passes the base rules and has at most one markup character per ten
    words. A null or missing `lang` is treated as a separate language. A language needs at least
    `min_reference_words` words. References are sent to every task, so only the `max_languages`
    largest languages are returned.
    """
    partial_counts = map_partitions(
        spread(_select_inputs(docs)),
        partial(_count_language_stats, rules),
        "lang string, kind string, item binary, n long",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, kind ORDER BY n DESC, item) AS place"
    )
    top_items = (
        partial_counts.groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .selectExpr("*", rank_expr)
        .where(f"place <= {max(common_words, len(CHARACTER_CLASSES))}")
    )
    language_stats = top_items.groupBy("lang").agg(
        *named_columns(
            total="sum(n) FILTER (WHERE kind = 'total')",
            characters="sum(n) FILTER (WHERE kind = 'class')",
            classes="collect_list(struct(string(item), n)) FILTER (WHERE kind = 'class')",
            words="array_sort(collect_list(struct(item, n)) "
            f"FILTER (WHERE kind = 'word' AND place <= {common_words}))",
        )
    )
    ranked_languages = language_stats.where(f"total >= {min_reference_words}").orderBy(
        desc("total"), "lang"
    )
    return [
        LanguageReference(
            row.lang,
            {name: count / row.characters for name, count in row.classes},
            {bytes(word).rstrip(): count / row.total for word, count in row.words},
        )
        for row in ranked_languages.take(max_languages)
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics, a `kept` flag and any rejection `reason` for each row.

    Metrics: `n_words` (split on ASCII whitespace), `word_chars`, `n_symbols` (markup characters),
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words`, `base_failed`,
    `class_distance` and `word_distance`. Distances use the closest reference, so a mislabeled
    `lang` does not cause a rejection.

    A null text has no words and fails. Both distances are null if the text is too short or there
    are no references. The word distance is also null if the row's language has no reference. Null
    distances never cause a rejection. Rows are evaluated independently regardless of id. Only
    `doc_id`, `text` and `lang` are read.
    """
    return map_slices(
        spread(_select_inputs(docs)),
        partial(_evaluate_batch, references, rules),
        _QUALITY_RESULT_SCHEMA,
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns, without a shuffle."""
    evaluate = partial(_evaluate_batch, references, rules)
    return filter_by_text(
        spread(docs), _input_expressions(docs), lambda batch: evaluate(batch)["kept"]
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of counts to a reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _input_expressions(docs: DataFrame) -> dict[str, str]:
    require_columns(docs, ["doc_id", "text"])
    lang = "lang" if "lang" in docs.columns else "NULL"
    return {
        "doc_id": "bigint(doc_id)",
        "text": "string(text)",
        "lang": f"string({lang})",
    }


def _select_inputs(docs: DataFrame) -> DataFrame:
    return docs.select(*named_columns(**_input_expressions(docs)))


class _TextMetrics:
    """Word, line and character counts for a batch of texts."""

    def __init__(self, batch: pa.RecordBatch, rules: QualityRules):
        self.texts = as_bytes(batch["text"]).to_pylist()
        self.words = Words.of(batch["text"])
        self.too_short = self.words.counts < max(rules.min_words, 1)
        self.repetitive = (
            100 * self.repeat_words > rules.max_repeat_percent * self.words.counts
        )

    @cached_property
    def repeat_words(self) -> np.ndarray:
        words = self.words
        starts = words.window_starts(_REPEAT_NGRAM_SIZE)
        keys = words.gram_hashes(_REPEAT_NGRAM_SIZE)[starts] + splitmix64(
            words.text_of[starts]
        )
        order = np.argsort(keys)
        occurrences = np.diff(run_offsets(keys[order]))
        repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
        in_repeated_ngram = np.zeros(len(words), bool)
        in_repeated_ngram[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = (
            True
        )
        return segment_sums(in_repeated_ngram, words.bounds)

    @cached_property
    def repeated_lines(self) -> list[int]:
        nonblank_lines = (
            [line for line in text.split(b"\n") if line.strip()] for text in self.texts
        )
        return [len(lines) - len(set(lines)) for lines in nonblank_lines]

    @cached_property
    def classes(self) -> np.ndarray:
        """Character counts by class for each text."""
        texts = [text.decode(errors="replace") for text in self.texts]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        code_point_counts = np.bincount(code_points)
        class_lookup = np.zeros(len(code_point_counts), np.uint8)
        for code_point in np.flatnonzero(code_point_counts):
            class_lookup[code_point] = CHARACTER_CLASSES.index(
                _character_class(chr(code_point))
            )
        row_offsets = np.repeat(
            len(CHARACTER_CLASSES) * np.arange(len(texts)),
            [len(text) for text in texts],
        )
        counts = np.bincount(
            row_offsets + class_lookup[code_points],
            minlength=len(texts) * len(CHARACTER_CLASSES),
        )
        return counts.reshape(len(texts), len(CHARACTER_CLASSES))

    def word_histograms(
        self, references: Sequence[LanguageReference]
    ) -> Iterator[np.ndarray]:
        """Yield per-text counts of each reference's common words, plus a final bin for the rest."""
        reference_words = [word for reference in references for word in reference.words]
        vocabulary, reference_ids = np.unique(
            Words.of(pa.array(reference_words)).hashes, return_inverse=True
        )
        word_ids = (
            pc.index_in(self.words.hashes, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        flat_indices = (
            self.words.text_of[word_ids >= 0] * len(vocabulary)
            + word_ids[word_ids >= 0]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_idx, vocab_idx = np.divmod(flat_indices, max(len(vocabulary), 1))
        for reference in references:
            size = len(reference.words)
            bin_lookup = np.full(len(vocabulary), size)
            bin_lookup[reference_ids[:size]], reference_ids = (
                np.arange(size),
                reference_ids[size:],
            )
            histogram = np.zeros((len(self.texts), size + 1), np.int64)
            histogram[text_idx, bin_lookup[vocab_idx]] = counts
            histogram[:, size] = self.words.counts - histogram[:, :size].sum(axis=1)
            yield histogram


def _character_class(character: str) -> str:
    if character in " \t":
        return "space"
    if character in "\n\v\f\r":
        return "break"
    if character in MARKUP_CHARS:
        return "markup"
    if character == "\N{REPLACEMENT CHARACTER}":
        return "broken"
    category = unicodedata.category(character)
    return (
        "capital"
        if category in ("Lu", "Lt")
        else _CLASS_OF_CATEGORY.get(category[0], "symbol")
    )


def _count_language_stats(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        metrics = _TextMetrics(batch, rules)
        words = metrics.words
        markup_counts = metrics.classes[:, CHARACTER_CLASSES.index("markup")]
        is_prose = ~(metrics.too_short | metrics.repetitive) & (
            10 * markup_counts <= words.counts
        )
        languages = batch["lang"].dictionary_encode(null_encoding="encode")
        lang_ids = languages.indices.to_numpy()
        for lang_id in np.unique(lang_ids[is_prose]):
            mask = is_prose & (lang_ids == lang_id)
            word_counts = words.to_arrow().filter(mask[words.text_of]).value_counts()
            for kind, items, counts in (
                ("word", word_counts.field("values"), word_counts.field("counts")),
                (
                    "class",
                    [name.encode() for name in CHARACTER_CLASSES],
                    metrics.classes[mask].sum(0),
                ),
                ("total", [b""], [words.counts[mask].sum()]),
            ):
                yield {
                    "lang": pa.repeat(languages.dictionary[lang_id], len(items)),
                    "kind": pa.repeat(kind, len(items)),
                    "item": items,
                    "n": counts,
                }


def _evaluate_batch(
    references: Sequence[LanguageReference], rules: QualityRules, batch: pa.RecordBatch
) -> Columns:
    metrics = _TextMetrics(batch, rules)
    class_counts = metrics.classes
    n_words = metrics.words.counts
    class_distance, word_distance = np.full((2, len(batch)), np.nan)
    for reference, histogram in zip(references, metrics.word_histograms(references)):
        probs = np.array([reference.classes.get(name, 0) for name in CHARACTER_CLASSES])
        class_distance = np.fmin(class_distance, jensen_shannon(class_counts, probs))
        probs = np.array(
            [*reference.words.values(), max(1 - sum(reference.words.values()), 0)]
        )
        word_distance = np.fmin(word_distance, jensen_shannon(histogram, probs))
    known_languages = {None, *(reference.lang for reference in references)}
    word_distance[
        [lang not in known_languages for lang in batch["lang"].to_pylist()]
    ] = np.nan
    class_distance[metrics.too_short] = word_distance[metrics.too_short] = np.nan

    def score_distance(
        distance: np.ndarray, threshold: float, n_bins: int
    ) -> np.ndarray:
        sampling_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
        return np.nan_to_num(distance) ** 2 / (
            threshold**2 + rules.noise_allowance * sampling_divergence
        )

    n_word_bins = 1 + max((len(reference.words) for reference in references), default=0)
    class_score = score_distance(
        class_distance, rules.max_class_distance, len(CHARACTER_CLASSES)
    )
    word_score = score_distance(word_distance, rules.max_word_distance, n_word_bins)
    failure_masks = {
        "too_short": metrics.too_short,
        "repetitive": metrics.repetitive,
        "odd_characters": (class_score + word_score > 1) & (class_score >= word_score),
        "odd_words": class_score + word_score > 1,
    }
    reason = np.select(list(failure_masks.values()), list(failure_masks), "")
    counts_by_class = dict(zip(CHARACTER_CLASSES, class_counts.T))
    return {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1)
        - counts_by_class["space"]
        - counts_by_class["break"],
        "n_symbols": counts_by_class["markup"],
        "n_dup_lines": metrics.repeated_lines,
        "n_repeat_words": metrics.repeat_words,
        "base_failed": metrics.too_short | metrics.repetitive,
        "kept": reason == "",
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
        "reason": pa.array(reason, mask=reason == ""),
    }
