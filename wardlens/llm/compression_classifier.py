"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A text's `advantage` is the
number of bytes the good dictionary saves over the bad one, per byte of text. One dictionary pair
is trained per cross-validation fold, and their advantages are averaged. Platt scaling, fitted on
the out-of-fold advantages, converts the result to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wardlens.functions.columns import is_in
from wardlens.llm.arrays import as_bytes
from wardlens.llm.dictionaries import train_dictionary
from wardlens.llm.rows import sample_ids
from wardlens.llm.tasks import Columns, map_slices, spread, select_texts
from wardlens.operators.frames import require_columns

_COMPRESSION_LEVEL = 3

# Long texts mostly back-reference themselves, not the dictionary. Chunking removes this length bias.
_CHUNK_BYTES = 512

# Short texts are noisy, so smooth each text as if it had this many extra bytes at the baseline rate.
_PRIOR_BYTES = 64

_NEWTON_STEPS = 50


class LabelledExample(NamedTuple):
    """A text and its quality label."""

    text: bytes
    good: bool


@dataclass(frozen=True)
class DictionaryPair:
    """Dictionaries for good and bad texts, with the good dictionary's baseline saving per byte."""

    good: bytes = b""
    bad: bytes = b""
    usual_saving: float = 0.0

    @classmethod
    def fit(
        cls, training: list[LabelledExample], holdout: Sequence[bytes], size: int
    ) -> "DictionaryPair":
        """Train dictionaries of `size` bytes, using the median holdout advantage as the baseline."""
        chunks = {True: [], False: []}
        for example in training:
            chunks[example.good] += _split_into_chunks(example.text)
        good, bad = (
            train_dictionary(chunks[label], size, _COMPRESSION_LEVEL)
            for label in (True, False)
        )
        return cls(good, bad, float(np.median(cls(good, bad).advantages(holdout))))

    def advantages(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the good dictionary's per-byte saving on each text, relative to the baseline."""
        bytes_saved = _compressed_sizes(texts, self.bad) - _compressed_sizes(
            texts, self.good
        )
        sizes = np.array([len(text) for text in texts], np.int64)
        return (bytes_saved - self.usual_saving * sizes) / (sizes + _PRIOR_BYTES)


@dataclass(frozen=True)
class CompressionClassifier:
    """Ensemble of dictionary pairs, calibrated to map their mean advantage to P(good)."""

    pairs: tuple[DictionaryPair, ...] = (DictionaryPair(),)
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the full text's `advantage`, and a `score` from 0 to 1 for each row.

        The score depends only on the text. Null or empty text gets the baseline advantage of 0.
        """
        schema = "doc_id long, advantage double, score double"
        return map_slices(spread(select_texts(docs)), self._score_batch, schema)

    def _score_batch(self, batch: pa.RecordBatch) -> Columns:
        texts = as_bytes(batch["text"]).to_pylist()
        advantages = np.mean([pair.advantages(texts) for pair in self.pairs], axis=0)
        scores = _sigmoid(self.slope * advantages + self.intercept)
        return {"doc_id": batch["doc_id"], "advantage": advantages, "score": scores}


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    max_text_bytes: int = 8 * 2**10,
    dictionary_bytes: int = 110 * 2**10,
    folds: int = 3,
) -> CompressionClassifier:
    """Train on `labels` (`doc_id`, `quality` 0 or 1), ignoring invalid and conflicting labels.

    To bound the training data, at most `sample_rows` labelled documents are sampled and those
    larger than `max_text_bytes` are dropped. One dictionary pair is trained for each of the `folds`
    cross-validation folds. If there is no labelled text, every score is 0.5.
    """
    examples = _sample_labelled_examples(docs, labels, sample_rows, max_text_bytes)
    if not examples:
        return CompressionClassifier()
    pairs, advantages, targets = [], [], []
    for fold in range(min(folds, len(examples))):
        training = [
            example for idx, example in enumerate(examples) if idx % folds != fold
        ]
        holdout_texts, holdout_labels = zip(*examples[fold::folds])
        pairs.append(DictionaryPair.fit(training, holdout_texts, dictionary_bytes))
        advantages.extend(pairs[-1].advantages(holdout_texts))
        targets.extend(holdout_labels)
    return CompressionClassifier(
        tuple(pairs), *_fit_platt_scaling(np.array(advantages), np.array(targets))
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, sample_rows: int, max_text_bytes: int
) -> list[LabelledExample]:
    require_columns(labels, ["doc_id", "quality"])
    labels = labels.filter("quality IN (0, 1)").selectExpr(
        "bigint(doc_id) AS doc_id", "quality"
    )
    in_sample = is_in("doc_id", sample_ids(labels, sample_rows))
    mean_quality = dict(
        labels.filter(in_sample).groupBy("doc_id").avg("quality").collect()
    )
    texts = select_texts(docs).filter(
        f"{in_sample} AND octet_length(text) BETWEEN 1 AND {max_text_bytes}"
    )
    rows = (
        texts.selectExpr("doc_id", "binary(text) AS text")
        .distinct()
        .orderBy("doc_id", "text")
    )
    rows = [row for row in rows.take(sample_rows) if mean_quality[row.doc_id] in (0, 1)]
    return [
        LabelledExample(bytes(row.text), mean_quality[row.doc_id] == 1) for row in rows
    ]


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    advantages: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt slope and intercept. Label smoothing keeps them finite for separable classes."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs, weights = np.stack((advantages, np.ones(len(labels))), axis=1), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        hessian = inputs.T * probs * (1 - probs) @ inputs
        step = np.linalg.pinv(hessian) @ inputs.T @ (targets - probs)
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(weights[0]), float(weights[1])
