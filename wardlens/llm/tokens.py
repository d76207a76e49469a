"""Encode texts as token ids using a vocabulary from the `tokenizers` library."""

import os
import re
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlens.errors import InvalidSettingError, MissingInput
from wardlens.llm.arrays import as_bytes, binary_array, byte_view
from wardlens.llm.worker_memory import worker_cache
from wardlens.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are serialized to binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 40
_WORDS_PER_CALL = 200

# The byte-level space symbol, and a pattern for fragments whose only whitespace is a leading space.
_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
_WORD = re.compile(rb" [^\x00-\x20\xC2\xE1-\xE3]+")

# UTF-8 leading bytes of all whitespace and control characters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON definition and the end-of-document token id.

    The tokenizer adds no special tokens. A special token that appears literally in a text is
    encoded as its id, unless `specials_as_text` is set.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str | None, end_id: int) -> "Encoder":
        """Load a tokenizer definition, by default from the local directory in `TOKENIZER_DIR`.

        The definition is serialized with the tasks, so executors don't need access to the file.
        """
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise InvalidSettingError("Name a tokenizer file, or set TOKENIZER_DIR")
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        if not files.exists(spark, path):
            raise MissingInput(f"No tokenizer at {path}")
        return cls(files.read_bytes(spark, path).decode(), end_id)

    @property
    def largest_id(self) -> int:
        """The largest id that `encode` can return."""
        return max(self.end_id, *self._memory.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        ids, offsets = self._memory.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @property
    def _memory(self) -> "_FragmentMemory":
        return _get_fragment_cache(self.definition, self.specials_as_text)


class _FragmentMemory:
    """Caches token ids per text fragment and calls the tokenizer only on cache misses.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words, most
    of which are cache hits. For any other tokenizer, each text is a single fragment.
    """

    def __init__(self, definition: str, specials_as_text: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self._by_word = _splits_at_word_boundaries(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self._opening_ids = np.array(
            [vocabulary[token] for token in vocabulary if token[0] == _SPACE]
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(as_bytes(texts))
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(_to_bytes_list(fragments.dictionary)), pa.large_binary()
        )
        ids, offsets = byte_view(encoded.take(fragments.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._known.get, fragments))
        misses = [
            fragment for fragment, ids in zip(fragments, cached_ids) if ids is None
        ]
        encoded = (
            self._encode_words(list(filter(_WORD.fullmatch, misses)))
            if self._by_word
            else {}
        )
        encoded |= self._encode_each(
            [fragment for fragment in misses if fragment not in encoded]
        )
        if len(self._known) + len(encoded) > _REMEMBERED_FRAGMENTS:
            # Frequent words are cached early, so evict the newest entries.
            self._known = dict(
                islice(self._known.items(), _REMEMBERED_FRAGMENTS * 3 // 4)
            )
        self._known.update(
            entry
            for entry in encoded.items()
            if len(entry[0]) <= _MAX_CACHED_FRAGMENT_BYTES
        )
        return [
            encoded[fragment] if ids is None else ids
            for fragment, ids in zip(fragments, cached_ids)
        ]

    def _encode_each(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return dict(
            zip(
                fragments,
                (np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings),
            )
        )

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words in batches, then split the ids at tokens that start with a space."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        encoded_batches = self._encode_each(
            [b"".join(words[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        ids = np.frombuffer(b"".join(encoded_batches.values()), ID_TYPE)
        offsets = np.append(np.flatnonzero(np.isin(ids, self._opening_ids)), len(ids))
        return dict(zip(words, _to_bytes_list(binary_array(ids, offsets)), strict=True))


@worker_cache
def _get_fragment_cache(definition: str, specials_as_text: bool) -> _FragmentMemory:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _FragmentMemory(definition, specials_as_text)


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert to a list. `to_pylist` is several times slower because it builds a scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether every boundary from `_find_word_boundaries` is also a token boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n,.")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries.

    Boundaries fall before a single space, around a single newline, and between a letter and a
    following comma or period.
    """
    is_non_whitespace = ~_MAY_START_WHITESPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_isolated = is_non_whitespace[:-2] & is_non_whitespace[2:]
    is_single_newline = is_isolated & (data[1:-1] == ord("\n"))
    is_boundary[1:-2] = is_single_newline | (is_isolated & (data[1:-1] == ord(" ")))
    is_boundary[2:-1] |= is_single_newline
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return is_boundary
