"""On-disk storage for token ids, compressed per document to allow random access.

Short documents compress poorly on their own, so all share one Zstandard dictionary. Store layout:

    manifest.json    token id width, end-of-document id, totals, and the dictionary's SHA-256
    dictionary.zstd  the compression dictionary
    shards/*.bin     a magic number and the dictionary's SHA-256, then one frame per document
    index/           Parquet, per document: doc_id, shard, byte_offset, byte_length, n_tokens,
                     and shard_start, its token offset within the shard
    shard_list/      Parquet, per shard: its name and first_token, its global token offset

Reading shards in name order yields documents in id order. Each frame contains little-endian token
ids and a checksum. The manifest is written last and marks the store as complete.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from wardlens.errors import InvalidSettingError, MissingInput, WardlensError
from wardlens.functions.columns import named_columns, is_in
from wardlens.llm.arrays import binary_array, lengths_to_offsets, run_offsets
from wardlens.llm.dictionaries import train_dictionary
from wardlens.llm.rows import sample_ids
from wardlens.llm.tasks import Columns, map_partitions, slice_batches, select_texts
from wardlens.llm.tokens import ID_TYPE, Encoder
from wardlens.operators.frames import create_small_df
from wardlens.session import shuffle_partitions
from wardlens.sources import files

MAGIC = b"WLTOKEN1"

_COMPRESSION_LEVEL = 3
_TOKENS_PER_READ = 2**20
_MAX_READ_GAP_BYTES = 2**16

_INDEX_SCHEMA = "doc_id long, shard string, byte_offset long, byte_length long, n_tokens long, shard_start long"
_SHARD_LIST_SCHEMA = "shard string, first_token long"


class CorruptStoreError(WardlensError, ValueError):
    """Raised when a token store's files are inconsistent with each other."""


@dataclass(frozen=True)
class TokenStore:
    """A token store's location and decoding settings. Tasks access it via Arrow file systems."""

    folder: str
    id_bytes: int
    dictionary: bytes = field(repr=False)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: Encoder,
        folder: str,
        sample_documents: int = 2000,
        max_sample_bytes: int = 8 * 2**10,
        dictionary_bytes: int = 110 * 2**10,
    ) -> "TokenStore":
        """Tokenize every row and write a store to `folder`, which must not already contain one.

        The dictionary is trained on at most `sample_documents` texts of up to `max_sample_bytes`.
        One shard is written per shuffle partition. Each task attempt writes a uniquely named file
        and only files listed in the index are read, so task failures and retries are safe.

        Null or empty text is encoded as just the end-of-document id. Rows with the same id are
        sorted by text, and null ids sort first. Other columns are ignored.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        if files.exists(spark, f"{folder}/manifest.json"):
            raise InvalidSettingError(f"{folder} already holds a token store")
        id_bytes = 2 if encoder.largest_id < 2**16 else 4
        sample = _serialize(
            encoder, id_bytes, _sample_texts(texts, sample_documents, max_sample_bytes)
        )
        store = cls(
            folder,
            id_bytes,
            train_dictionary(sample, dictionary_bytes, _COMPRESSION_LEVEL),
        )
        files.write_bytes(spark, f"{folder}/dictionary.zstd", store.dictionary)
        sorted_texts = (
            texts.repartitionByRange(shuffle_partitions(spark), "doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("number", spark_partition_id())
        )
        write_shard = partial(store._write_shard, store._shard_folder(spark), encoder)
        map_partitions(sorted_texts, write_shard, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index", "overwrite"
        )
        manifest = {
            "id_bytes": id_bytes,
            "end_id": encoder.end_id,
            "dictionary_sha256": hashlib.sha256(store.dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
        }
        files.write_json(
            spark, f"{folder}/manifest.json", manifest | store._list_shards(spark)
        )
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a complete store and verify the dictionary's checksum against the manifest."""
        if not files.exists(spark, f"{folder}/manifest.json"):
            raise MissingInput(f"No complete token store at {folder}")
        manifest = files.read_json(spark, f"{folder}/manifest.json")
        dictionary = files.read_bytes(spark, f"{folder}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise CorruptStoreError(
                f"The dictionary in {folder} is not the one in its manifest"
            )
        return cls(folder, manifest["id_bytes"], dictionary)

    def index(self, spark: SparkSession) -> DataFrame:
        """Return the index with a `start` column holding each document's global token offset."""
        entries = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shards = spark.read.schema(_SHARD_LIST_SCHEMA).parquet(
            f"{self.folder}/shard_list"
        )
        return entries.join(shards, "shard").selectExpr(
            "*", "first_token + shard_start AS start"
        )

    def read(self, spark: SparkSession, where: str = "true") -> DataFrame:
        """Read documents as `doc_id`, `start` and `ids` (little-endian 32-bit integers).

        `where` filters the index, so only the frames of matching documents are fetched.
        """
        read_frames = partial(self._read_frames, self._shard_folder(spark))
        entries = self.index(spark).filter(where)
        return map_partitions(
            entries, read_frames, "doc_id long, start long, ids binary"
        )

    @property
    def _header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def _shard_folder(self, spark: SparkSession) -> str:
        return re.sub(
            "^s3[an]:", "s3:", files.qualify_path(spark, f"{self.folder}/shards")
        )

    def _write_shard(
        self, shard_folder: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        slices = slice_batches(batches, "text")
        if (first_slice := next(slices, None)) is None:
            return
        name = f"{first_slice['number'][0].as_py():08d}-{uuid.uuid4().hex}.bin"
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_checksum=True
        )
        file_system, path = FileSystem.from_uri(shard_folder)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as shard:
            byte_offset, token_offset = shard.write(self._header), 0
            for batch in chain([first_slice], slices):
                documents = _serialize(encoder, self.id_bytes, batch["text"])
                frames = [compressor.compress(document) for document in documents]
                n_tokens = [len(document) // self.id_bytes for document in documents]
                sizes = [len(frame) for frame in frames]
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": [name] * len(batch),
                    "byte_offset": byte_offset + lengths_to_offsets(sizes)[:-1],
                    "byte_length": sizes,
                    "n_tokens": n_tokens,
                    "shard_start": token_offset + lengths_to_offsets(n_tokens)[:-1],
                }
                byte_offset, token_offset = byte_offset + shard.write(
                    b"".join(frames)
                ), token_offset + sum(n_tokens)

    def _list_shards(self, spark: SparkSession) -> dict[str, int]:
        """Write each shard's global token offset and return the document and token totals."""
        entries = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        totals = entries.groupBy("shard").agg(
            *named_columns(tokens="sum(n_tokens)", documents="count(*)")
        )
        shards = sorted(totals.collect())
        starts = list(accumulate((shard.tokens for shard in shards), initial=0))
        shard_list_df = create_small_df(
            spark, zip((shard.shard for shard in shards), starts), _SHARD_LIST_SCHEMA
        )
        shard_list_df.coalesce(1).write.parquet(
            f"{self.folder}/shard_list", "overwrite"
        )
        return {
            "documents": sum(shard.documents for shard in shards),
            "tokens": starts[-1],
        }

    def _read_frames(
        self, shard_folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        file_system, path = FileSystem.from_uri(shard_folder)
        for entries in chain.from_iterable(map(_coalesce_reads, batches)):
            name = entries["shard"][0].as_py()
            offsets = entries["byte_offset"].to_numpy()
            starts = offsets - offsets[0]
            ends = starts + entries["byte_length"].to_numpy()
            with file_system.open_input_file(f"{path}/{name}") as shard:
                if shard.read(len(self._header)) != self._header:
                    raise CorruptStoreError(
                        f"Shard {name} was not written with the store's dictionary"
                    )
                content = shard.read_at(ends[-1], offsets[0])
            documents = [
                decompressor.decompress(content[start:end])
                for start, end in zip(starts, ends)
            ]
            ids = np.frombuffer(b"".join(documents), f"<u{self.id_bytes}").astype(
                ID_TYPE
            )
            token_offsets = lengths_to_offsets(
                [len(document) // self.id_bytes for document in documents]
            )
            yield {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "ids": binary_array(ids, token_offsets),
            }


def _sample_texts(texts: DataFrame, sample_size: int, max_bytes: int) -> pa.Array:
    sampled_texts = texts.filter(is_in("doc_id", sample_ids(texts, sample_size)))
    short_texts = sampled_texts.filter(f"octet_length(text) <= {max_bytes}").selectExpr(
        "binary(text) AS text"
    )
    rows = short_texts.distinct().orderBy(xxhash64("text")).take(sample_size)
    return pa.array([row.text for row in rows], pa.binary())


def _serialize(encoder: Encoder, id_bytes: int, texts: pa.Array) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    return binary_array(ids.astype(f"<u{id_bytes}"), offsets).to_pylist()


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries with nearby frames into size-bounded batches, one per range read."""
    offsets = entries["byte_offset"].to_numpy()
    shards = entries["shard"].dictionary_encode()
    gaps = offsets - np.roll(offsets + entries["byte_length"].to_numpy(), 1)
    range_ids = np.cumsum((gaps < 0) | (gaps > _MAX_READ_GAP_BYTES))
    chunk_ids = entries["shard_start"].to_numpy() // _TOKENS_PER_READ
    runs = run_offsets(shards.indices.to_numpy(), range_ids, chunk_ids)
    return (entries.slice(start, end - start) for start, end in zip(runs, runs[1:]))
