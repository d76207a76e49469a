import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    generate_corpus_with_duplicates,
    documents,
    reference_token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import read_json
from wardlens.errors import InvalidSettingError, MissingInput
from wardlens.llm import jobs, tokens
from wardlens.llm.token_store import CorruptStoreError, TokenStore
from wardlens.llm.tokens import Encoder


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, None, end_id=2)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def collect_token_rows(df):
    rows = df.orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 500)
    rng = random.Random(0)
    parts = [*"   \n\n\t\r\x0b\x1c\x85    　,.'é😀7-", "the", "'s", "'ll"]
    parts += ["A", "<|endoftext|>", "日本"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=count % 40)) for count in range(4000)),
    ]
    fragment_encoder = Encoder.load(spark, tokenizer_path(name), end_id=0)
    for batch in (texts[:2000], texts, [None]):
        assert encode_to_lists(fragment_encoder, batch) == reference_token_ids(
            batch, 0, name
        )


def test_special_tokens_can_be_encoded_as_plain_text(encoder):
    assert encode_to_lists(encoder, ["<|endoftext|>"]) == [[50256, 2]]
    assert (
        50256
        not in encode_to_lists(
            replace(encoder, specials_as_text=True), ["<|endoftext|>"]
        )[0]
    )


@pytest.mark.parametrize("count", [0, 1, 12, 1000])
def test_round_trip(spark, encoder, tmp_path, count):
    rows = generate_corpus_with_duplicates(6, originals=150)[:count]
    rows += [(None, "no id"), (5, "twice"), (5, "twice"), (5, "again")] * (count > 1)
    TokenStore.write(
        with_conflicting_columns(documents(spark, rows)), encoder, f"{tmp_path}/a store"
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids = reference_token_ids([text for _, text in rows], 2)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    stored_df = TokenStore.open(spark, f"{tmp_path}/a store").read(spark)
    assert collect_token_rows(stored_df) == list(
        zip([doc_id for doc_id, _ in rows], starts, ids)
    )
    manifest = read_json(tmp_path / "a store/manifest.json")
    assert (manifest["documents"], manifest["tokens"]) == (len(rows), starts[-1])


def test_random_access_by_offset_and_dictionary_compression_savings(
    spark, encoder, tmp_path
):
    generator = TextGenerator(7)
    texts = [generator.prose(40) for _ in range(3000)]
    store = TokenStore.write(
        documents(spark, list(enumerate(texts))), encoder, str(tmp_path)
    )
    ids = reference_token_ids(texts, 2)
    entries = store.index(spark).orderBy("doc_id").collect()
    entry = entries[1234]
    shard = (tmp_path / "shards" / entry.shard).read_bytes()
    frame = shard[entry.byte_offset : entry.byte_offset + entry.byte_length]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    content = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert np.frombuffer(content, "<u2").tolist() == ids[1234]
    selected_rows = collect_token_rows(store.read(spark, "doc_id IN (3, 5, 2999)"))
    assert [row[2] for row in selected_rows] == [ids[3], ids[5], ids[2999]]
    bytes_without_dict = sum(
        len(zstandard.compress(np.array(doc_tokens, "<u2").tobytes()))
        for doc_tokens in ids
    )
    assert sum(entry.byte_length for entry in entries) < 0.75 * bytes_without_dict


def test_large_token_ids_use_four_bytes(spark, encoder, tmp_path):
    large_id_encoder = replace(encoder, end_id=2**31 + 5)
    store = TokenStore.write(
        documents(spark, [(1, None)]), large_id_encoder, str(tmp_path)
    )
    assert collect_token_rows(store.read(spark)) == [(1, 0, [2**31 + 5])]


def test_ignores_orphaned_shards_and_detects_corruption(spark, encoder, tmp_path):
    docs = documents(spark, [(1, "some words to store")])
    store_dir = str(tmp_path)
    with pytest.raises(MissingInput):
        TokenStore.open(spark, store_dir)
    store = TokenStore.write(docs, encoder, store_dir)
    with pytest.raises(InvalidSettingError):
        TokenStore.write(docs, encoder, store_dir)
    (shard,) = Path(store_dir, "shards").iterdir()
    shard.with_name("00000000-abandoned.bin").write_bytes(b"half a shard")
    assert len(collect_token_rows(store.read(spark))) == 1
    shard.write_bytes(b"x" + shard.read_bytes()[1:])
    with pytest.raises(Exception, match="not written with the store's dictionary"):
        store.read(spark).collect()
    Path(store_dir, ".dictionary.zstd.crc").unlink()
    Path(store_dir, "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(CorruptStoreError):
        TokenStore.open(spark, store_dir)


def test_job_reports_every_document(spark, tiny_tables):
    docs = (
        spark.read.parquet(f"{tiny_tables}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    ids = reference_token_ids([doc.text for doc in docs], 2)
    starts = np.cumsum([0, *map(len, ids)])
    assert sorted(jobs.stored_tokens(spark, tiny_tables).collect()) == [
        (doc.doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for doc, start, doc_tokens in zip(docs, starts, ids)
    ]
