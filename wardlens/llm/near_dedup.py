"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute each document's band keys, odd sketch and shingle set digest in a single pass.
2. Treat documents with identical shingle sets as duplicates, and search only the smallest id.
3. Select documents that share a band key as candidates, and cluster them by comparing their odd
   sketches (128 bytes each).
4. Compare full shingle sets only within each cluster.
5. Merge the verified edges and the duplicates from step 2 into connected components.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlens.functions.columns import named_columns
from wardlens.llm.arrays import binary_array, list_array
from wardlens.llm.components import connected_components
from wardlens.llm.group_links import find_spanning_edges
from wardlens.llm.minhash import MinHash
from wardlens.llm.rows import with_row_struct, anti_join
from wardlens.llm.tasks import Columns, map_slices, materialize, spread, select_texts
from wardlens.operators.joins import lookup_join
from wardlens.operators.sieves import sift

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch binary"
)

# Texts larger than this many bytes count as multiple documents when sizing a tile.
_BYTES_PER_PLACE = 4096


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), tile_documents: int = 1024
) -> DataFrame:
    """Group documents into connected components of near-duplicate pairs.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    group) and `kept` (whether the row has that id). Every edge is verified against the full sets of
    64-bit shingle hashes. A task compares at most about `tile_documents` documents per side.

    Null texts and texts with no words never match. Rows with a null id never match and are kept.
    Rows with the same id belong to the same group. Other columns are ignored.
    """
    texts = select_texts(docs)
    signatures = _compute_signatures(texts, method)
    components = _find_duplicate_components(texts, signatures, method, tile_documents)
    shingle_counts = signatures.select("doc_id", "n_shingles")
    return lookup_join(
        shingle_counts, components, ["doc_id"], "left", unique=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), tile_documents: int = 1024
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, preserving all columns."""
    texts = select_texts(docs)
    duplicates = _find_duplicate_components(
        texts, _compute_signatures(texts, method), method, tile_documents
    )
    return anti_join(with_row_struct(docs).drop("text"), duplicates, ["doc_id"]).select(
        "row.*"
    )


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    return materialize(
        map_slices(
            spread(texts),
            partial(_compute_batch_signatures, method),
            _SIGNATURES_SCHEMA,
        )
    )


def _compute_batch_signatures(method: MinHash, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = method.shingle_sets(batch["text"])
    signatures = method.sample(shingles, offsets)
    row_offsets = np.arange(len(batch) + 1)
    shingle_sets = np.split(shingles, offsets[1:-1])
    sketches = method.odd_sketches(signatures)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in shingle_sets
        ],
        "buckets": list_array(
            method.band_keys(signatures).ravel(), row_offsets * method.bands
        ),
        "sketch": binary_array(sketches.ravel(), row_offsets * sketches.shape[1]),
    }


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, method: MinHash, tile_documents: int
) -> DataFrame:
    """Return the `component_id` of each duplicate, excluding the smallest id in each group."""
    signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _copies(signatures)
    unique_signatures = anti_join(signatures, exact_duplicates, ["doc_id", "digest"])
    candidates = _find_lsh_candidates(
        materialize(unique_signatures.drop("digest", "n_shingles"))
    )
    bucket_members = candidates.selectExpr(
        "explode(buckets) AS group_id",
        "doc_id",
        "centrality",
        f"1D / {tile_documents} AS share",
        "sketch AS payload",
    )
    clusters = connected_components(
        find_spanning_edges(bucket_members, method.sketches_agree)
    )
    cluster_members = _with_texts(clusters, candidates, texts).withColumn(
        "share", expr(f"greatest(size / {_BYTES_PER_PLACE}, 1D) / {tile_documents}")
    )
    verified_edges = find_spanning_edges(cluster_members, method.texts_agree)
    return connected_components(
        verified_edges.union(exact_duplicates.select("doc_id", "other_id"))
    )


def _copies(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a document with a smaller id (`other_id`)."""
    digests = signatures.select("doc_id", "digest")
    id_ranges = digests.groupBy("digest").agg(
        *named_columns(other_id="min(doc_id)", last_id="max(doc_id)")
    )
    duplicate_digests = materialize(
        id_ranges.filter("other_id < last_id").drop("last_id")
    )
    with_min_id = lookup_join(digests, duplicate_digests, ["digest"], unique=True)
    return materialize(with_min_id.filter("doc_id > other_id"))


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents with LSH collisions, their shared `buckets` and those buckets' total size."""
    entries = signatures.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    entries, _ = sift(entries, shared_buckets, ["bucket"])
    candidates = materialize(
        lookup_join(materialize(entries), shared_buckets, ["bucket"], unique=True)
        .groupBy("doc_id")
        .agg(*named_columns(buckets="collect_set(bucket)", centrality="sum(count)"))
    )
    sketches, _ = sift(signatures.drop("buckets"), candidates, ["doc_id"])
    return materialize(sketches.join(candidates, "doc_id").distinct())


def _with_texts(
    clusters: DataFrame, candidates: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return every cluster member, including the root, with its text as `payload`."""
    roots = clusters.selectExpr("component_id AS doc_id", "component_id").distinct()
    members = clusters.union(roots).withColumnRenamed("component_id", "group_id")
    centralities = candidates.groupBy("doc_id").agg(
        *named_columns(centrality="max(centrality)")
    )
    members = materialize(members.join(centralities, "doc_id"))
    candidate_texts, _ = sift(texts, members, ["doc_id"])
    payloads = candidate_texts.selectExpr(
        "doc_id", "binary(text) AS payload", "octet_length(text) AS size"
    )
    # Force a sort-merge join: `members` grows with the corpus, so it must not be broadcast.
    return materialize(payloads.join(members.hint("merge"), "doc_id"))
