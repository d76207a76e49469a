import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    generate_corpus_with_duplicates,
    documents,
    ascii_lower,
    connect_corpus_tables,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted
from wardlens.llm import jobs
from wardlens.llm.components import connected_components
from wardlens.llm.jobs_sql import NEAR_DUPLICATES
from wardlens.llm.minhash import MinHash
from wardlens.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from wardlens.operators.frames import create_small_df
from wardlens.session import settings


def shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_near_duplicates(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id) and (overlap := len(left & right))
        if 4 * overlap >= 3 * (len(left) + len(right) - overlap)
    ]
    component_ids = brute_force_components(dict(rows), edges)
    results = [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    ]
    return sorted(results, key=repr)


def make_numbered_text(start, stop):
    return " ".join(f"w{index}" for index in range(start, stop))


@pytest.mark.parametrize("tile_documents", [1024, 6])
def test_groups_match_brute_force(spark, tile_documents):
    rows = generate_corpus_with_duplicates(tile_documents)
    rows += [rows[30], (rows[31][0], rows[32][1]), (None, rows[33][1]), (7, "ONE")]
    docs = with_conflicting_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = collect_sorted(
            near_duplicate_groups(docs, tile_documents=tile_documents)
        )
    assert result == brute_force_near_duplicates(rows)


def test_threshold_is_exact_and_grouping_is_transitive(spark, without_broadcast):
    rows = [
        (1, make_numbered_text(0, 104)),
        (2, make_numbered_text(0, 79)),
        (3, make_numbered_text(500, 604)),
    ]
    rows += [(4, make_numbered_text(500, 578))]
    rows += [
        (50 - step, make_numbered_text(1000 + 10 * step, 1104 + 10 * step))
        for step in range(30)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "no id"), (5, None), (6, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        1,
        3,
        4,
        21,
        None,
        5,
        6,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "same"), (2, "same")]])
def test_tables_without_candidate_pairs(spark, rows):
    assert collect_sorted(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_near_duplicates(rows)


@pytest.mark.parametrize("shift, agree", [(10, True), (100, True), (300, False)])
def test_odd_sketches_are_unbiased_and_beat_one_bit_minhash_at_high_similarity(
    shift, agree
):
    minhash = MinHash()
    pair_starts = range(0, 200_000, 2000)
    texts = [
        make_numbered_text(start + offset, start + offset + 704)
        for start in pair_starts
        for offset in (0, shift)
    ]
    sketches = minhash.odd_sketches(
        minhash.sample(*minhash.shingle_sets(pa.array(texts)))
    )
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = 1 + minhash.sketch_bits / (4 * minhash.samples) * np.log1p(
        -2.0 * hamming_distances / 1024
    )
    similarity = (700 - shift) / (700 + shift)
    assert estimates.mean() == pytest.approx(similarity, abs=0.012)
    one_bit_minhash_std = ((1 - similarity**2) / minhash.samples) ** 0.5
    assert (estimates.std() < one_bit_minhash_std) == agree
    payloads = pa.array([sketch.tobytes() for sketch in sketches])
    assert set(minhash.sketches_agree(payloads[::2], payloads[1::2]).diagonal()) == {
        agree
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((3000, leaf) for leaf in range(1000, 3000)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(400)]
    component_ids = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, "doc_id long, other_id long")
    )
    assert collect_sorted(actual) == sorted(
        (pair for pair in component_ids.items() if pair[0] != pair[1]), key=repr
    )


def test_job_matches_sql(spark, sample_tables):
    result = jobs.near_duplicates(spark, sample_tables)
    assert_matches_sql(result, connect_corpus_tables(sample_tables), NEAR_DUPLICATES)
