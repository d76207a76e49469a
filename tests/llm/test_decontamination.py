import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    ascii_lower,
    connect_corpus_tables,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted, physical_plan
from wardlens.llm import jobs
from wardlens.llm.decontamination import drop_contaminated, find_contamination
from wardlens.llm.jobs_sql import BENCHMARK_OVERLAP
from wardlens.operators.frames import create_small_df
from wardlens.session import settings


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    results = []
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if item_ids := ngram_index.get(tuple(words[start:end])):
                    matched_positions.update(range(start, end))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize("vocabulary, broadcast_limit", [(3000, "10m"), (3, "-1")])
def test_contamination_matches_brute_force(spark, vocabulary, broadcast_limit):
    generator = TextGenerator(5, vocabulary)
    texts = [generator.prose(num_words) for num_words in [*range(2, 16), 30, 60, 200]]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, generator.prose(20)),
        (11, texts[-1]),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generator.prose(30_000) + " " + texts[-1]),
    ]
    for doc_id in range(100, 400):
        words = (generator.draw.choice(items)[1] or "").split(" ")
        excerpt = " ".join(words[doc_id % 3 : generator.draw.randint(10, 40)])
        excerpt = excerpt.upper() if doc_id % 5 == 0 else excerpt.replace(" ", " -\n")
        prefix = generator.prose(doc_id % 7)
        suffix = generator.prose(doc_id % 4 * 90)
        rows.append((doc_id, f"{prefix} {excerpt} {suffix}"))
    rows += [rows[20], (None, rows[21][1]), (rows[22][0], rows[23][1])]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_contamination(rows, items)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            collect_sorted(find_contamination(docs, benchmark(spark, items)))
            == expected
        )
        clean_df = drop_contaminated(docs, benchmark(spark, items))
        assert clean_df.columns == docs.columns
        assert collect_sorted(clean_df.select("doc_id")) == [
            row[:1] for row in expected if not row[-1]
        ]


def test_contamination_threshold_is_five_percent(spark):
    item = " ".join("abcdefghijklm")
    rows = [(1, item + " z" * 247), (2, item + " z" * 248), (3, item[:-1])]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(10, item), (9, item)])
    )
    assert collect_sorted(result) == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 12, 0, [], False),
    ]


def test_empty_tables(spark):
    assert (
        collect_sorted(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
    result = find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_sorted(result) == [(1, 1, 0, [], False)]


def test_job_matches_sql_without_python_udfs(spark, sample_tables):
    result = jobs.benchmark_overlap(spark, sample_tables)
    assert_matches_sql(result, connect_corpus_tables(sample_tables), BENCHMARK_OVERLAP)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result)
    )
