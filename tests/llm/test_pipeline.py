import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wardlens.llm.tasks import materialize
from wardlens.operators.frames import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Fake credential for testing redaction.
SECRET = "password=not-a-real-one"


def write_source(spark, source_dir, texts, item):
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    docs.write.parquet(f"{source_dir}/documents.parquet")
    benchmark = create_small_df(spark, [(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    generator = TextGenerator(11)
    item = generator.prose(40)
    texts = {doc_id: generator.prose(200) for doc_id in range(40)}
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, texts[0].replace(" ", "### ")], start=100)
    )
    texts |= {
        200: texts[1],
        201: generator.edited(texts[2], 2),
        300: f"{generator.prose(150)} {item}",
    }
    texts |= {
        400: f"{generator.prose(100)} {SECRET} {generator.prose(50)}",
        401: generator.prose(9000),
    }
    return write_source(spark, tmp_path_factory.mktemp("corpus"), texts, item), texts


def test_each_stage_processes_previous_stage_output(spark, planted):
    source_dir, texts = planted
    docs = original_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, source_dir))
        assert docs.dtypes == original_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_df.join(docs, "doc_id", "left_anti").collect()}
        )
    assert dropped_ids == [set(range(100, 110)), {200, 201}, {300}, set()]
    redacted_text = texts[400].replace(SECRET, "[REDACTED]")
    changed_df = docs.exceptAll(original_df).select("doc_id", "text", "n_chars")
    assert collect_sorted(changed_df) == [(400, redacted_text, len(redacted_text))]


def test_run_packs_retained_documents(spark, planted):
    source_dir, texts = planted
    retained_ids = [*range(40), 400, 401]
    token_ids = reference_token_ids(
        [texts[doc_id].replace(SECRET, "[REDACTED]") for doc_id in retained_ids], 0
    )
    packed_df = corpus_pipeline.run(spark, source_dir).groupBy("doc_id").sum("length")
    assert dict(packed_df.collect()) == dict(zip(retained_ids, map(len, token_ids)))


def test_run_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, {}, None)).count() == 0
    )


def test_each_stage_triggers_jvm_garbage_collection(spark, tmp_path):
    source_dir = write_source(spark, tmp_path, {}, "an item")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    java = spark._jvm.java
    client = spark.sparkContext._gateway._gateway_client
    for name, apply_stage in corpus_pipeline.STAGES:
        sentinel = java.lang.Object()
        weak_ref = java.lang.ref.WeakReference(sentinel)
        # Once the object survives a full GC, only another full GC can collect it.
        java.lang.System.gc()
        client.garbage_collect_object(sentinel._target_id, False)
        apply_stage(spark, docs, source_dir)
        assert weak_ref.get() is None, name
