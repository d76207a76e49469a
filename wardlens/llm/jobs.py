"""Text processing jobs. Each applies one operator to the source tables and returns per-row results.

A `source` is a directory of Parquet tables, or a mapping from table name to path:

    documents  doc_id, text, lang, source, n_chars
    labels     doc_id, quality
    benchmark  item_id, text
    pages      page_id, url, html

Results contain hashes in place of long values, so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardlens.functions.columns import literal, is_in
from wardlens.llm.backoff_scoring import score_documents
from wardlens.llm.compression_classifier import fit_classifier
from wardlens.llm.decontamination import find_contamination
from wardlens.llm.html.extraction import extract_main_text
from wardlens.llm.near_dedup import near_duplicate_groups
from wardlens.llm.packing import tokenize_and_split, pack_pieces
from wardlens.llm.quality_rules import fit_references, evaluate_quality
from wardlens.llm.secret_scan import BASE_RULES, find_secrets
from wardlens.llm.substring_dedup import remove_repeated_passages
from wardlens.llm.token_store import TokenStore
from wardlens.llm.tokens import ID_TYPE, Encoder
from wardlens.sources.tables import Source, resolve_table_path
from wardlens.sources.workspace import output_folder

# Hold out one document in five to measure the classifier's accuracy.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 = 0"


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named source table with all of its columns."""
    return spark.read.parquet(resolve_table_path(spark, source, name))


def repeated_passages(
    spark: SparkSession, source: Source, *, min_words: int = 13
) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, source, "documents"), min_words
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, source, "documents"))


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's distance from the corpus languages and its quality filter result."""
    docs_df = read_corpus_table(spark, source, "documents")
    return evaluate_quality(docs_df, fit_references(docs_df))


def backoff_scores(spark: SparkSession, source: Source, *, order: int = 3) -> DataFrame:
    """Compute each document's perplexity under an n-gram model of all other documents."""
    return score_documents(read_corpus_table(spark, source, "documents"), order=order)


def quality_scores(
    spark: SparkSession, source: Source, *, threshold: float = 0.3
) -> DataFrame:
    """Train on non-holdout labels and predict the probability that each document is high quality."""
    docs_df = read_corpus_table(spark, source, "documents")
    train_labels_df = read_corpus_table(spark, source, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    scores_df = fit_classifier(docs_df, train_labels_df).score(docs_df)
    predicted_expr = f"int(score >= {literal(threshold)}) AS predicted"
    return scores_df.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", predicted_expr
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, source, "pages"))


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each document's word overlap with benchmark items and flag contamination."""
    docs_df = read_corpus_table(spark, source, "documents")
    return find_contamination(
        docs_df, read_corpus_table(spark, source, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with a count for each base kind."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, s -> {is_in('s.kind', kinds)})"

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, source, "documents")).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_spans(kind)})) AS n_{kind}" for kind in kinds),
        f"sha2({format_spans(filter_spans(*kinds))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def packed_pieces(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Return each document chunk's token ID checksum and position in the training sequences."""
    docs_df = read_corpus_table(spark, source, "documents")
    chunks_df = tokenize_and_split(
        docs_df, Encoder.load(spark, tokenizer, end_id=0), capacity
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def stored_tokens(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    output_dir = output_folder(spark, output, "tokens")
    docs_df = read_corpus_table(spark, source, "documents")
    TokenStore.write(docs_df, Encoder.load(spark, tokenizer, end_id), output_dir)
    return (
        TokenStore.open(spark, output_dir)
        .read(spark)
        .selectExpr(
            "doc_id",
            "start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
            "crc32(ids) AS ids_crc32",
        )
    )
