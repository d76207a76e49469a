"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. All stages except the last preserve their input columns. Documents with null text fail
the quality rules, and every stage accepts an empty DataFrame. Each stage starts by releasing
executor memory so that memory usage does not accumulate across stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jobs import read_corpus_table
from wardlens.llm.near_dedup import drop_near_duplicates
from wardlens.llm.packing import pack_documents
from wardlens.llm.quality_rules import fit_references, filter_by_quality
from wardlens.llm.secret_scan import redact_secrets
from wardlens.llm.tasks import materialize, release_executor_memory
from wardlens.llm.tokens import Encoder
from wardlens.session import start_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike any language in the corpus."""
    release_executor_memory(spark)
    return filter_by_quality(docs, fit_references(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    release_executor_memory(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    release_executor_memory(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No documents are dropped."""
    release_executor_memory(spark)
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split the documents, then pack the pieces into 2,048-token sequences."""
    release_executor_memory(spark)
    packed = pack_documents(docs, Encoder.load(spark, None, end_id=0))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet table for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.source).write.parquet(arguments.output)
