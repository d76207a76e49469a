"""An inverted index from trigrams to documents, built and queried with Spark built-ins only.

Each posting list is split into segments of 64 consecutive ids, each stored as a 64-bit bitmap.
Posting lists are never collected in full, even for frequent trigrams, and Boolean queries compile
to bitwise expressions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from wardlens.functions.columns import literal, named_columns, is_in
from wardlens.llm.tasks import spread, select_texts
from wardlens.llm.trigram_queries import AllOf, Query, trigrams_in

# A document's segment and bit in a posting list. Collisions only produce extra candidates.
SEGMENT = "shiftright(coalesce(doc_id, 0L), 6)"
DOCUMENT_BIT = "shiftleft(1L, int(coalesce(doc_id, 0L) & 63))"


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings (`trigram`, `segment`, `documents`) for the byte trigrams of lowercased texts.

    Persist the result to search a corpus repeatedly. If it is queried directly, Spark builds only
    the posting lists that the query needs.
    """
    lowercased = spread(select_texts(docs)).selectExpr(
        f"{SEGMENT} AS segment",
        f"{DOCUMENT_BIT} AS document",
        "binary(lower(text)) AS bytes",
    )
    return (
        lowercased.selectExpr(
            "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS at"
        )
        .selectExpr("substring(bytes, at, 3) AS trigram", "segment", "document")
        .groupBy("trigram", "segment")
        .agg(bit_or("document").alias("documents"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `segment` that has candidates, with a document bitmap column per named query."""
    trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    columns = {trigram: f"list_{i}" for i, trigram in enumerate(trigrams)}
    posting_exprs = {
        column: f"bit_or(if(trigram = {literal(trigram)}, documents, 0L))"
        for trigram, column in columns.items()
    }

    def compile_query(query: Query) -> str:
        if isinstance(query, str):
            return columns[query]
        operator = " & " if isinstance(query, AllOf) else " | "
        return f"({operator.join(sorted(map(compile_query, query.terms)))})"

    return (
        index.withColumn("trigram", col("trigram").cast("string"))
        .filter(is_in("trigram", trigrams))
        .groupBy("segment")
        .agg(*named_columns(**posting_exprs))
        .select(
            "segment",
            *named_columns(
                **{name: compile_query(query) for name, query in queries.items()}
            ),
        )
        .filter(" OR ".join(f"{name} != 0" for name in queries))
    )
