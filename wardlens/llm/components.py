"""Connected components of a document graph stored as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlens.llm.tasks import materialize
from wardlens.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`doc_id`, `other_id`), return each `doc_id` with its `component_id`.

    The component id is the smallest id in the component; that document itself has no output row.
    Each iteration makes a node's smallest neighbour its parent, points the node at its grandparent
    (pointer jumping), and rewires its other edges to the parents of their endpoints. Path lengths
    halve each iteration, and adjacency lists are never collected, so high-degree nodes are safe.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        parents = materialize(
            edges.groupBy("doc_id").agg(F.min("other_id").alias("parent"))
        )
        other_parents = parents.selectExpr(
            "doc_id AS other_id", "parent AS other_parent"
        )
        joined = lookup_join(edges, parents, ["doc_id"], unique=True)
        joined = lookup_join(joined, other_parents, ["other_id"], "left", unique=True)
        observation = Observation()
        n_unconverged = expr(
            "count_if(other_id != parent OR other_parent IS NOT NULL) AS links"
        )
        rewired_edges = joined.observe(observation, n_unconverged).selectExpr(
            "if(other_id = parent, doc_id, parent) AS doc_id",
            "coalesce(other_parent, other_id) AS other_id",
        )
        edges = materialize(_canonicalize_edges(rewired_edges))
        if edges.isEmpty() or not observation.get["links"]:
            return edges.withColumnRenamed("other_id", "component_id")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    return (
        edges.filter("doc_id != other_id")
        .selectExpr(
            "greatest(doc_id, other_id) AS doc_id",
            "least(doc_id, other_id) AS other_id",
        )
        .distinct()
    )
