"""Link similar members within groups of any size without materializing all pairs.

A group that fits in one tile is compared in a single task. Members of a larger group are first
compared with its most central member, without repartitioning by group; in a group of near
duplicates, most of them match. Only the unmatched members are then compared with the rest, one
tile pair at a time. Each task returns a spanning forest of its matches, so it never outputs more
edges than it has input rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlens.functions.columns import named_columns
from wardlens.llm.arrays import run_offsets
from wardlens.llm.tasks import Columns, map_partitions, map_slices, materialize
from wardlens.operators.joins import lookup_join
from wardlens.session import shuffle_partitions

# Takes row payloads and column payloads and returns a boolean similarity matrix.
SimilarityPredicate = Callable[[pa.Array, pa.Array], np.ndarray]

_TILE_PAIR_KEYS = ["group_id", "row_tile", "column_tile"]
_CENTRE_MATCH_SCHEMA = "group_id long, doc_id long, node long, share double, payload binary, settled boolean"


def find_spanning_edges(members: DataFrame, similar: SimilarityPredicate) -> DataFrame:
    """Return edges (`doc_id`, `other_id`) spanning the components of each group's similarity graph.

    `members` must have `group_id`, `doc_id`, a binary `payload`, `share` (the fraction of a tile
    the row occupies), and `centrality` (highest for the member likely to match the most others).
    It is scanned multiple times.
    """
    group_stats = members.groupBy("group_id").agg(
        *named_columns(
            load="sum(share)", doc_id="max(struct(centrality, doc_id)).doc_id"
        )
    )
    large_groups = materialize(group_stats.filter("load > 1").drop("load"))
    tiles = members.selectExpr(
        "group_id",
        "0 AS row_tile",
        "0 AS column_tile",
        "0 AS tile",
        "doc_id AS node",
        "payload",
    )
    if large_groups.isEmpty():
        return _compare_tiles(tiles, similar)
    tiles = lookup_join(tiles, large_groups, ["group_id"], "left_anti")
    assignments = materialize(_compare_with_centres(members, large_groups, similar))
    centre_edges = assignments.filter("settled").selectExpr(
        "doc_id", "node AS other_id"
    )
    return _compare_tiles(
        tiles.unionByName(_pair_unmatched_tiles(assignments)), similar
    ).union(centre_edges)


def _compare_with_centres(
    members: DataFrame, large_groups: DataFrame, similar: SimilarityPredicate
) -> DataFrame:
    """Compare members of large groups with their centre. Matches are `settled`, with its ID as `node`."""
    centres = (
        lookup_join(members, large_groups, ["group_id", "doc_id"], "left_semi")
        .groupBy("group_id")
        .agg(*named_columns(centre_id="min(doc_id)", centre="min(payload)"))
    )
    with_centres = lookup_join(members, materialize(centres), ["group_id"], unique=True)
    return map_slices(
        with_centres,
        partial(_assign_to_centres, similar),
        _CENTRE_MATCH_SCHEMA,
        by="payload",
    )


def _assign_to_centres(similar: SimilarityPredicate, batch: pa.RecordBatch) -> Columns:
    group_ids = batch["group_id"].to_numpy()
    order = np.argsort(group_ids)
    is_matched = np.zeros(len(batch), bool)
    for indices in np.split(order, run_offsets(group_ids[order])[1:-1]):
        is_matched[indices] = similar(
            batch["centre"].take(indices[:1]), batch["payload"].take(indices)
        )[0]
    nodes = np.where(
        is_matched, batch["centre_id"].to_numpy(), batch["doc_id"].to_numpy()
    )
    return {
        **dict(zip(batch.column_names, batch.columns)),
        "node": nodes,
        "settled": is_matched,
    }


def _pair_unmatched_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each tile of unmatched members with every tile in its group.

    Tiles of members that matched the centre are never paired with each other.
    """
    tile_counts = assignments.groupBy("group_id").agg(
        *named_columns(
            strays="int(ceil(sum(if(settled, 0, share))))",
            others="int(ceil(sum(if(settled, share, 0))))",
        )
    )
    tiled_members = lookup_join(
        assignments,
        materialize(tile_counts.filter("strays > 0")),
        ["group_id"],
        unique=True,
    ).withColumn(
        "tile",
        expr(
            "if(settled, strays + pmod(hash(doc_id), others), pmod(hash(doc_id), strays))"
        ),
    )
    partner_expr = (
        "explode(sequence(0, if(settled, strays, strays + others) - 1)) AS partner"
    )
    return tiled_members.selectExpr("*", partner_expr).selectExpr(
        "group_id",
        "least(tile, partner) AS row_tile",
        "greatest(tile, partner) AS column_tile",
        "tile",
        "node",
        "payload",
    )


def _compare_tiles(tiles: DataFrame, similar: SimilarityPredicate) -> DataFrame:
    partitioned_tiles = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *_TILE_PAIR_KEYS
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions(*_TILE_PAIR_KEYS, "tile")
    return map_partitions(
        sorted_tiles, partial(_link_tiles, similar), "doc_id long, other_id long"
    )


def _link_tiles(
    similar: SimilarityPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, offsets in _iter_complete_tile_pairs(batches):
        nodes = batch["node"].to_numpy()
        tiles = batch["tile"].to_numpy()
        payloads = batch["payload"]
        roots = np.arange(offsets[-1])
        for start, end in zip(offsets, offsets[1:]):
            split = start + np.searchsorted(tiles[start:end], tiles[end - 1])
            column_payloads = payloads[split:end]
            left, right = np.nonzero(
                similar(
                    payloads[start:split] if split > start else column_payloads,
                    column_payloads,
                )
            )
            roots[start:end] = start + _find_component_roots(
                left, right + split - start, end - start
            )
        non_root_indices = np.flatnonzero(nodes[roots] != nodes[: len(roots)])
        edges = np.unique(
            np.stack((nodes[non_root_indices], nodes[roots[non_root_indices]]), axis=1),
            axis=0,
        )
        yield {"doc_id": edges[:, 0], "other_id": edges[:, 1]}


def _iter_complete_tile_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with the offsets of its complete tile pairs.

    The last pair may be incomplete, so its rows are carried over to the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(*(batch[name].to_numpy() for name in _TILE_PAIR_KEYS))[
            :-1
        ]
        yield batch, offsets
        carryover = [batch.slice(offsets[-1])]
    yield from ((batch, np.array([0, len(batch)])) for batch in carryover)


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[roots_differ]], roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
