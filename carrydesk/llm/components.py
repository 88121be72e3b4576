"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrydesk.llm.corpus import coalesce_by_row_count
from carrydesk.operators.lookup import Lookup
from carrydesk.session import checkpoint, checkpoint_with_metrics, task_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for every node in `edges` (a, b), pairs of distinct 64-bit integers.

    Two nodes share a label if and only if a path connects them. Each round maps every node to
    the node with the lowest hash among itself and its neighbours. This removes a constant fraction
    of the nodes on average, so even a chain of n nodes takes O(log n) rounds of decreasing cost.
    Neighbours are aggregated before the shuffle and high-degree nodes are salted in joins, so no
    task has to hold a whole component or all edges of a node.

    A round costs several jobs, checkpoints and broadcasts, regardless of its edge count. So once
    at most `task_rows` edges remain, a single task runs all remaining rounds locally.
    """
    edges, (edge_count,) = checkpoint_with_metrics(
        edges.select("a", "b").distinct(), F.count("*")
    )
    if not edge_count:
        return edges.toDF("node", "label")

    mappings: list[Lookup] = []
    while edge_count > task_rows(edges.sparkSession):
        edges = coalesce_by_row_count(edges, edge_count)
        min_neighbours = coalesce_by_row_count(
            _label_by_min_neighbour(edges, len(mappings)), edge_count
        )
        mappings.append(mapping := Lookup.computed(min_neighbours, "node"))
        remaining = coalesce_by_row_count(_contract_edges(edges, mapping), edge_count)
        edges, (edge_count,) = checkpoint_with_metrics(remaining, F.count("*"))

    final_mapping = edges.coalesce(1).mapInArrow(
        _contract_locally, "node long, label long"
    )
    labels = Lookup.computed(final_mapping, "node")
    for mapping in reversed(mappings):
        final_labels = Lookup(
            labels.rows.toDF("label", "final"), ["label"], labels.row_count
        )
        joined = final_labels.join(mapping.rows, "left")
        resolved = joined.select("node", F.coalesce("final", "label").alias("label"))
        labels = Lookup(checkpoint(resolved), ["node"], mapping.row_count)
    return labels.rows


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lower", hash_node("lower")).alias("label")
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        endpoint_lookup = Lookup(
            mapping.rows.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            mapping.row_count,
        )
        relabelled = endpoint_lookup.join(relabelled, like=edges)
    without_self_loops = relabelled.filter(F.col("new_a") != F.col("new_b"))
    ordered = without_self_loops.select(
        F.least("new_a", "new_b"), F.greatest("new_a", "new_b")
    )
    return ordered.toDF("a", "b").distinct()


def _contract_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract one task's edges until none remain. Labels do not depend on edge order."""
    endpoints = ([column.to_numpy() for column in batch.columns] for batch in batches)
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    labels = np.arange(len(nodes))
    rng = np.random.default_rng(0)
    while edges.size:
        ranks = rng.permutation(len(nodes))
        min_ranks = ranks.copy()
        np.minimum.at(min_ranks, edges, ranks[edges[::-1]])
        mapping = np.argsort(ranks)[min_ranks]
        labels, edges = mapping[labels], mapping[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "label": nodes[labels]})
