"""Connected components by per-partition graph contraction, suited to the stars and cliques that duplicates form."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set, explode

from plaintmart.llm.frames import ROWS_PER_TASK, settle
from plaintmart.llm.minhash import mix64
from plaintmart.llm.tasks import distribute_package

# Number of Arrow batches of edges that a task contracts at once.
BATCHES_PER_CONTRACTION = 100


def label_components(
    edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return every ``node`` in ``edges(a, b)`` with its ``component``, labelled by an arbitrary member node.

    In each round, every task contracts its partition of the edges to stars. A node that belongs to several
    stars adds edges between their centres, and only those edges enter the next round. Edges are partitioned
    round-robin, so a high-degree node causes no skew and is shuffled at most once per task.
    """
    distribute_package(edges.sparkSession)
    edges, edge_count = settle(edges.select("a", "b"))
    labels_by_round = []
    while edge_count or not labels_by_round:
        repartitioned = edges.repartition(
            max(1, math.ceil(edge_count / edges_per_task))
        )
        stars = repartitioned.mapInArrow(
            partial(_contract_to_stars, seed=len(labels_by_round)),
            "node bigint, centre bigint",
        )
        node_centres, _ = settle(
            stars.groupBy("node").agg(collect_set("centre").alias("centres"))
        )
        labels_by_round.append(
            node_centres.select("node", array_min("centres").alias("component"))
        )
        centre_edges = node_centres.select(
            array_min("centres").alias("a"), explode("centres").alias("b")
        )
        edges = centre_edges.filter("a != b")
        edge_count = edges.count()

    labels = labels_by_round.pop()
    for previous_labels in reversed(labels_by_round):
        relabelled = previous_labels.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for edges in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        # Re-randomise the choice of centres in each round so that a long chain contracts along its whole length.
        priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes[
                    _find_component_roots(*local_ids.reshape(2, -1), len(nodes))
                ],
            }
        )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Find each node's root by repeatedly attaching roots to their smallest adjacent root and compressing paths."""
    parent = np.arange(node_count)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
