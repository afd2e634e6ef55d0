"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from plaintmart.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in ``input_edges(a, b)``.

    Each iteration maps every node to the node with the lowest hash in its neighbourhood and relabels
    the edges. The hash is reseeded each time, so even a long chain shrinks by a constant factor and
    the iteration count is logarithmic in the size of the largest component. Neighbours of high-degree
    nodes are aggregated before the shuffle, never collected into a list. Each component is labelled
    with an arbitrary one of its nodes.
    """
    edges = _normalise_edges(input_edges, "a", "b")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = _find_contraction_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        relabelled_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = _normalise_edges(relabelled_edges, "new_a", "new_b")

    # Later mappings are smaller, so composing them in reverse joins the full node list only once.
    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("target", "component"), "target", "left"
        ).select("node", coalesce("component", "target").alias("component"))
    return labels


def _normalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical_edges = edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return checkpoint(canonical_edges.filter("a != b").distinct())


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``target``: the node with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("candidate")
    )
    return checkpoint(
        candidates.groupBy("node").agg(
            min_by("candidate", hash_node("candidate")).alias("target")
        )
    )
