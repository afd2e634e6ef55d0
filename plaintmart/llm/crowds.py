"""Exact set-similarity join for oversized LSH forest buckets, where an all-pairs comparison is too expensive.

Each set's shingles are sorted by ascending frequency among the input sets. The first shingle shared by two
similar sets must fall in a prefix of both, with enough shingles remaining to reach the threshold (prefix
filtering; Xiao, Wang, Lin and Yu, WWW 2008). A set is indexed only under shingles that can satisfy this, so
documents that merely share a passage, and heavily edited copies, get no postings. Among the rest, only pairs
not already known to be connected need to be compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from plaintmart.llm.frames import broadcast_if_small, settle
from plaintmart.operators.frames import named


def is_similar(
    overlap: Column, size: Column, other_size: Column, threshold_percent: int
) -> Column:
    """Test whether two sets with this overlap have a Jaccard similarity of at least ``threshold_percent``."""
    return 100 * overlap >= threshold_percent * (size + other_size - overlap)


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index from prefix shingles to the sets that contain them.

    Each row of ``postings`` has a ``shingle``, a ``node``, its set ``size`` and the number of shingles from that
    position onwards (``left``). It also has the shingle's ``pivot``: the set in its posting list with the least
    unshared content, which is therefore the most likely match.
    """

    postings: DataFrame
    percent: int

    @classmethod
    def of(cls, shingle_sets: DataFrame, threshold_percent: int) -> PostingIndex:
        """Index ``shingle_sets(node, size, shingles)`` for a Jaccard similarity of at least ``threshold_percent``."""
        size, remaining = col("size"), col("left")
        node_shingles = shingle_sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        shingle_counts = broadcast_if_small(
            node_shingles.groupBy("shingle").count().filter("count > 1")
        )
        rarest_first = sort_array(collect_list(struct("count", "shingle"))).shingle
        ordered = (
            node_shingles.join(shingle_counts, "shingle")
            .groupBy("node", "size")
            .agg(rarest_first.alias("shared"))
        )
        exploded = ordered.select(
            "node", "size", F.size("shared").alias("shared"), posexplode("shared")
        )
        exploded = exploded.select(
            "node",
            "size",
            *named(shingle=col("col"), left=expr("bigint(shared - pos)")),
        )
        prefixes, _ = settle(
            exploded.filter(100 * remaining >= threshold_percent * size)
        )

        pivot = max_by(
            struct("node", "size", "left"), struct(2 * remaining - size, "node")
        )
        aggregates = named(pivot=pivot, least_size=F.min("size"), posted=count("*"))
        postings = prefixes.join(
            broadcast_if_small(
                prefixes.groupBy("shingle").agg(*aggregates).filter("posted > 1")
            ),
            "shingle",
        )
        return cls(
            postings.filter(
                is_similar(remaining, size, col("least_size"), threshold_percent)
            ),
            threshold_percent,
        )

    def pairs_with_pivots(self) -> DataFrame:
        """Return candidate pairs ``(a, b)`` of indexed nodes and their pivots. These connect most of a cluster."""
        pivot = col("pivot")
        is_candidate = is_similar(
            least("left", pivot.left), col("size"), pivot.size, self.percent
        )
        return self.postings.filter(is_candidate).select(
            *named(a=col("node"), b=pivot.node)
        )

    def unsettled_pairs(self, labels: DataFrame) -> DataFrame:
        """Return all candidate pairs ``(a, b)`` that ``labels(node, component)`` assigns to different components.

        At least one node of such a pair is outside its pivot's component, so only those few nodes probe the index.
        """
        labelled = self.postings.join(labels, "node", "left").join(
            labels.toDF("pivot_node", "pivot_component"),
            col("pivot.node") == col("pivot_node"),
            "left",
        )
        component = coalesce("component", "node")
        is_outside = component != coalesce("pivot_component", "pivot.node")
        posting = struct("node", "size", "left", component.alias("component"))
        postings, _ = settle(
            labelled.select("shingle", *named(posting=posting, is_outside=is_outside))
        )

        probe, other = col("one"), col("other")
        probes = postings.filter("is_outside").select(
            "shingle", col("posting").alias("one")
        )
        pairs = probes.join(
            postings.select("shingle", col("posting").alias("other")), "shingle"
        )
        is_candidate = is_similar(
            least(probe.left, other.left), probe.size, other.size, self.percent
        )
        return pairs.filter(is_candidate & (probe.component != other.component)).select(
            *named(a=probe.node, b=other.node)
        )
