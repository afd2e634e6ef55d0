"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a sorted list with one label per set. Sets whose labels share a prefix are adjacent in it
and form a bucket. The trees are range-partitioned, so a skewed bucket is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from plaintmart.llm.minhash import LABEL_DIGITS

# Number of sorted Arrow batches that a task processes at once.
BATCHES_PER_CHUNK = 50


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest. Sets with similarity s share a bucket with probability 1 - (1 - s ** min_depth) ** trees.

    The defaults miss three in a million pairs at a similarity of 0.8, and fewer at higher similarities.
    """

    trees: int = 32
    min_depth: int = 5
    leaf_size: int = 8

    def candidates(self, node_labels: DataFrame) -> DataFrame:
        """Return pairs ``a < b`` from ``node_labels(node, labels)``, with common prefix lengths summed in ``closeness``.

        A bucket starts with a prefix of ``min_depth`` digits and is split until it has at most ``leaf_size`` nodes.
        These are paired with each other, and every node with its neighbours in sort order. ``is_complete`` marks a
        pair from a bucket that needed no split, and ``is_crowded`` one from a bucket that did. A node whose bucket
        may cross a chunk boundary is marked as crowded by emitting a self-pair.
        """
        tree_entries = node_labels.select(
            "node", posexplode("labels").alias("tree", "label")
        )
        pairs = tree_entries.orderBy(
            "tree", "label", F.hash("tree", "node")
        ).mapInArrow(self._walk, "a bigint, b bigint, depth bigint, is_crowded boolean")
        return pairs.groupBy("a", "b").agg(
            F.sum("depth").alias("closeness"),
            F.max(~col("is_crowded")).alias("is_complete"),
            F.max("is_crowded").alias("is_crowded"),
        )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CHUNK)):
            node, tree, label = (column.to_numpy() for column in chunk.columns)
            # Common prefix length, in digits, between each label and the previous one.
            diff_bits = (label[1:] ^ label[:-1]).view(np.uint64)
            prefix_len = sum(
                diff_bits >> 8 * digit == 0 for digit in range(LABEL_DIGITS)
            ) * (tree[1:] == tree[:-1])
            prefix_len = np.concatenate(([0], prefix_len))

            root_bucket = np.cumsum(prefix_len < self.min_depth)
            is_boundary = (root_bucket == root_bucket[0]) | (
                root_bucket == root_bucket[-1]
            )
            depth = np.full(len(node), self.min_depth)
            for digits in range(self.min_depth, LABEL_DIGITS + 1):
                bucket = np.cumsum(prefix_len < digits)
                depth += np.bincount(bucket)[bucket] > self.leaf_size

            yield _build_pair_batch(
                node[is_boundary],
                node[is_boundary],
                depth[is_boundary],
                is_boundary[is_boundary],
            )
            right_indices = np.flatnonzero(prefix_len >= self.min_depth)
            pair_prefix_len = prefix_len[right_indices]
            for distance in range(1, max(self.leaf_size, 2)):
                yield _build_pair_batch(
                    node[right_indices - distance],
                    node[right_indices],
                    pair_prefix_len,
                    depth[right_indices] > self.min_depth,
                )
                pair_prefix_len = np.minimum(
                    pair_prefix_len, prefix_len[right_indices - distance]
                )
                in_leaf = pair_prefix_len >= depth[right_indices]
                right_indices = right_indices[in_leaf]
                pair_prefix_len = pair_prefix_len[in_leaf]


def _build_pair_batch(
    left: np.ndarray, right: np.ndarray, depth: np.ndarray, is_crowded: np.ndarray
) -> pa.RecordBatch:
    endpoints = {"a": np.minimum(left, right), "b": np.maximum(left, right)}
    return pa.record_batch({**endpoints, "depth": depth, "is_crowded": is_crowded})
