"""Cluster near-duplicate documents with a MinHash LSH forest, verifying candidates on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no matching cost.
2. The forest generates candidate pairs. In regions too dense to compare all pairs, each node keeps its nearest
   neighbour, and ``PostingIndex`` adds the pairs needed to make the result exact.
3. Shingle sets are recomputed and shuffled only for candidate nodes, to verify the pairs.
4. The connected components of the verified pairs are the duplicate groups.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sha2,
    stack,
    struct,
    to_json,
    xxhash64,
)

from plaintmart.llm.arrays import to_struct_array
from plaintmart.llm.components import label_components
from plaintmart.llm.crowds import PostingIndex, is_similar
from plaintmart.llm.forest import LSHForest
from plaintmart.llm.frames import broadcast_if_small, settle, temp_column_name
from plaintmart.llm.minhash import (
    fingerprints,
    compute_forest_labels,
    overlaps,
    build_shingle_sets,
)
from plaintmart.llm.tasks import with_text_fields
from plaintmart.operators.frames import named
from plaintmart.session import checkpoint

DEFAULT_FOREST = LSHForest()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LSHForest = DEFAULT_FOREST,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true for rows with that id.

    A null or blank text has no shingles, matches nothing, and is kept. Matching uses only the text, so rows
    with the same id may be in different groups. A row with a null id is kept, with a null ``component_id``,
    only if its group has no other id. The default forest suits thresholds of 80 percent and above.
    """
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "A shingle holds at least one word, and percent is above 0 and at most 100."
        )
    texts = docs.select("doc_id", _text_hash().alias("text_hash"), "text")
    signatures = _compute_signatures(texts, shingle_words, forest.trees)

    first_row = min_by(struct("doc_id", "text_hash", "labels"), "row")
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    aggregations = named(
        node=F.min("row"), least_id=F.min("doc_id"), rows=count("*"), first=first_row
    )
    nodes, _ = settle(by_fingerprint.agg(*aggregations))
    pairs, _ = settle(forest.candidates(nodes.select("node", "first.labels")))

    candidate_nodes = nodes.join(
        broadcast_if_small(_distinct_nodes(pairs)), "node"
    ).select("node", "first.doc_id", "first.text_hash")
    components = _cluster_similar_pairs(
        pairs, _sets(texts, candidate_nodes, shingle_words), threshold_pct
    )

    grouped = nodes.join(components, "node", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    grouped = grouped.select(
        "fingerprint", "least_id", coalesce("component", "node").alias("component")
    )
    min_ids = broadcast_if_small(
        grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    labelled_docs = signatures.join(
        broadcast_if_small(grouped.join(min_ids, "component")), "fingerprint", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    output_cols = named(
        component_id=component_id, kept=component_id.eqNullSafe(col("doc_id"))
    )
    return labelled_docs.select("doc_id", "text_hash", "n_shingles", *output_cols)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LSHForest = DEFAULT_FOREST,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    groups = group_near_duplicates(docs, shingle_words, threshold_pct, forest)
    temp_col = temp_column_name()
    doc_key = struct(col("doc_id"), _text_hash().alias("text_hash"))
    key_counts = groups.groupBy(
        struct("doc_id", "text_hash").alias("identity"), "kept"
    ).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter("NOT kept OR count > 1").select(
            struct("identity", "kept").alias(temp_col)
        )
    )

    unique_docs = docs.join(
        duplicate_keys, doc_key == col(temp_col).identity, "left_anti"
    )
    duplicate_docs = docs.join(
        duplicate_keys.filter(col(temp_col).kept),
        doc_key == col(temp_col).identity,
        "left_semi",
    )
    row_struct = struct("*")
    deduplicated = duplicate_docs.groupBy(doc_key).agg(
        min_by(row_struct, sha2(to_json(row_struct), 256)).alias(temp_col)
    )
    return unique_docs.union(deduplicated.select(f"{temp_col}.*"))


def _text_hash() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id``."""
    return xxhash64(col("text").cast("string"))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, num_trees: int
) -> DataFrame:
    """Compute each text's shingle count, fingerprint and LSH labels, and checkpoint them with a unique ``row`` id."""

    def compute_batch(batch: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        sizes = shingle_sets.value_lengths().cast(pa.int64())
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=fingerprints(shingle_sets),
            labels=compute_forest_labels(shingle_sets, num_trees),
        )

    fields = {
        "n_shingles": "bigint",
        "fingerprint": "binary",
        "labels": "array<bigint>",
    }
    signatures = with_text_fields(texts, "text", fields, compute_batch).drop("text")
    return checkpoint(signatures.withColumn("row", monotonically_increasing_id()))


def _sets(
    texts: DataFrame, candidate_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``node``, ``size`` and ``shingles`` for each row of ``candidate_nodes(node, doc_id, text_hash)``."""

    def compute_batch(batch: pa.Array) -> pa.StructArray:
        return to_struct_array(shingles=build_shingle_sets(batch, shingle_words))

    doc_key = struct("doc_id", "text_hash").alias("identity")
    candidate_texts = texts.select(doc_key, "text").join(
        broadcast_if_small(candidate_nodes.select(doc_key, "node")), "identity"
    )
    shingle_sets = with_text_fields(
        candidate_texts.dropDuplicates(["node"]),
        "text",
        {"shingles": "array<bigint>"},
        compute_batch,
    )
    return checkpoint(
        shingle_sets.select(
            "node", F.size("shingles").cast("long").alias("size"), "shingles"
        )
    )


def _cluster_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``node`` and its connected ``component`` for every node in a verified pair."""
    dense_pairs = pairs.filter("is_crowded")
    posting_index = PostingIndex.of(
        shingle_sets.join(broadcast_if_small(_distinct_nodes(dense_pairs)), "node"),
        threshold_pct,
    )
    neighbours = dense_pairs.filter("a != b").select(
        "closeness", stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    nearest = neighbours.groupBy("a").agg(
        max_by("b", struct("closeness", "b")).alias("b")
    )
    candidates = (
        pairs.filter("is_complete")
        .select("a", "b")
        .union(nearest)
        .union(posting_index.pairs_with_pivots())
    )
    components = broadcast_if_small(
        label_components(
            _verify_candidate_pairs(candidates, shingle_sets, threshold_pct)
        )
    )

    extra_edges, edge_count = settle(
        _verify_candidate_pairs(
            posting_index.unsettled_pairs(components), shingle_sets, threshold_pct
        )
    )
    return (
        broadcast_if_small(label_components(extra_edges.union(components)))
        if edge_count
        else components
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the ``pairs(a, b)`` whose full shingle sets meet the Jaccard similarity threshold."""
    distinct_pairs = (
        pairs.filter("a != b")
        .select(*named(a=least("a", "b"), b=greatest("a", "b")))
        .distinct()
    )
    size = col("size")
    other_size = col("other_size")
    candidates = (
        distinct_pairs.join(
            shingle_sets.toDF("a", "size", "shingles").hint("merge"), "a"
        )
        .join(shingle_sets.toDF("b", "other_size", "other_shingles").hint("merge"), "b")
        .filter(is_similar(least(size, other_size), size, other_size, threshold_pct))
    )
    overlap = arrow_udf(overlaps, "bigint")("shingles", "other_shingles")
    return candidates.filter(
        is_similar(overlap, size, other_size, threshold_pct)
    ).select("a", "b")


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node")).distinct()
