"""On-disk storage for a tokenized corpus, in Re-Pair compressed shards that support random access.

A token store is a folder with two Parquet tables, committed by Spark so that task retries leave no partial output:

- ``shards``: one row per shard with its document ids and lengths, and the serialized ``Grammar`` of their tokens.
  ``part`` and ``start_in_part`` give its position. Documents are sorted by id across shards and partitions.
- ``parts``: ``part_start``, the token offset of each partition. It is written last, so its presence marks the
  store as complete.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, greatest, least, lit, xxhash64

from plaintmart.llm.arrays import to_binary_array, counts_to_offsets, slice_by_budget
from plaintmart.llm.grammar import Grammar
from plaintmart.llm.tasks import distribute_package, iter_text_blocks
from plaintmart.llm.vocabularies import HuggingFaceVocabulary

SHARD_TOKENS = 400_000

# Larger text blocks have fewer distinct words per byte, so they are cheaper to encode.
ENCODING_BLOCK_BYTES = 2 * 1024 * 1024

_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, grammar binary"
)
_PARTITION_OFFSET_SCHEMA = "part int, part_start bigint"

# Rows are few and large, so the writer must check its buffer size after every row to keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order to a new ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. A shard holds whole documents totalling at most
    ``shard_tokens`` tokens; a longer document gets its own shard. Null and empty texts encode to just ``end_id``.
    No rows are dropped: null ids sort first, and rows with duplicate ids are ordered deterministically.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    vocabulary = spark.sparkContext.broadcast(
        HuggingFaceVocabulary(Path(tokenizer_file).read_bytes())
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for block in iter_text_blocks(batch["text"], ENCODING_BLOCK_BYTES):
                tokens, offsets = vocabulary.value.encode_texts(batch["text"][block])
                tokens = np.insert(tokens, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                for shard in slice_by_budget(np.diff(offsets), shard_tokens):
                    shard_token_ids = tokens[offsets[shard.start] : offsets[shard.stop]]
                    yield _build_shard_batch(
                        batch["doc_id"][block][shard],
                        np.diff(offsets)[shard],
                        shard_token_ids,
                        tokens_written,
                    )
                    tokens_written += len(shard_token_ids)

    typed_docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    shards = typed_docs.orderBy("doc_id", xxhash64("text")).mapInArrow(
        encode_partition, _SHARD_SCHEMA
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    # There is only one row per sort partition, so an unpartitioned window is safe for the running total.
    partition_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    If ``doc_ids`` is given, only those documents are decoded, and only shards that may contain them are read.
    """
    shards, requested_ids = _read_shards(spark, path), None
    if doc_ids is not None:
        requested_ids = pa.array(doc_ids, pa.int64())
        min_id = min(doc_ids, default=0)
        max_id = max(doc_ids, default=0)
        shards = shards.filter(
            (col("first_doc_id") <= max_id) & (col("last_doc_id") >= min_id)
        )
        shards = shards.filter(exists("doc_ids", lambda doc_id: doc_id.isin(*doc_ids)))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            grammar = Grammar.from_bytes(shard["grammar"].as_py())
            shard_doc_ids = shard["doc_ids"].values
            lengths = shard["doc_lengths"].values.to_numpy()
            offsets = counts_to_offsets(lengths)
            if requested_ids is None:
                indices, token_ids = np.arange(len(shard_doc_ids)), to_binary_array(
                    grammar.decode(), offsets
                ).cast(pa.binary())
            else:
                indices = np.flatnonzero(pc.is_in(shard_doc_ids, requested_ids))
                token_ids = pa.array(
                    [grammar.decode(*offsets[i : i + 2]).tobytes() for i in indices],
                    pa.binary(),
                )
            starts = shard["start"].as_py() + offsets[indices]
            doc_metadata = {
                "doc_id": shard_doc_ids.take(indices),
                "start": starts,
                "n_tokens": lengths[indices],
            }
            yield pa.record_batch({**doc_metadata, "ids": token_ids})

    return shards.mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            slice_start = max(start, shard["start"])
            token_ids = Grammar.from_bytes(shard["grammar"]).decode(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [token_ids.tobytes()]}
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards = _read_shards(spark, path).filter(overlaps_range)
    return shards.select("start", "grammar").mapInArrow(
        decode_partition, "start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    distribute_package(spark)
    partition_offsets = spark.read.schema(_PARTITION_OFFSET_SCHEMA).parquet(
        f"{path}/parts"
    )
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast(partition_offsets), "part")
    )
    return shards.withColumn("start", col("part_start") + col("start_in_part"))


def _build_shard_batch(
    doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray, start_in_part: int
) -> pa.RecordBatch:
    list_offsets = [0, len(doc_ids)]
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_part": [start_in_part],
            "n_tokens": [len(tokens)],
            "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_lengths": pa.ListArray.from_arrays(list_offsets, lengths),
            "grammar": [Grammar.of(tokens).to_bytes()],
        }
    )
