"""Helpers for starting ``foreachBatch`` streams and defining tables partitioned by micro-batch."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from plaintmart.operators.frames import ColumnTypes
from plaintmart.storage.table import FileLayout, Partitioning, TableSpec
from plaintmart.storage.warehouse import Warehouse

# Capped because each state store partition writes files in every micro-batch, and these streams hold little state.
MAX_STATE_PARTITIONS = 32

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_session_conf_lock = threading.Lock()


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
    max_state_partitions: int = MAX_STATE_PARTITIONS,
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint.

    The query stops after processing all available files, unless ``every`` sets a trigger interval such
    as '5 minutes'. Streaming aggregations use an ``output_mode`` other than 'append'. Their state store
    uses the session's shuffle partition count, capped at ``max_state_partitions``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.queryName(f"{warehouse.name}_{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path("_streams", name))
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with (
        nullcontext()
        if output_mode == "append"
        else _limit_state_partitions(df.sparkSession, max_state_partitions)
    ):
        return writer.start()


@contextmanager
def _limit_state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily cap shuffle partitions, since a stream fixes its state partition count from them at startup."""
    with _session_conf_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, min(int(original_partitions), most))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def batch_table_spec(namespace: str, name: str, schema: ColumnTypes) -> TableSpec:
    """Return a table spec partitioned by ``batch_id``, so that ``overwrite`` is idempotent for replayed batches."""
    return TableSpec(
        namespace,
        name,
        {**schema, "batch_id": "bigint"},
        Partitioning("batch_id"),
        FileLayout.AS_READ,
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
