"""Stream export files into a staging table and monthly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    lit,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plaintmart.functions.categories import category_of
from plaintmart.functions.parsing import is_yes
from plaintmart.loading.quarantine import validate_and_quarantine_files
from plaintmart.models.staging import ENRICHED_SCHEMA, enrich, has_usable_id, stage
from plaintmart.session import cached, run_concurrently
from plaintmart.sources.exports import (
    BAD_ID,
    EXPORT_KEY,
    MISDATED,
    is_valid_file,
    read_hits,
)
from plaintmart.storage.table import FileLayout, Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import Warehouse
from plaintmart.streaming.runner import (
    MAX_STATE_PARTITIONS,
    batch_table_spec,
    with_batch_id,
    start_stream,
)

STAGED_HITS = batch_table_spec(
    "staging",
    "staged_hits",
    {"file_id": "bigint", "hit_index": "int", **ENRICHED_SCHEMA},
)

_COUNT_COLUMNS = ("complaint_count", "timely_count", "disputed_count")
_EXPORT_COUNTS_KEY = {
    "request_day": "date",
    "run_at": "timestamp_ntz",
    "product_category": "string",
}
EXPORT_COUNTS = TableSpec(
    "stream",
    "export_tallies",
    {
        **_EXPORT_COUNTS_KEY,
        "all_good": "boolean",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
    Partitioning("year", lambda: date_format("request_day", "yyyy")),
    FileLayout.ONE_PER_PARTITION,
)
MONTHLY_VOLUME = TableSpec(
    "summary",
    "monthly_volume",
    {
        "period": "string",
        "product_category": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
    Partitioning("year", lambda: substring_index("period", "-", 1)),
    FileLayout.ONE_PER_PARTITION,
)

# Sentinel category for files without hits and for hits excluded from the summary.
_EXCLUDED_CATEGORY = ""


def start_staging_stream(
    warehouse: Warehouse, exports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Cast and categorise valid hits, append them to ``STAGED_HITS``, and quarantine the rest."""
    table = Table(warehouse, STAGED_HITS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = enrich(stage(read_hits(batch_df), carry=["file_id", "hit_index"]))
        run_concurrently(
            warehouse.spark,
            lambda: table.overwrite(with_batch_id(staged_df, batch_id)),
            lambda: validate_and_quarantine_files(warehouse, batch_df, BAD_ID),
        )

    return start_stream(warehouse, "staging", exports, write_batch, every)


def start_monthly_volume_stream(
    warehouse: Warehouse,
    exports: DataFrame,
    every: str | None = None,
    max_state_partitions: int = MAX_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain ``MONTHLY_VOLUME`` from the counts in each day's latest valid export.

    The streaming state holds one aggregate per export and category rather than individual hits. Each
    micro-batch upserts its updated counts into ``EXPORT_COUNTS``, using the count as the row version. It then
    recomputes the affected year partitions of the summary, retracting superseded or invalidated exports.
    """
    counts_table = Table(warehouse, EXPORT_COUNTS)
    summary_table = Table(warehouse, MONTHLY_VOLUME)
    required_columns = [
        "complaint_id",
        "date_received",
        "product",
        "timely_response",
        "consumer_disputed",
    ]
    category = when(~MISDATED.in_hit() & has_usable_id(), category_of("product"))
    export_counts = (
        read_hits(
            exports.dropna(subset=EXPORT_KEY), required_columns, keep_hitless=True
        )
        .groupBy(
            *EXPORT_KEY,
            coalesce(category, lit(_EXCLUDED_CATEGORY)).alias("product_category"),
        )
        .agg(
            bool_and(is_valid_file()).alias("all_good"),
            count("*").alias("complaint_count"),
            count_if(is_yes("timely_response")).alias("timely_count"),
            count_if(is_yes("consumer_disputed")).alias("disputed_count"),
        )
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            years = {
                year
                for (year,) in updates_df.select(EXPORT_COUNTS.partitioning.derive())
                .distinct()
                .collect()
            }
            counts_table.merge(
                updates_df, list(_EXPORT_COUNTS_KEY), version=["complaint_count"]
            )
        summary_table.overwrite(
            _aggregate_monthly_volume(counts_table.read(years)), cleared=years
        )

    return start_stream(
        warehouse,
        "monthly_volume",
        export_counts,
        write_batch,
        every,
        "update",
        max_state_partitions,
    )


def _aggregate_monthly_volume(export_counts: DataFrame) -> DataFrame:
    return (
        export_counts.withColumn(
            "sound", bool_and("all_good").over(Window.partitionBy(*EXPORT_KEY))
        )
        .filter("sound")
        .withColumn(
            "latest_run", F.max("run_at").over(Window.partitionBy("request_day"))
        )
        .filter(
            (col("run_at") == col("latest_run"))
            & (col("product_category") != _EXCLUDED_CATEGORY)
        )
        .groupBy(
            date_format("request_day", "yyyy-MM").alias("period"), "product_category"
        )
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )
