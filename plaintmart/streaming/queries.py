"""Named streaming queries. Each processes the available files in a data directory and returns its output table.

When rerun with the same ``location``, a query resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaintmart.loading.reload import get_or_create_raw_table
from plaintmart.sources.inputs import read_input, stream_input
from plaintmart.storage.table import Table
from plaintmart.storage.warehouse import Warehouse
from plaintmart.streaming.day_replacement import start_day_replacement_stream
from plaintmart.streaming.exports import (
    MONTHLY_VOLUME,
    STAGED_HITS,
    start_monthly_volume_stream,
    start_staging_stream,
)
from plaintmart.streaming.markets import (
    ALERTS,
    MARKET_WINDOWS,
    start_market_windows_stream,
    start_threshold_alerts_stream,
)
from plaintmart.streaming.pages import CurrentPages


def incremental_stream(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    grain: str = "month",
) -> DataFrame:
    """Overwrite days in the raw table as their exports arrive.

    Each day with a valid export ends up with the source rows of its latest one, regardless of the day's age.
    With ``grain='day'``, even an old day is replaced without rewriting its month.
    """
    raw_table = get_or_create_raw_table(
        Warehouse(spark, location), read_input(spark, data_dir, "raw_complaints"), grain
    )
    start_day_replacement_stream(
        raw_table, stream_input(spark, data_dir, "api_exports", files_per_batch)
    ).awaitTermination()
    return raw_table.read()


def stream_staging(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse, cast and categorise incoming export files, keeping every valid hit with its lineage.

    Hits are not deduplicated, so a complaint appears once for each time it was fetched.
    """
    warehouse = Warehouse(spark, location)
    start_staging_stream(
        warehouse, stream_input(spark, data_dir, "api_exports", files_per_batch)
    ).awaitTermination()
    return Table(warehouse, STAGED_HITS).read().drop("batch_id")


def stream_monthly_volume(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly counts per category, retracting counts from superseded exports.

    Returns one row per month and category, with total, timely and disputed counts of source rows with a valid id.
    """
    warehouse = Warehouse(spark, location)
    start_monthly_volume_stream(
        warehouse, stream_input(spark, data_dir, "api_exports", files_per_batch)
    ).awaitTermination()
    return Table(warehouse, MONTHLY_VOLUME).read()


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise an alert when a state's weekly complaint rate in a category exceeds an analyst's threshold.

    Returns one row per rule, state and week above the threshold, in complaints per 100,000 residents.
    A rule with a null state is evaluated for each state separately.
    """
    warehouse = Warehouse(spark, location)
    start_threshold_alerts_stream(
        warehouse,
        stream_input(spark, data_dir, "raw_complaints", files_per_batch),
        read_input(spark, data_dir, "alert_rules"),
        read_input(spark, data_dir, "state_population"),
    ).awaitTermination()
    return Table(warehouse, ALERTS).read()


def stream_market_windows(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain rolling four-week counts for every state and category.

    A window starts every Monday, so each complaint is counted in four windows, no matter how late it arrives.
    """
    warehouse = Warehouse(spark, location)
    start_market_windows_stream(
        warehouse, stream_input(spark, data_dir, "raw_complaints", files_per_batch)
    ).awaitTermination()
    return Table(warehouse, MARKET_WINDOWS).read()


def stream_page_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming fetches into the page table.

    Returns one row per URL. A fetch replaces the row only if it has a body and is not older than the stored page.
    """
    pages = CurrentPages(Warehouse(spark, location)).seed(
        read_input(spark, data_dir, "scraped_content")
    )
    pages.start_upserts(
        stream_input(spark, data_dir, "scrape_results", files_per_batch)
    ).awaitTermination()
    return pages.read()
