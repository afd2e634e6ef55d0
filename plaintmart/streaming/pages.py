"""Stream fetch results into a page table, keeping the latest successful version of each page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from plaintmart.functions.parsing import all_non_empty
from plaintmart.pages.snapshot import parse_fetches
from plaintmart.sources.inputs import SCHEMAS
from plaintmart.storage.keyed import KeyedTable
from plaintmart.storage.warehouse import Warehouse
from plaintmart.streaming.runner import start_stream


class CurrentPages:
    """Table of the latest version of each page. A failed or stale fetch never overwrites a valid page."""

    def __init__(self, warehouse: Warehouse):
        schema = {**SCHEMAS["scraped_content"], "fetch_id": "bigint"}
        self._table = KeyedTable(
            warehouse,
            "current_pages",
            schema,
            "url",
            version=["scraped_at", "fetch_id"],
        )

    def read(self) -> DataFrame:
        """Return one row per page."""
        return self._table.read().drop("fetch_id")

    def seed(self, snapshot: DataFrame) -> CurrentPages:
        """Seed the table from a snapshot. Its rows have a null fetch id, so fetches win timestamp ties."""
        self._table.seed(snapshot.withColumn("fetch_id", lit(None).cast("bigint")))
        return self

    def start_upserts(
        self, fetches: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a stream that upserts fetches with non-empty Markdown into the table."""
        valid_df = parse_fetches(
            fetches.filter(all_non_empty("markdown"))
        ).withColumnRenamed("fetched_at", "scraped_at")

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self._table.merge(batch_df)

        return start_stream(
            self._table.warehouse, "page_upserts", valid_df, write_batch, every
        )
