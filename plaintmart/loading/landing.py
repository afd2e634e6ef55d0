"""The landing zone for fetched API responses, partitioned by request day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plaintmart.sources.inputs import SCHEMAS
from plaintmart.storage.table import Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import Warehouse

LANDED_EXPORTS = TableSpec(
    "landing", "api_exports", SCHEMAS["api_exports"], Partitioning("request_day")
)


class LandingZone:
    """Stores export files with their bodies and run metadata, in one partition per request day."""

    def __init__(self, warehouse: Warehouse):
        self._table = Table(warehouse, LANDED_EXPORTS)

    def land(self, exports: DataFrame) -> None:
        """Append the exports, skipping files whose ``file_id`` is already stored."""
        self._table.append_new(exports, ["file_id"])

    def read(self) -> DataFrame:
        """Read the landed files. Filtering on ``request_day`` prunes other partitions without listing them."""
        return self._table.read()
