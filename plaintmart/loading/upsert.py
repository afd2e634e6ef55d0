"""A table with one current row per complaint, maintained by upserting fetched records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plaintmart.functions.parsing import parse_id
from plaintmart.loading.quarantine import validate_and_quarantine_files
from plaintmart.models.staging import has_usable_id
from plaintmart.operators.frames import count_by
from plaintmart.operators.lookups import split_by_bloom_filter
from plaintmart.operators.ranking import latest_per_key
from plaintmart.session import checkpoint, run_concurrently
from plaintmart.sources.exports import BAD_ID, read_hits
from plaintmart.sources.inputs import RAW_COLUMNS, SCHEMAS
from plaintmart.storage.keyed import KeyedTable
from plaintmart.storage.warehouse import Warehouse

# Lineage columns. They are null for baseline rows that were never updated, so any hit takes precedence.
_LINEAGE_SCHEMA = {"run_at": "timestamp_ntz", "file_id": "bigint", "hit_index": "int"}
_MERGE_KEY = "complaint_id"
_TABLE_SCHEMA = {
    **SCHEMAS["raw_complaints"],
    _MERGE_KEY: "bigint",
    "action": "string",
    **_LINEAGE_SCHEMA,
}


class CurrentComplaints:
    """Complaints keyed by parsed id. No id is ever deleted.

    ``action`` describes each row relative to the table's baseline: 'kept', 'updated' or 'inserted'.
    Rows store their lineage, so merges are idempotent and order-independent.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = KeyedTable(
            warehouse,
            "current_complaints",
            _TABLE_SCHEMA,
            _MERGE_KEY,
            version=list(_LINEAGE_SCHEMA),
        )

    def read(self) -> DataFrame:
        """Return the current row for each complaint, with its ``action``."""
        return self._table.read().drop(*_LINEAGE_SCHEMA)

    def seed(self, raw_df: DataFrame) -> CurrentComplaints:
        """Seed a new table with its baseline, deduplicating by id and keeping the row that sorts highest.

        Duplicate and invalid ids are detected from the id column alone. Only rows that may have such an id
        are split off and sorted; all other rows skip deduplication.
        """
        if self._table.is_new:
            parsed_df = raw_df.withColumn("parsed_id", parse_id(_MERGE_KEY))
            duplicate_or_invalid_ids = (
                count_by(parsed_df, "parsed_id", name="rows")
                .filter("rows > 1 OR parsed_id IS NULL")
                .drop("rows")
            )
            candidates_df, unique_df = split_by_bloom_filter(
                parsed_df, checkpoint(duplicate_or_invalid_ids), "parsed_id"
            )
            raw_candidates_df = checkpoint(candidates_df.drop("parsed_id"))
            invalid_id_df = raw_candidates_df.filter(~has_usable_id())
            self._warehouse.save(
                "quarantine", "unkeyed_complaints", invalid_id_df.hint("rebalance")
            )

            deduplicated_df = latest_per_key(
                _parse_valid_ids(raw_candidates_df), [_MERGE_KEY], RAW_COLUMNS[1:]
            )
            baseline_df = (
                unique_df.withColumn(_MERGE_KEY, col("parsed_id"))
                .drop("parsed_id")
                .union(deduplicated_df)
            )
            null_lineage = {
                name: lit(None).cast(data_type)
                for name, data_type in _LINEAGE_SCHEMA.items()
            }
            self._table.seed(
                baseline_df.withColumns({"action": lit("kept"), **null_lineage})
            )
        return self

    def merge(self, exports: DataFrame) -> None:
        """Upsert the hits from all valid files. Invalid files and rows without a valid id are quarantined."""
        baseline_ids = (
            self._table.versions()
            .filter("action != 'inserted'")
            .select(_MERGE_KEY)
            .distinct()
        )
        latest_hits = latest_per_key(
            _parse_valid_ids(read_hits(exports)), [_MERGE_KEY], list(_LINEAGE_SCHEMA)
        )
        upserts_df = latest_hits.join(
            baseline_ids.withColumn("action", lit("updated")), _MERGE_KEY, "left"
        ).fillna("inserted", "action")
        run_concurrently(
            self._warehouse.spark,
            lambda: validate_and_quarantine_files(self._warehouse, exports, BAD_ID),
            lambda: self._table.merge(upserts_df),
        )


def _parse_valid_ids(df: DataFrame) -> DataFrame:
    return df.filter(has_usable_id()).withColumn(
        "complaint_id", parse_id("complaint_id")
    )
