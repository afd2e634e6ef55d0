"""Merge-on-read tables with one current row per key, where upsert cost scales with the incoming rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from plaintmart.operators.frames import ColumnTypes, count_by
from plaintmart.operators.lookups import split_by_bloom_filter
from plaintmart.operators.ranking import latest_per_key
from plaintmart.storage.table import FileLayout, Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import Warehouse

# Compare layer sizes every N merges, and compact once the changes exceed this fraction of the base.
COMPACTION_CHECK_INTERVAL = 16
COMPACTION_THRESHOLD = 0.25

_BASE, _CHANGES = "base", "changes"


class KeyedTable:
    """A table that exposes the row with the highest ``version`` for each ``key``. Nulls rank lowest.

    Keys are spread across all files, so an in-place merge would rewrite the table. Instead, merges append to a
    changes layer, which readers combine with a base layer of one row per key. Compaction is deferred until the
    changes are a sizable fraction of the base, which keeps its amortized cost per merged row constant.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: ColumnTypes,
        key: str,
        version: Sequence[str],
    ):
        spec = TableSpec(
            "raw",
            name,
            {**columns, "layer": "string"},
            Partitioning("layer"),
            FileLayout.UNSORTED,
        )
        self.warehouse = warehouse
        self._table = Table(warehouse, spec)
        self._columns = list(columns)
        self._key = key
        self._version = list(version)
        self._merges_note = f"merges/{spec.folder}"

    @property
    def is_new(self) -> bool:
        """Whether no write to the table has succeeded yet."""
        return self._table.is_new

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table's base layer from ``df``, whose keys must be unique. Later calls are no-ops."""
        self._table.seed(df.withColumn("layer", lit(_BASE)))

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return self._table.read().drop("layer")

    def read(self) -> DataFrame:
        """Return the current rows. Only the changes and the base rows they may replace are shuffled and sorted."""
        changes_df = self._table.read([_CHANGES])
        version = struct(*self._version)
        candidates_df, unchanged_df = split_by_bloom_filter(
            self._table.read([_BASE]), changes_df, self._key
        )
        latest_changes_df = latest_per_key(changes_df, [self._key], self._version)

        def join_other_version(df: DataFrame, other_df: DataFrame) -> DataFrame:
            return df.join(
                other_df.select(self._key, version.alias("rival")).hint("merge"),
                self._key,
                "left",
            )

        retained_df = join_other_version(candidates_df, latest_changes_df).filter(
            isnull("rival") | (version >= col("rival"))
        )
        upserts_df = join_other_version(latest_changes_df, candidates_df).filter(
            isnull("rival") | (version > col("rival"))
        )
        return (
            retained_df.unionByName(upserts_df)
            .drop("rival")
            .unionByName(unchanged_df)
            .selectExpr(*self._columns)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``. Merges may arrive in any order, and replaying one leaves the current rows unchanged."""
        self._table.append(
            latest_per_key(df, [self._key], self._version).withColumn(
                "layer", lit(_CHANGES)
            )
        )
        merge_count = (self.warehouse.folder.read_note(self._merges_note) or 0) + 1
        self.warehouse.folder.write_note(self._merges_note, merge_count)
        if merge_count % COMPACTION_CHECK_INTERVAL == 0:
            row_counts = dict(count_by(self._table.read(), "layer").collect())
            if row_counts.get(_CHANGES, 0) > COMPACTION_THRESHOLD * row_counts.get(
                _BASE, 0
            ):
                self.compact()

    def compact(self) -> None:
        """Merge the changes layer into the base layer."""
        self._table.replace(self.read().withColumn("layer", lit(_BASE)))
