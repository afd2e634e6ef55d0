"""Catalog tables with a declared schema and append, overwrite, replace and upsert operations.

Parquet tables have no row-level delete, so every change is an append or one of Spark's dynamic
partition overwrites.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    isnull,
    lit,
    split_part,
    struct,
    xxhash64,
)

from plaintmart.operators.frames import ColumnTypes, to_ddl
from plaintmart.operators.ranking import latest_per_key
from plaintmart.session import cached, run_concurrently, configured
from plaintmart.storage.warehouse import COMPRESSION, Warehouse

# Without concurrent writers, Spark sorts each task's rows by partition, even if they all belong to the same one.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, which is never null.

    It is either one of the table's own columns or a hidden string column that ``derive`` computes from them.
    """

    column: str
    derive: Callable[[], Column] | None = None


class FileLayout(Enum):
    """How a write distributes rows across output files."""

    # Coalesce each small partition into one file and split skewed ones across tasks.
    BALANCED = auto()
    # No shuffle, for input that already comes in well-sized splits.
    AS_READ = auto()
    # No shuffle or sort, for writes whose rows all go to one partition.
    UNSORTED = auto()
    # For aggregates whose partitions are bounded by the date range. Stateful streams run without the
    # adaptive query execution that rebalancing requires.
    ONE_PER_PARTITION = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema, partitioning and file layout."""

    namespace: str
    name: str
    columns: ColumnTypes
    partitioning: Partitioning | None = None
    files: FileLayout = FileLayout.BALANCED

    @property
    def folder(self) -> str:
        """The table's path within the warehouse."""
        return f"{self.namespace}/{self.name}"

    @property
    def stored_columns(self) -> ColumnTypes:
        """The columns in catalog order, ending with the partition column."""
        columns = dict(self.columns)
        if self.partitioning:
            columns[self.partitioning.column] = columns.pop(
                self.partitioning.column, "string"
            )
        return columns


class Table:
    """A Parquet table in the warehouse. Opening it creates it if absent and preserves existing rows.

    Any access completes an interrupted replacement, so even a read may write. Jobs that run
    concurrently with the table's writer should use ``read_without_recovery`` instead.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.namespace(spec.namespace)}.{spec.name}"
        self._partition = spec.partitioning and spec.partitioning.column
        self._derive = spec.partitioning and spec.partitioning.derive
        self._schema = to_ddl(spec.stored_columns)
        self._declare()
        self._finish_replacement()

    @property
    def is_new(self) -> bool:
        """Whether no write to the table has succeeded yet."""
        return not self.warehouse.folder.read_note(f"written/{self.spec.folder}")

    def read(
        self,
        partitions: Collection[str | int] | None = None,
        with_partition: bool = False,
    ) -> DataFrame:
        """Read the whole table, or only ``partitions`` without scanning the others.

        A derived partition column is included only if ``with_partition`` is set.
        """
        self._finish_replacement()
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(col(self._partition).isin(sorted(partitions)))
        return df if with_partition else df.selectExpr(*self.spec.columns)

    def partitions(self) -> set[str]:
        """Return the partition values listed in the catalog, without reading data files."""
        self._finish_replacement()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_value(row.partition) for row in partition_rows}

    def fingerprints(self) -> dict[str, int]:
        """Return a hash of each partition's file names, which are unique per write. Files are listed but not opened."""
        if not self.partitions():
            return {}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.warehouse.path(self.spec.folder))
        partition_dir, file_name = (
            split_part("path", lit("/"), lit(part)) for part in (-2, -1)
        )
        hashes_df = files_df.groupBy(partition_dir).agg(bit_xor(xxhash64(file_name)))
        return {
            _parse_partition_value(partition): files_hash
            for partition, files_hash in hashes_df.collect()
        }

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows of a new table. Once that has succeeded, later calls are no-ops."""
        if self.is_new:
            self.overwrite(df)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, without rewriting existing ones."""
        self._finish_replacement()
        self._insert(self._shaped(df), overwrite=False)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not in the table yet, which makes the call idempotent."""
        self.append(
            df.join(self.read(), list(key), "left_anti") if self._has_files() else df
        )

    def overwrite(self, df: DataFrame, cleared: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Partitions in ``cleared`` that receive no rows are dropped. An interruption can leave partitions
        incomplete, so use ``replace`` unless a rerun can reproduce ``df``.
        """
        self._finish_replacement()
        folder = self.warehouse.folder
        old_files = {
            name: folder.any_data_file(f"{self.spec.folder}/{self._partition}={name}")
            for name in cleared
        }
        self._insert(self._shaped(df), overwrite=True)
        for name, old_file in old_files.items():
            if old_file and folder.exists(old_file):
                self._drop_partition(name)

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Replace ``partitions``, or the whole table, with ``df`` in a crash-safe way.

        ``df`` may read from this table, and must not contain rows for other partitions. It is fully
        staged, and a pending marker is written, before any existing row is removed. The next access
        to the table completes an interrupted replacement.
        """
        self._finish_replacement()
        replaced_partitions = []
        if self._partition:
            replaced_partitions = sorted(
                name
                for name in self.partitions()
                if partitions is None or name in partitions
            )
            if not replaced_partitions:
                self.overwrite(df)
                return
        with self.warehouse.folder.scratch() as staging_dir:
            self._shaped(df).write.parquet(
                self.warehouse.path(staging_dir, "rows"), compression=COMPRESSION
            )
            self._set_pending(
                {"rows": f"{staging_dir}/rows", "outgoing": replaced_partitions}
            )
            self._finish_replacement()

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        version: Sequence[str],
        tiebreakers: Sequence[str] = (),
    ) -> None:
        """Upsert into a partitioned table, keeping the row with the highest ``version`` per key. Nulls rank lowest.

        Among incoming rows with the same key and version, the one with the highest ``tiebreakers`` is kept.
        Existing rows are compared by key and version only, and only the partitions that gain
        or lose a row are rewritten. Merges may arrive in any order, and replaying one writes nothing.
        """
        latest_df = latest_per_key(self._shaped(df), key, [*version, *tiebreakers])
        if not self.partitions():
            self._insert(latest_df, overwrite=True)
            return
        stored_df = self.spark.table(self.name).select(
            *key,
            struct(*version).alias("stored_version"),
            col(self._partition).alias("stored_in"),
        )
        should_upsert = isnull("stored_version") | (
            struct(*version) > col("stored_version")
        )
        with cached(
            latest_df.join(stored_df, list(key), "left").filter(should_upsert)
        ) as upserts_df:
            partitions_df = upserts_df.select(
                explode(array(self._partition, "stored_in")).alias(self._partition)
            )
            if affected_partitions := self._partitions_of(partitions_df.dropna()):
                unchanged_df = self.read(affected_partitions).join(
                    upserts_df, list(key), "left_anti"
                )
                self.replace(
                    unchanged_df.unionByName(upserts_df.selectExpr(*self.spec.columns)),
                    affected_partitions,
                )

    def _has_files(self) -> bool:
        return not self.warehouse.folder.is_empty(self.spec.folder)

    def _declare(self) -> None:
        # Spark logs a stack trace whenever a table's directory is missing.
        self.warehouse.folder.make(self.spec.folder)
        partition_clause = (
            f"PARTITIONED BY ({self._partition})" if self._partition else ""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self._schema}) USING parquet
                OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :path""",
            {"path": self.warehouse.path(self.spec.folder)},
        )
        if self._has_files():
            if self._partition:
                self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.name)

    def _shaped(self, df: DataFrame) -> DataFrame:
        """Select the stored columns in catalog order, deriving the partition column if needed."""
        if self._derive:
            df = df.withColumn(self._partition, self._derive().cast("string"))
        return df.selectExpr(*self.spec.stored_columns)

    def _partitions_of(self, aligned_df: DataFrame) -> set[str]:
        return {
            str(value)
            for (value,) in aligned_df.select(self._partition).distinct().collect()
        }

    def _insert(self, aligned_df: DataFrame, overwrite: bool) -> None:
        if self.spec.files is FileLayout.BALANCED:
            aligned_df = (
                aligned_df.hint("rebalance", self._partition)
                if self._partition
                else aligned_df.hint("rebalance")
            )
        elif self.spec.files is FileLayout.ONE_PER_PARTITION:
            aligned_df = aligned_df.repartition(self._partition or 1)
        with configured(
            aligned_df.sparkSession,
            (
                _CONCURRENT_WRITER_SETTINGS
                if self.spec.files is FileLayout.UNSORTED
                else {}
            ),
        ):
            aligned_df.write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)
        self.warehouse.folder.remember(f"written/{self.spec.folder}", lambda: True)

    def _set_pending(self, replacement: dict | None) -> None:
        self.warehouse.folder.write_note(f"pending/{self.spec.folder}", replacement)

    def _finish_replacement(self) -> None:
        """Complete any pending replacement: copy in the staged rows and drop the partitions left empty."""
        pending = _read_pending_replacement(self.warehouse, self.spec)
        if not pending:
            return
        staged_df = self.spark.read.schema(self._schema).parquet(
            self.warehouse.path(pending["rows"])
        )
        replaced_partitions = set(pending["outgoing"])
        _, written_partitions = run_concurrently(
            self.spark,
            lambda: self._insert(staged_df, overwrite=True),
            lambda: self._partitions_of(staged_df) if replaced_partitions else set(),
        )
        for stale_partition in replaced_partitions - written_partitions:
            self._drop_partition(stale_partition)
        self._set_pending(None)

    def _drop_partition(self, value: str) -> None:
        # DROP PARTITION alone would leave the files behind for the next session to rediscover.
        partition_clause = f"PARTITION ({self._partition} = :value)"
        nulls = ", ".join(
            "NULL" for column in self.spec.columns if column != self._partition
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} {partition_clause} SELECT {nulls} WHERE false",
            {"value": value},
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}",
            {"value": value},
        )


def read_without_recovery(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read an unpartitioned table without modifying it. If a replacement is pending, return the staged rows."""
    pending = _read_pending_replacement(warehouse, spec)
    data_dir = pending["rows"] if pending else spec.folder
    return warehouse.spark.read.schema(to_ddl(spec.columns)).parquet(
        warehouse.path(data_dir)
    )


def _read_pending_replacement(warehouse: Warehouse, spec: TableSpec) -> dict | None:
    return warehouse.folder.read_note(f"pending/{spec.folder}")


def _parse_partition_value(partition_dir: str) -> str:
    return unquote(partition_dir.split("=", 1)[1])
