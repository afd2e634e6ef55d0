"""The raw complaints table, partitioned by received date."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, substring, when

from plaintmart.functions.calendar import DayRange, is_in_days
from plaintmart.functions.parsing import parse_day
from plaintmart.sources.inputs import RAW_COLUMNS, SCHEMAS
from plaintmart.storage.table import Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import Warehouse

# Length of the ISO date prefix used as the partition value for each grain.
GRAIN_PREFIX_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}

# The partition column, and its value for rows without a valid date.
PARTITION_COLUMN = "received_period"
UNDATED_PARTITION = "undated"


def received_day() -> Column:
    """Parse a raw row's received date, returning null if it is invalid."""
    return parse_day("date_received")


def received_period(grain: str) -> Column:
    """Return a raw row's received 'month' or 'day' as an ISO string, or null if its date is invalid."""
    return when(
        received_day().isNotNull(),
        substring("date_received", 1, GRAIN_PREFIX_LENGTHS[grain]),
    )


def _received_period_partitioning(grain: str, daily_from: date) -> Partitioning:
    """Partition by received month or day, with a separate partition for rows without a valid date."""

    def derive_partition_value() -> Column:
        prefix_length = when(
            col("date_received") >= daily_from.isoformat(), GRAIN_PREFIX_LENGTHS["day"]
        ).otherwise(GRAIN_PREFIX_LENGTHS[grain])
        return when(received_day().isNull(), UNDATED_PARTITION).otherwise(
            left("date_received", prefix_length)
        )

    return Partitioning(PARTITION_COLUMN, derive_partition_value)


def is_received_on(days: Collection[date]) -> Column:
    """Return a predicate that is true for raw rows received on one of ``days`` and false otherwise."""
    return is_in_days("coalesce(left(date_received, 10), '')", days)


def latest_day(raw_df: DataFrame) -> date | None:
    """Return the latest received date in ``raw_df``, ignoring invalid dates."""
    return raw_df.select(F.max(received_day())).collect()[0][0]


class RawTable:
    """Stores the 18 source string columns unmodified. Writes rewrite only the affected partitions.

    The partition layout is fixed at creation. With ``grain`` 'day', a write never rewrites a neighbouring
    day. With 'month', files stay large at modest volume. ``daily_from`` combines the two: it returns the date
    from which even a monthly table uses daily partitions, covering the range that loads will write to.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grain: str = "month",
        daily_from: Callable[[], date] = lambda: date.max,
    ):
        if grain not in GRAIN_PREFIX_LENGTHS:
            raise ValueError(
                f"The grain is one of {', '.join(GRAIN_PREFIX_LENGTHS)}, not {grain!r}."
            )
        metadata_store = warehouse.folder
        # An existing table partitioned only by its grain keeps that layout.
        has_existing_layout = metadata_store.read_note("raw_grain") is not None
        daily_from_iso = metadata_store.remember(
            "raw_daily_from",
            lambda: str(date.max if has_existing_layout else daily_from()),
        )
        self._daily_from = date.fromisoformat(daily_from_iso)
        self.grain: str = metadata_store.remember("raw_grain", lambda: grain)
        partitioning = _received_period_partitioning(self.grain, self._daily_from)
        self._table = Table(
            warehouse,
            TableSpec("raw", "complaints", SCHEMAS["raw_complaints"], partitioning),
        )
        self.warehouse = warehouse
        self.name = self._table.name

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.read()

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows received on the given days."""
        return self._table.read(self._periods(days)).filter(is_received_on(days))

    def outside(self, window: DayRange) -> DataFrame:
        """Read the rows received outside ``window`` or without a valid date. Partitions inside it are pruned."""
        start_partition = self.period_of(window.first)
        end_partition = self.period_of(window.last)
        partitions = {
            partition
            for partition in self._table.partitions()
            if not start_partition < partition < end_partition
        }
        return self._table.read(partitions).filter(
            ~window.covers(received_day()).eqNullSafe(True)
        )

    def period_of(self, day: date) -> str:
        """Return the partition value for ``day``."""
        return day.isoformat()[
            : GRAIN_PREFIX_LENGTHS["day" if day >= self._daily_from else self.grain]
        ]

    def of_periods(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, including ``PARTITION_COLUMN``."""
        return self._table.read(partitions, with_partition=True)

    def fingerprints(self) -> dict[str, int]:
        """Return a fingerprint per partition that changes on every write to it."""
        return self._table.fingerprints()

    def latest_day(self) -> date | None:
        """Return the latest valid received date, read from the newest non-empty partition."""
        for partition in sorted(
            self._table.partitions() - {UNDATED_PARTITION}, reverse=True
        ):
            if day := latest_day(self._table.read([partition])):
                return day
        return None

    def seed(self, df: DataFrame) -> RawTable:
        """Seed the table from existing raw data. Subsequent calls are no-ops."""
        self._table.seed(df)
        return self

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. An empty batch writes no file."""
        self._table.append(df)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite ``days`` with the rows of ``df`` received on those days. Retry the call if it is interrupted.

        If the days share no partition with other days, no existing rows are read and new rows are written once.
        """
        partitions = self._periods(days)
        is_replaced = is_received_on(days)
        if not partitions:
            return
        incoming_df = df.filter(is_replaced).selectExpr(*RAW_COLUMNS)
        existing_partitions = partitions & self._table.partitions()
        if existing_partitions <= {day.isoformat() for day in days}:
            self._table.overwrite(incoming_df, cleared=existing_partitions)
        else:
            self._table.replace(
                self._table.read(existing_partitions)
                .filter(~is_replaced)
                .union(incoming_df),
                partitions,
            )

    def delete(self, window: DayRange) -> None:
        """Delete the rows received in ``window``. Rows without a valid date are always retained."""
        start_partition = self.period_of(window.first)
        end_partition = self.period_of(window.last)
        partitions = {
            partition
            for partition in self._table.partitions() - {UNDATED_PARTITION}
            if start_partition <= partition <= end_partition
        }
        if window.length and partitions:
            # Only the two boundary partitions can contain rows to retain, so skip reading the rest.
            retained_df = self._table.read({start_partition, end_partition}).filter(
                ~window.covers(received_day())
            )
            self._table.replace(retained_df, partitions)

    def _periods(self, days: Collection[date]) -> set[str]:
        return {self.period_of(day) for day in days}
