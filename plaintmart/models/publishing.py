"""Blue-green publishing of the mart, so readers always see one complete build.

The six tables exist in both a blue and a green namespace. A build overwrites the inactive namespace and
goes live with a single metadata write, so an interrupted build leaves the previous one live.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from plaintmart.models.mart import FACT, FACT_SCHEMA, FACT_YEAR, TABLE_KEYS, Mart
from plaintmart.operators.frames import ColumnTypes, to_ddl
from plaintmart.operators.lookups import Lookup
from plaintmart.session import run_concurrently
from plaintmart.storage.table import Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import COMPRESSION, Warehouse

# Divisor that converts a date key to a fact table partition value, for each partition grain.
FACT_GRAIN_DIVISORS = {"year": 10_000, "month": 100}

# Sentinel for a null date key, also used as the partition value for those facts.
UNDATED_PERIOD = 0

_NAMESPACES = ("mart_blue", "mart_green")


@dataclass(frozen=True)
class _Build:
    number: int
    namespace: str
    dimension_bytes: dict[str, int]
    grain: str = "year"

    @property
    def period(self) -> str:
        return f"received_{self.grain}"

    @property
    def fact_columns(self) -> ColumnTypes:
        return {**FACT_SCHEMA, self.period: "int"}

    def with_period(self, fact_df: DataFrame) -> DataFrame:
        partition_expr = f"int(coalesce(date_key div {FACT_GRAIN_DIVISORS[self.grain]}, {UNDATED_PERIOD})) AS {self.period}"
        return fact_df.selectExpr(*FACT_SCHEMA, partition_expr)

    def with_year(self, stored_fact_df: DataFrame) -> DataFrame:
        year_expr = f"int(nullif({self.period}, {UNDATED_PERIOD}) div {10_000 // FACT_GRAIN_DIVISORS[self.grain]}) AS {FACT_YEAR}"
        return stored_fact_df.selectExpr(*FACT_SCHEMA, year_expr)


class LiveBuild:
    """Handle to the live build, for readers and for the single writer that updates it in place."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._build = _find_live_build(warehouse)
        if self._build is None:
            raise LookupError(f"No mart has been published in {warehouse.path()}.")
        self._sizes_note, self._update_note = (
            f"builds/{self._build.number}/{name}" for name in ("sizes", "update")
        )

    def open(self) -> Mart:
        """Load the build's tables in their current state."""
        build = self._build
        load_table = partial(self._warehouse.load, self._build.namespace)
        sizes = (
            self._warehouse.folder.read_note(self._sizes_note) or build.dimension_bytes
        )
        dimensions = {
            name: Lookup(load_table(name), size_bytes)
            for name, size_bytes in sizes.items()
        }
        return Mart(
            dimensions, build.with_year(load_table(FACT, to_ddl(build.fact_columns)))
        )

    def begin_update(self, capture_state: Callable[[], Any]) -> Any:
        """Persist and return the result of ``capture_state``, or return the state saved by an unfinished update."""
        return self._warehouse.folder.remember(self._update_note, capture_state)

    def end_update(self) -> None:
        """Clear the saved update state so the next update starts from the build's current state."""
        self._warehouse.folder.write_note(self._update_note, None)

    def add_members(self, dimension: str, members_df: DataFrame) -> None:
        """Append rows to a dimension."""
        warehouse = self._warehouse
        namespace = self._build.namespace
        members_df.hint("rebalance").write.parquet(
            warehouse.path(namespace, dimension), "append", compression=COMPRESSION
        )
        warehouse.refresh(namespace, dimension)

    def note_sizes(self, dimension_bytes: Mapping[str, int]) -> None:
        """Persist the dimension sizes that determine whether joins are broadcast."""
        sizes = {name: dimension_bytes[name] for name in self._build.dimension_bytes}
        self._warehouse.folder.write_note(self._sizes_note, sizes)

    def replace_facts(self, date_keys: Collection[int], fact_df: DataFrame) -> None:
        """Replace the fact rows for ``date_keys`` with ``fact_df``. ``UNDATED_PERIOD`` matches a null date key."""
        table = self._fact_table()
        if partitions := {
            key // FACT_GRAIN_DIVISORS[self._build.grain] for key in date_keys
        }:
            retain_predicate = f"coalesce(date_key, {UNDATED_PERIOD}) NOT IN ({', '.join(map(str, sorted(date_keys)))})"
            retained_df = table.read(partitions).filter(retain_predicate)
            table.replace(
                retained_df.union(self._build.with_period(fact_df)),
                {str(partition) for partition in partitions},
            )

    def settle(self) -> None:
        """Complete any interrupted fact replacement so it can never be applied to a later build."""
        if self._warehouse.folder.read_note(self._update_note):
            self._fact_table()

    def _fact_table(self) -> Table:
        build, warehouse = self._build, self._warehouse
        # A build registers its tables for full overwrites. Re-registering a table leaves its data files intact.
        warehouse.spark.sql(
            f"DROP TABLE IF EXISTS {warehouse.namespace(build.namespace)}.{FACT}"
        )
        return Table(
            warehouse,
            TableSpec(
                build.namespace, FACT, build.fact_columns, Partitioning(build.period)
            ),
        )


def store_mart(warehouse: Warehouse, mart: Mart, grain: str = "year") -> Mart:
    """Write the five dimensions, then the fact table, publish them as the live build and return the stored mart.

    The fact table is partitioned by 'year', or by 'month' for a mart that will be updated in place. For SQL
    clients, the views in the ``mart`` namespace point to the live tables.
    """
    if grain not in FACT_GRAIN_DIVISORS:
        raise ValueError(
            f"The grain is one of {', '.join(FACT_GRAIN_DIVISORS)}, not {grain!r}."
        )
    if live_build := _find_live_build(warehouse):
        LiveBuild(warehouse).settle()
    build = _Build(
        number=live_build.number + 1 if live_build else 1,
        namespace=next(
            name
            for name in _NAMESPACES
            if not live_build or name != live_build.namespace
        ),
        dimension_bytes={
            name: lookup.size_bytes for name, lookup in mart.dimensions.items()
        },
        grain=grain,
    )

    def save_dimension(name: str) -> tuple[str, Lookup]:
        dimension_df = warehouse.save(build.namespace, name, mart.dimensions[name].rows)
        return name, Lookup(dimension_df, build.dimension_bytes[name])

    dimensions = dict(
        run_concurrently(
            warehouse.spark,
            *(partial(save_dimension, name) for name in mart.dimensions),
        )
    )
    # Each input split of the raw table spans few fact partitions, so output files are large without a shuffle.
    fact_df = warehouse.save(
        build.namespace, FACT, build.with_period(mart.fact), partition_by=build.period
    )

    warehouse.folder.write_note(f"builds/{build.namespace}", asdict(build))
    for name in TABLE_KEYS:
        columns = ", ".join(FACT_SCHEMA) if name == FACT else "*"
        warehouse.publish_view(
            "mart",
            name,
            f"SELECT {columns} FROM {warehouse.namespace(build.namespace)}.{name}",
        )
    return Mart(dimensions, build.with_year(fact_df))


def is_published(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has a live build."""
    return _find_live_build(warehouse) is not None


def open_mart(warehouse: Warehouse) -> Mart:
    """Open the live build. It remains readable during the next build and is overwritten by the one after."""
    return LiveBuild(warehouse).open()


def get_or_create_mart(
    warehouse: Warehouse, mart_factory: Callable[[], Mart], grain: str = "year"
) -> Mart:
    """Return the live build. If there is none, call ``mart_factory`` and publish the result."""
    return (
        open_mart(warehouse)
        if is_published(warehouse)
        else store_mart(warehouse, mart_factory(), grain)
    )


def run_sql(
    mart: Mart, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the six tables by unqualified name. ``:name`` parameters are bound, never interpolated."""
    for name, df in mart.tables.items():
        df.createOrReplaceTempView(name)
    return mart.fact.sparkSession.sql(query, args=dict(parameters or {}))


def _find_live_build(warehouse: Warehouse) -> _Build | None:
    manifests = (
        warehouse.folder.read_note(f"builds/{namespace}") for namespace in _NAMESPACES
    )
    return max(
        (_Build(**manifest) for manifest in manifests if manifest),
        key=lambda build: build.number,
        default=None,
    )
