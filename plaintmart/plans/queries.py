"""Named queries over a data directory for the daily refresh and its effects on views and surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from plaintmart.dashboard.queries import LENDING_AND_CARDS
from plaintmart.dashboard.rollup import query_rollup_panels, update_rollup
from plaintmart.dashboard.selection import Selection
from plaintmart.defaults import AS_OF
from plaintmart.functions.calendar import calendar_until
from plaintmart.loading.raw_table import RawTable
from plaintmart.loading.reload import (
    load_complaints,
    preview_load,
    get_or_create_raw_table,
)
from plaintmart.models.dimensions import (
    DIMENSION_KEYS,
    build_all_dimensions,
    build_member_dimensions,
)
from plaintmart.models.drift import detect_key_drift
from plaintmart.models.mart import build_mart
from plaintmart.models.publishing import get_or_create_mart
from plaintmart.models.queries import stg_complaints
from plaintmart.models.staging import publish_staging_views, stage
from plaintmart.models.updating import update_mart
from plaintmart.operators.frames import union_all
from plaintmart.operators.lookups import Lookup
from plaintmart.plans.refresh import refresh
from plaintmart.quality.failures import find_orphan_rows
from plaintmart.session import checkpoint, run_concurrently
from plaintmart.sources.exports import read_hits
from plaintmart.sources.inputs import read_input
from plaintmart.storage.warehouse import Warehouse


def _open_raw_table(
    spark: SparkSession, data_dir: str, location: str | None, grain: str = "month"
) -> RawTable:
    return get_or_create_raw_table(
        Warehouse(spark, location), read_input(spark, data_dir, "raw_complaints"), grain
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    location: str | None = None,
    strict: bool = False,
    grain: str = "month",
) -> DataFrame:
    """Run the scheduled job: load the exports, rebuild the models and run the checks.

    Returns one row per relation with its row count, check counts by status and ``run_ok``. A new warehouse is
    seeded from the raw table in ``data_dir``. Check errors are logged and recorded in the warehouse; with ``strict``
    they also raise ``ChecksFailedError`` with the summary attached. The new tables are published either way.
    """
    raw = _open_raw_table(spark, data_dir, location, grain)
    result = refresh(raw, read_input(spark, data_dir, "api_exports"), as_of)
    if strict:
        result.checks.raise_on_error(result.summary())
    return result.summary()


def incremental_mart(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, location: str | None = None
) -> DataFrame:
    """Load the exports, update the published mart incrementally and return the stored fact table.

    Existing dimension members keep their surrogate keys; new keys continue from the current maximum.
    If the warehouse has no mart, one is published first.
    """
    raw = _open_raw_table(spark, data_dir, location)
    get_or_create_mart(
        raw.warehouse,
        lambda: build_mart(stage(raw.read()), calendar_until(as_of)),
        grain="month",
    )
    load_result = load_complaints(
        raw, read_input(spark, data_dir, "api_exports"), as_of
    )
    return update_mart(raw, load_result.days_replaced, as_of).fact


def dashboard_after_load(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = LENDING_AND_CARDS,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Load the exports and query all dashboard panels from a rollup, without rebuilding the mart.

    The result matches what ``dashboard_refresh`` would return after the load. The rollup is also updated
    before the load, so the second update only aggregates the reloaded days.
    """
    raw = _open_raw_table(spark, data_dir, location)
    update_rollup(raw, as_of)
    load_complaints(raw, read_input(spark, data_dir, "api_exports"), as_of)
    update_rollup(raw, as_of)
    return query_rollup_panels(raw.warehouse, selection)


def publish_views(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the staging and enriched models as views that reflect raw table changes without a rebuild.

    Returns one row of metrics per view and ``phase``: before and after appending all fetched hits to the table.
    """
    raw = _open_raw_table(spark, data_dir, location)
    views = publish_staging_views(raw.warehouse, raw.name)
    metrics = [
        count("*").alias("row_count"),
        count_distinct("complaint_id").alias("distinct_ids"),
        F.max("date_received").alias("latest_date"),
    ]

    def compute_metrics(phase: str) -> DataFrame:
        return union_all(
            spark.table(name).select(
                lit(model).alias("view_name"), lit(phase).alias("phase"), *metrics
            )
            for model, name in views.items()
        )

    metrics_before = checkpoint(compute_metrics("before"))
    raw.append(read_hits(read_input(spark, data_dir, "api_exports")))
    return metrics_before.union(compute_metrics("after"))


def _staged_after_load(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    raw = read_input(spark, data_dir, "raw_complaints")
    exports = read_input(spark, data_dir, "api_exports")
    return stage(preview_load(raw, exports, as_of))


def surrogate_key_drift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each dimension member's surrogate key before and after the next load.

    A new member shifts the keys of all later members. ``change`` is 'added', 'removed', 'same' or 'renumbered'.
    """
    old_dimensions, new_dimensions = run_concurrently(
        spark,
        lambda: build_member_dimensions(stg_complaints(spark, data_dir)),
        lambda: build_member_dimensions(_staged_after_load(spark, data_dir, as_of)),
    )
    return detect_key_drift(old_dimensions, new_dimensions)


def check_relationships(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find foreign keys in the next load's fact table that are missing from the previous build's dimensions.

    These references break when a reader mixes two builds. Returns one row per fact row and orphaned key.
    """

    def build_previous_dimensions() -> dict[str, Lookup]:
        staged = stg_complaints(spark, data_dir)
        [(max_date_received,)] = staged.select(F.max("date_received")).collect()
        return build_all_dimensions(
            staged, calendar_until(max_date_received or date.min)
        )

    dimensions, mart = run_concurrently(
        spark,
        build_previous_dimensions,
        lambda: build_mart(
            _staged_after_load(spark, data_dir, as_of), calendar_until(as_of)
        ),
    )
    return find_orphan_rows(
        mart.fact,
        {DIMENSION_KEYS[name]: dim for name, dim in dimensions.items()},
        "complaint_id",
    )
