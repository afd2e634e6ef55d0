"""The scheduled refresh job: load landed exports, publish the mart and run data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from plaintmart.functions.calendar import calendar_until, day_literal
from plaintmart.loading.raw_table import RawTable
from plaintmart.loading.reload import LoadResult, load_complaints
from plaintmart.models.mart import build_mart
from plaintmart.models.publishing import open_mart, store_mart
from plaintmart.models.staging import STAGED, publish_staging_views
from plaintmart.operators.frames import fill_grid, create_dataframe
from plaintmart.quality.checks import RESULT_COLUMNS, CheckResults, Models
from plaintmart.quality.suite import run_suite
from plaintmart.storage.table import Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import Warehouse

CHECK_RESULTS = TableSpec(
    "audit", "check_results", {**RESULT_COLUMNS, "as_of": "date"}, Partitioning("as_of")
)

_STATUS_COUNTS = {
    "checks_passed": "pass",
    "checks_warned": "warn",
    "checks_failed": "error",
}


@dataclass(frozen=True)
class RefreshResult:
    """The load result, published relations and check results of a refresh run."""

    load: LoadResult
    relations: Models
    checks: CheckResults

    def summary(self) -> DataFrame:
        """Return one row per relation with its row count, check counts by status and the overall run status."""
        spark = self.checks.rows.sparkSession
        row_counts = create_dataframe(
            spark,
            {"relation": "string", "row_count": "bigint"},
            self.checks.row_counts.items(),
        )
        status_counts = self.checks.rows.groupBy(col("model").alias("relation")).agg(
            *(
                count_if(col("status") == status).cast("int").alias(name)
                for name, status in _STATUS_COUNTS.items()
            )
        )
        return fill_grid(status_counts, row_counts, ["relation"]).withColumn(
            "run_ok", lit(self.checks.ok)
        )


def refresh(raw: RawTable, exports: DataFrame, as_of: date) -> RefreshResult:
    """Load the exports, build the models and run the checks. If a step raises, later steps do not run.

    Every step is idempotent, so a failed job can be rerun for the same date.
    Checks run after publishing and do not roll back the tables. Call
    ``RefreshResult.checks.raise_on_error()`` to fail the job on a check error.
    """
    load_result = load_complaints(raw, exports, as_of)
    models = publish_models(raw, as_of)
    return RefreshResult(
        load_result, models, check_models(raw.warehouse, models, as_of)
    )


def publish_models(raw: RawTable, as_of: date, fact_grain: str = "year") -> Models:
    """Publish both views and a new build of the mart. Return them by name, along with the raw table."""
    sources = _read_mart_sources(raw)
    mart = store_mart(
        raw.warehouse, build_mart(sources[STAGED], calendar_until(as_of)), fact_grain
    )
    return {**sources, **mart.tables}


def read_live_models(raw: RawTable) -> Models:
    """Read the models last returned by ``publish_models``, so checks can run without a rebuild."""
    return {**_read_mart_sources(raw), **open_mart(raw.warehouse).tables}


def check_models(warehouse: Warehouse, models: Models, as_of: date) -> CheckResults:
    """Run the check suite and store the results and overall status for the as-of date."""
    results = run_suite(models)
    Table(warehouse, CHECK_RESULTS).overwrite(
        results.rows.withColumn("as_of", day_literal(as_of))
    )
    warehouse.folder.write_note(
        f"verdicts/{as_of}", {"run_ok": results.ok, "errors": results.errors}
    )
    return results


def _read_mart_sources(raw: RawTable) -> dict[str, DataFrame]:
    views = publish_staging_views(raw.warehouse, raw.name)
    return {
        "raw_complaints": raw.read(),
        **{model: raw.warehouse.spark.table(name) for model, name in views.items()},
    }
