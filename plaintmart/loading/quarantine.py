"""Quarantine tables for invalid files and rejected hits, so that loads never drop data silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plaintmart.session import checkpoint, run_concurrently
from plaintmart.sources.exports import (
    FILE_COLUMNS,
    HitRejectionRule,
    is_valid_file,
    validate_files,
    read_hits,
)
from plaintmart.sources.inputs import SCHEMAS
from plaintmart.storage.table import Table, TableSpec
from plaintmart.storage.warehouse import Warehouse

_LINEAGE_SCHEMA = {
    "file_id": "bigint",
    "hit_index": "int",
    "run_at": "timestamp_ntz",
    "request_day": "date",
}

BAD_FILES = TableSpec(
    "quarantine", "export_files", {**SCHEMAS["api_exports"], "status": "string"}
)
REJECTED_HITS = TableSpec(
    "quarantine",
    "export_hits",
    {**_LINEAGE_SCHEMA, **SCHEMAS["raw_complaints"], "reason": "string"},
)


def validate_and_quarantine_files(
    warehouse: Warehouse,
    exports: DataFrame,
    rejection_rule: HitRejectionRule | None = None,
) -> DataFrame:
    """Validate the export files once, ``quarantine`` invalid data and return the validation results."""
    validated_files = checkpoint(validate_files(exports, rejection_rule))
    quarantine(warehouse, validated_files, rejection_rule)
    return validated_files


def quarantine(
    warehouse: Warehouse,
    validated_files: DataFrame,
    rejection_rule: HitRejectionRule | None = None,
) -> None:
    """Quarantine invalid files, and hits that match the ``rejection_rule`` the files were validated with.

    Files go to ``BAD_FILES`` with their body and status, and hits to ``REJECTED_HITS`` with the rejection reason.
    Writes are idempotent: each file or hit is stored only once.
    """
    writes = [
        lambda: Table(warehouse, BAD_FILES).append_new(
            validated_files.filter(~is_valid_file()), ["file_id"]
        )
    ]
    if rejection_rule:
        writes.append(
            lambda: _quarantine_hits(warehouse, validated_files, rejection_rule)
        )
    run_concurrently(warehouse.spark, *writes)


def _quarantine_hits(
    warehouse: Warehouse, validated_files: DataFrame, rejection_rule: HitRejectionRule
) -> None:
    hits = read_hits(
        validated_files.filter("faulty_hits > 0").selectExpr(*FILE_COLUMNS, "body")
    )
    rejected_hits = hits.filter(rejection_rule.in_hit()).withColumn(
        "reason", lit(rejection_rule.reason)
    )
    Table(warehouse, REJECTED_HITS).append_new(
        rejected_hits, ["file_id", "hit_index", "reason"]
    )
