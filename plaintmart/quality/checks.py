"""Four kinds of data quality check, and a runner that counts their failures in batches."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from plaintmart.operators.frames import count_by, create_dataframe, union_all
from plaintmart.session import run_concurrently

logger = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

RESULT_COLUMNS = {
    "model": "string",
    "column_name": "string",
    "check_name": "string",
    "severity": "string",
    "failures": "bigint",
    "status": "string",
}


class ChecksFailedError(RuntimeError):
    """Raised when a check with severity 'error' fails. ``report`` holds the rows the job would have returned."""

    def __init__(self, errors: Sequence[str], report: DataFrame):
        super().__init__(f"Data checks failed: {', '.join(errors)}")
        self.report = report


class Kind(StrEnum):
    """The constraint type of a check. All but ``NOT_NULL`` ignore nulls; empty strings never count as null."""

    NOT_NULL = "not_null"
    UNIQUE = "unique"
    ACCEPTED_VALUES = "accepted_values"
    RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    """A constraint on a single column. With ``severity`` 'warn', a failure does not fail the run.

    ``accepted`` lists the allowed values. ``parent`` names the referenced model, whose column of the
    same name must contain every value.
    """

    model: str
    column: str
    kind: Kind
    severity: str = "error"
    accepted: tuple[str, ...] = ()
    parent: str | None = None

    def __str__(self) -> str:
        return f"{self.kind}({self.model}.{self.column})"

    def is_suspect(self) -> Column:
        """Return a predicate matching rows that fail the check, or that could fail it depending on other rows."""
        if self.kind is Kind.NOT_NULL:
            return isnull(self.column)
        if self.kind is Kind.ACCEPTED_VALUES:
            return ~col(self.column).isin(*self.accepted)
        return isnotnull(self.column)


@dataclass(frozen=True)
class CheckResults:
    """One ``RESULT_COLUMNS`` row per check, the names of checks with status 'error', and each model's row count."""

    rows: DataFrame
    errors: tuple[str, ...]
    row_counts: Mapping[str, int]

    @property
    def ok(self) -> bool:
        """Whether the run had no check errors. Warnings are ignored."""
        return not self.errors

    def raise_on_error(self, report: DataFrame | None = None) -> None:
        """Raise on any check error so the scheduler sees a failed job. Attaches ``report``, defaulting to ``rows``."""
        if self.errors:
            raise ChecksFailedError(
                self.errors, self.rows if report is None else report
            )


def group_checks_by_scan(
    models: Models, checks: Iterable[Check], same_rows: Collection[str] = ()
) -> dict[str, list[Check]]:
    """Group checks by the model that is scanned to evaluate them.

    Models in ``same_rows`` differ only in their columns, so their checks share a single scan of the first
    such model that has all the required columns.
    """
    checks = list(checks)
    required_columns = {check.column for check in checks if check.model in same_rows}
    shared_model = next(
        (
            name
            for name in same_rows
            if name in models and required_columns <= set(models[name].columns)
        ),
        None,
    )
    checks_by_scan: dict[str, list[Check]] = {}
    for check in checks:
        checks_by_scan.setdefault(
            shared_model if shared_model and check.model in same_rows else check.model,
            [],
        ).append(check)
    return checks_by_scan


def run_checks(
    models: Models, checks: Sequence[Check], same_rows: Collection[str] = ()
) -> CheckResults:
    """Run every check without stopping on failures, and count each model's rows.

    ``failures`` counts rows for not-null and relationship checks, and distinct values for the others. Three
    aggregations run concurrently: row-level violations, duplicate values and orphaned foreign keys.
    Values keep their data types, and each scan reads only the columns its checks need.
    """

    def plan_scans(*kinds: Kind) -> dict[str, list[Check]]:
        return group_checks_by_scan(
            models, (check for check in checks if check.kind in kinds), same_rows
        )

    row_level_scans = plan_scans(Kind.NOT_NULL, Kind.ACCEPTED_VALUES)
    shared_model = next((name for name in row_level_scans if name in same_rows), None)
    scan_by_model = {
        name: shared_model if shared_model and name in same_rows else name
        for name in models
    }
    spark = next(iter(models.values())).sparkSession
    batch_counts = run_concurrently(
        spark,
        partial(
            _count_rows_and_violations,
            models,
            {name: [] for name in scan_by_model.values()} | row_level_scans,
        ),
        partial(_count_duplicates, models, plan_scans(Kind.UNIQUE)),
        partial(_count_orphans, models, plan_scans(Kind.RELATIONSHIPS)),
    )
    counts = {key: count for batch in batch_counts for key, count in batch.items()}

    rows, errors = [], []
    for check in checks:
        failures = counts.get(check, 0)
        status = check.severity if failures else "pass"
        rows.append(
            (
                check.model,
                check.column,
                check.kind.value,
                check.severity,
                failures,
                status,
            )
        )
        if failures:
            logger.log(
                logging.ERROR if status == "error" else logging.WARNING,
                "%s: %d failures",
                check,
                failures,
            )
        if status == "error":
            errors.append(str(check))
    row_counts = {name: counts[scan] for name, scan in scan_by_model.items()}
    return CheckResults(
        create_dataframe(spark, RESULT_COLUMNS, rows), tuple(errors), row_counts
    )


def _count_rows_and_violations(
    models: Models, scans: Mapping[str, Sequence[Check]]
) -> dict[Check | str, int]:
    """Return row counts keyed by model name, and counts of nulls or distinct unaccepted values keyed by check."""
    checks_by_kind = {
        kind: {
            name: [check for check in checks if check.kind is kind]
            for name, checks in scans.items()
        }
        for kind in (Kind.NOT_NULL, Kind.ACCEPTED_VALUES)
    }
    # All models are unioned into one aggregation, so the nth check of a kind uses the same column slot in each.
    slots = {
        (kind, n): f"{kind}_{n}"
        for kind, by_model in checks_by_kind.items()
        for n in range(max(map(len, by_model.values())))
    }

    def build_violation_expr(name: str, kind: Kind, index: int) -> Column:
        if index >= len(checks_by_kind[kind][name]):
            return lit(None)
        check = checks_by_kind[kind][name][index]
        return (
            check.is_suspect()
            if kind is Kind.NOT_NULL
            else when(check.is_suspect(), col(check.column))
        )

    unioned = union_all(
        models[name]
        .select(lit(name), *(build_violation_expr(name, *slot) for slot in slots))
        .toDF("name", *slots.values())
        for name in scans
    )
    null_cols, unaccepted_cols = (
        [column for slot, column in slots.items() if slot[0] is kind]
        for kind in checks_by_kind
    )
    partial_counts = unioned.groupBy("name", *unaccepted_cols).agg(
        F.count("*").alias("rows"), *(count_if(c).alias(c) for c in null_cols)
    )
    totals = partial_counts.groupBy("name").agg(
        F.sum("rows"), *map(F.sum, null_cols), *map(count_distinct, unaccepted_cols)
    )

    counts: dict[Check | str, int] = dict.fromkeys(scans, 0)
    for name, row_count, *failure_counts in totals.collect():
        failures_by_slot = dict(zip(slots, failure_counts, strict=True))
        counts[name] = row_count
        counts |= {
            check: failures_by_slot[kind, n]
            for kind in checks_by_kind
            for n, check in enumerate(checks_by_kind[kind][name])
        }
    return counts


def _count_duplicates(
    models: Models, scans: Mapping[str, Sequence[Check]]
) -> dict[Check, int]:
    """Count duplicated values per check.

    Checks on the same column of a scan share one count, and columns of the same data type share a shuffle.
    """
    failure_counts = {}
    for scan_group in _group_scans_by_type(models, scans):
        target_by_check = {
            check: (name, check.column)
            for name, checks in scan_group.items()
            for check in checks
        }
        targets = list(dict.fromkeys(target_by_check.values()))
        value_counts = count_by(
            _stack_columns(models, targets).dropna(), "subject", "value", name="rows"
        )
        duplicate_counts = dict(
            count_by(value_counts.filter("rows > 1"), "subject").collect()
        )
        failure_counts |= {
            check: duplicate_counts.get(targets.index(target), 0)
            for check, target in target_by_check.items()
        }
    return failure_counts


def _count_orphans(
    models: Models, scans: Mapping[str, Sequence[Check]]
) -> dict[Check, int]:
    """Count orphan rows per check, aggregating by foreign key before the anti join to the parent keys."""
    failure_counts = {}
    for name, checks in (
        scan
        for scan_group in _group_scans_by_type(models, scans)
        for scan in scan_group.items()
    ):
        child_keys = models[name].select(
            posexplode(array(*(check.column for check in checks))).alias(
                "subject", "value"
            )
        )
        parent_keys = _stack_columns(
            models, [(check.parent, check.column) for check in checks]
        )
        orphans = count_by(child_keys.dropna(), *child_keys.columns, name="rows").join(
            parent_keys, child_keys.columns, "left_anti"
        )
        failure_counts |= {
            checks[index]: count
            for index, count in orphans.groupBy("subject").sum("rows").collect()
        }
    return failure_counts


def _stack_columns(models: Models, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Union the (model, column) pairs into one ``value`` column, with each pair's list index as ``subject``."""
    projections = (
        models[name].select(lit(index), column)
        for index, (name, column) in enumerate(columns)
    )
    return union_all(df.toDF("subject", "value") for df in projections)


def _group_scans_by_type(
    models: Models, scans: Mapping[str, Sequence[Check]]
) -> Iterable[dict[str, list[Check]]]:
    """Split ``scans`` by the data type of the checked column."""
    scans_by_type: dict[str, dict[str, list[Check]]] = {}
    for name, checks in scans.items():
        for check in checks:
            scans_by_type.setdefault(
                dict(models[name].dtypes)[check.column], {}
            ).setdefault(name, []).append(check)
    return scans_by_type.values()
