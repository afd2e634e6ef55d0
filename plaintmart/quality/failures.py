"""Find the rows and values that fail checks, so they can be traced back to the source."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from plaintmart.operators.frames import count_by, union_all
from plaintmart.operators.lookups import Lookup
from plaintmart.quality.checks import Check, Kind, Models, group_checks_by_scan


def find_null_rows(
    models: Models,
    checks: Iterable[Check],
    id_column: str,
    same_rows: Collection[str] = (),
) -> DataFrame:
    """Return one row per not-null check and failing row, identified by ``id_column`` if the model has it."""
    failure_dfs = []
    for name, scan_checks in group_checks_by_scan(
        models, (check for check in checks if check.kind is Kind.NOT_NULL), same_rows
    ).items():
        failure_exprs = (
            when(check.is_suspect(), lit([check.model, check.column, check.severity]))
            for check in scan_checks
        )
        row_id = col(id_column) if id_column in models[name].columns else lit(None)
        null_rows = models[name].filter(
            reduce(or_, (check.is_suspect() for check in scan_checks))
        )
        failure_dfs.append(
            null_rows.select(
                explode(array(*failure_exprs)).alias("check"), row_id.alias(id_column)
            )
        )
    check_columns = (
        col("check")[n].alias(name)
        for n, name in enumerate(("model", "column_name", "severity"))
    )
    return (
        union_all(failure_dfs)
        .filter(isnotnull("check"))
        .select(*check_columns, id_column)
    )


def find_duplicate_values(
    models: Models, checks: Iterable[Check], same_rows: Collection[str] = ()
) -> DataFrame:
    """Return one row per uniqueness check and duplicated value."""
    return _count_candidate_failures(models, checks, Kind.UNIQUE, same_rows).filter(
        col("n_records") > 1
    )


def find_unaccepted_values(models: Models, checks: Iterable[Check]) -> DataFrame:
    """Return one row per accepted-values check and value outside its allowed list."""
    return _count_candidate_failures(models, checks, Kind.ACCEPTED_VALUES, ())


def find_orphan_rows(
    child: DataFrame, parents: Mapping[str, Lookup], id_column: str
) -> DataFrame:
    """Return one row per child row and unmatched non-null foreign key. ``parents`` is keyed by column name."""
    join_keys = ["column_name", "key_value"]
    parent_keys = Lookup(
        union_all(
            parent.rows.select(lit(key), key).toDF(*join_keys)
            for key, parent in parents.items()
        ),
        sum(parent.size_bytes for parent in parents.values()),
    )
    child_keys = child.unpivot(id_column, list(parents), *join_keys).filter(
        isnotnull("key_value")
    )
    return child_keys.join(parent_keys.for_join(), join_keys, "left_anti")


def _count_candidate_failures(
    models: Models, checks: Iterable[Check], kind: Kind, same_rows: Collection[str]
) -> DataFrame:
    """Count potentially failing rows by value.

    A constraint shared by models in ``same_rows`` is evaluated once and reported for each model.
    """
    count_dfs = []
    for name, scan_checks in group_checks_by_scan(
        models, (check for check in checks if check.kind is kind), same_rows
    ).items():
        for constraint in dict.fromkeys(
            (check.column, check.accepted) for check in scan_checks
        ):
            matching_checks = [
                check
                for check in scan_checks
                if (check.column, check.accepted) == constraint
            ]
            value_counts = count_by(
                models[name].filter(matching_checks[0].is_suspect()),
                matching_checks[0].column,
            )
            model_counts = value_counts.select(
                explode(lit([check.model for check in matching_checks])),
                lit(matching_checks[0].column),
                "*",
            )
            count_dfs.append(
                model_counts.toDF("model", "column_name", "value", "n_records")
            )
    return union_all(count_dfs)
