"""Helpers for comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda column: pa.types.is_floating(table.field(column).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[column] is not None, row[column]) for column in sort_columns
        ],
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_columns = [(field.name, field.type) for field in actual.schema]
    expected_columns = [(field.name, field.type) for field in expected.schema]
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
