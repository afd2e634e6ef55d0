"""Builders for small test inputs. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plaintmart.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    SCHEMAS["scrape_results"]["metadata"]: pa.struct(
        [("title", pa.string()), ("language", pa.string()), ("status_code", pa.int32())]
    ),
}


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in SCHEMAS[table].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema. Omitted columns are null."""
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
    return spark.createDataFrame(_to_arrow_table(table, rows), schema_ddl)


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[dict]) -> str:
    """Append ``rows`` to an input table as one Parquet file, and return the data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Spark ignores names that start with an underscore, so a running stream never reads a partially written file.
    pq.write_table(_to_arrow_table(table, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)
    return str(data_dir)


def make_complaint(
    complaint_id: object, received: str | None = "2024-01-05", **columns: str | None
) -> dict:
    """Build a raw complaint record, also usable as the ``_source`` of a hit."""
    return {
        "complaint_id": None if complaint_id is None else str(complaint_id),
        "date_received": received,
        **columns,
    }


def make_export_file(
    file_id: int, run_at: str, request_day: str, body: list[dict] | str | None
) -> dict:
    """Build an export file record. A list ``body`` is serialised as JSON hits; anything else is used as is."""
    body_text = (
        json.dumps([{"_source": source} for source in body])
        if isinstance(body, list)
        else body
    )
    return {
        "file_id": file_id,
        "run_at": datetime.fromisoformat(run_at),
        "request_day": date.fromisoformat(request_day),
        "body": body_text,
    }


def make_scrape_result(
    fetch_id: int,
    fetched_at: str,
    url: str,
    markdown: str | None,
    title: str | None = None,
) -> dict:
    """Build one scraping service result."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "url": url,
        "metadata": None if title is None else {"title": title},
        "markdown": markdown,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files in a directory."""
    return set(directory.rglob("part-*.parquet"))
