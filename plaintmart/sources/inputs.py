"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaintmart.operators.frames import to_ddl

# Limit the micro-batch size so that an interruption during a backlog loses at most this much work.
MAX_BATCH_BYTES = 256 * 1024**3

# The text columns of a raw complaint, in table order.
RAW_COLUMNS = (
    "complaint_id",
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "consumer_complaint_narrative",
    "company_public_response",
    "company",
    "state",
    "zip_code",
    "tags",
    "consumer_consent_provided",
    "submitted_via",
    "date_sent_to_company",
    "company_response_to_consumer",
    "timely_response",
    "consumer_disputed",
)

SCHEMAS = {
    "raw_complaints": dict.fromkeys(RAW_COLUMNS, "string"),
    "api_exports": {
        "file_id": "bigint",
        "run_at": "timestamp_ntz",
        "request_day": "date",
        "body": "string",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "scrape_results": {
        "fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "url": "string",
        "metadata": "struct<title: string, language: string, status_code: int>",
        "markdown": "string",
    },
    "scraped_content": {
        "url": "string",
        "title": "string",
        "markdown": "string",
        "scraped_at": "timestamp_ntz",
    },
    "filter_selections": {
        "selection_id": "bigint",
        "chosen_at": "timestamp_ntz",
        "categories": "array<string>",
        "years": "array<int>",
        "states": "array<string>",
    },
    "search_demand": {
        "line_id": "bigint",
        "search_day": "date",
        "state": "string",
        "product_category": "string",
        "keyword": "string",
        "searches": "bigint",
    },
    "state_population": {"state": "string", "population": "bigint"},
    "company_volumes": {
        "company": "string",
        "report_year": "int",
        "business_line": "string",
        "loan_volume_usd": "bigint",
    },
    "rate_decisions": {"decided_on": "date", "change_bp": "int"},
    "alert_rules": {
        "rule_id": "bigint",
        "product_category": "string",
        "state": "string",
        "max_per_100k": "double",
    },
}


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the declared schema of ``table``, which avoids inferring it from their footers."""
    return spark.read.schema(to_ddl(SCHEMAS[table])).parquet(path)


def stream_path(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the declared schema of ``table``.

    Each micro-batch is limited to ``files_per_batch`` files if given, otherwise to ``MAX_BATCH_BYTES``.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[table]))
        .options(**rate_limit)
        .parquet(path)
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_path(spark, f"{data_dir}/{table}.parquet", table)


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from ``data_dir``, picking up new files as they arrive."""
    # The file source accepts a single file only as a glob, so wrap the name in braces.
    return stream_path(spark, f"{data_dir}/{{{table}.parquet}}", table, files_per_batch)
