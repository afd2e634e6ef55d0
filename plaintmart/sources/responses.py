"""Read the source's responses from JSON files saved by a fetcher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    to_timestamp_ntz,
    when,
)

PATH_LAYOUT = "RUN/REQUEST_DAY/FILE_ID.json, such as 20260809T060000/2026-08-01/17.json"

_PATH_PATTERN = r"/(\d{8}T\d{6})/(\d{4}-\d\d-\d\d)/(\d+)\.json$"

_WHOLE_FILE_INPUT_CLASSES = (
    "org.apache.spark.input.WholeTextFileInputFormat",
    *["org.apache.hadoop.io.Text"] * 2,
)
_READER_SETTINGS = {
    "mapreduce.input.fileinputformat.input.dir.recursive": "true",
    "mapreduce.input.fileinputformat.split.maxsize": str(128 * 1024 * 1024),
}


def read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one export row per JSON file under ``input_dir``, with its body unparsed. Paths must follow ``PATH_LAYOUT``.

    Spark's DataFrame readers skip zero-byte files, so their exports would wrongly pass validation.
    The input format behind ``wholeTextFiles`` is used instead because it returns a row with an empty body.
    """
    files_rdd = spark.sparkContext.newAPIHadoopFile(
        input_dir, *_WHOLE_FILE_INPUT_CLASSES, conf=_READER_SETTINGS
    )
    responses_df = files_rdd.toDF("path string, body string").filter(
        col("path").endswith(".json")
    )
    return responses_df.select(*_parse_path_columns(), "body")


def _parse_path_columns() -> list[Column]:
    """Extract ``FILE_COLUMNS`` from a file's ``path``. A path that doesn't follow ``PATH_LAYOUT`` fails the job."""
    run, day, file_id = (
        regexp_extract("path", _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    layout_error = raise_error(
        concat("path", lit(f" is not laid out as {PATH_LAYOUT}"))
    )
    return [
        when(col("path").rlike(_PATH_PATTERN), file_id.cast("bigint"))
        .otherwise(layout_error)
        .alias("file_id"),
        to_timestamp_ntz(run, lit("yyyyMMdd'T'HHmmss")).alias("run_at"),
        day.cast("date").alias("request_day"),
    ]
