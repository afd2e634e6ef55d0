"""Validate files fetched from the complaint source and extract their hits.

A *file* is one response. An *export* is all files that one run fetched for one request day. It is
*valid* (the ``sound`` column) when all of its files are. A day's *source rows* are the hits in its
latest valid export that were received on that day.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    broadcast,
    col,
    explode,
    explode_outer,
    from_json,
    is_variant_null,
    isnull,
    lower,
    schema_of_variant,
    substring_index,
    when,
)

from plaintmart.functions.calendar import is_in_days
from plaintmart.functions.parsing import parse_id_sql
from plaintmart.operators.frames import create_dataframe
from plaintmart.sources.bodies import parse_bodies
from plaintmart.sources.inputs import RAW_COLUMNS

# Maps each request day to the run whose export is selected.
RunsByDay = Mapping[date, datetime]

EXPORT_KEY = ["request_day", "run_at"]
FILE_COLUMNS = ("file_id", "run_at", "request_day")


@dataclass(frozen=True)
class HitRejectionRule:
    """A rule that rejects hits for ``reason``. ``condition`` builds the SQL predicate on the text of ``column``."""

    reason: str
    column: str
    condition: Callable[[str], str]

    def in_hit(self) -> Column:
        """Return a predicate matching the exploded hits that this rule rejects."""
        return F.expr(self.condition(self.column))

    def count_in_file(self) -> Column:
        """Count the ``hits`` in a parsed file that this rule rejects."""
        return F.expr(
            f"array_size(filter(hits.{self.column}, text -> {self.condition('text')}))"
        )


MISDATED = HitRejectionRule(
    "misdated",
    "date_received",
    lambda expr: f"NOT startswith({expr}, string(request_day))",
)
BAD_ID = HitRejectionRule(
    "bad_id", "complaint_id", lambda expr: f"{parse_id_sql(expr)} IS NULL"
)


def is_valid_file() -> Column:
    """Return a predicate matching files that passed validation, including those with no hits."""
    return col("status").isin("ok", "empty")


def validate_files(
    exports_df: DataFrame, rule: HitRejectionRule | None = None
) -> DataFrame:
    """Return one row per file with its ``status``, ``hit_count`` and number of ``faulty_hits``.

    The counts are null for invalid files. ``body`` is retained only for invalid files and those with rejected hits.
    """
    parsed_df = parse_bodies(
        exports_df, [rule.column if rule else RAW_COLUMNS[0]], exact_fractions=False
    )
    rejected_count = rule.count_in_file() if rule else when(is_valid_file(), 0)
    return parsed_df.withColumn("faulty_hits", rejected_count).select(
        *FILE_COLUMNS,
        "status",
        array_size("hits").alias("hit_count"),
        "faulty_hits",
        when(~is_valid_file() | (col("faulty_hits") > 0), col("body")).alias("body"),
    )


def read_hits(
    exports_df: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    keep_hitless: bool = False,
) -> DataFrame:
    """Return one row per hit in the 'ok' files, with its file columns, ``hit_index`` and raw text ``columns``.

    With ``keep_hitless``, every other file also produces a row with a null ``hit_index``, and all rows
    include the file's ``status``.
    """
    # An inner explode would make Spark filter on the array first, and so parse each body twice.
    hits_df = (
        parse_bodies(exports_df, columns)
        .selectExpr(
            *FILE_COLUMNS, "status", "posexplode_outer(hits) AS (hit_index, hit)"
        )
        .selectExpr(*FILE_COLUMNS, "status", "hit_index", "hit.*")
    )
    return (
        hits_df
        if keep_hitless
        else hits_df.filter("hit_index IS NOT NULL").drop("status")
    )


def read_hit_fields(exports_df: DataFrame) -> DataFrame:
    """Return one row per field (``member``), known or not, of every hit in the 'ok' files, with its ``json_type``."""
    sources = from_json("body", "array<struct<_source: map<string, variant>>>")[
        "_source"
    ]
    spark_type = lower(substring_index(schema_of_variant("value"), "<", 1))
    json_type = (
        when(isnull("value") | is_variant_null("value"), "null")
        .when(
            col("spark_type").isin("string", "boolean", "array", "object"),
            col("spark_type"),
        )
        .otherwise("number")
    )
    return (
        parse_bodies(exports_df, RAW_COLUMNS[:1], exact_fractions=False)
        .select(
            *FILE_COLUMNS,
            explode_outer(when(col("status") == "ok", sources)).alias("source"),
        )
        .select(*FILE_COLUMNS, explode("source").alias("member", "value"))
        .withColumn("spark_type", spark_type)
        .select(*FILE_COLUMNS, "member", json_type.alias("json_type"))
    )


def judge_exports(validated_df: DataFrame) -> DataFrame:
    """Aggregate file validation results into one row per export, with its ``sound`` flag and ``usable_hits``."""
    return validated_df.groupBy(*EXPORT_KEY).agg(
        bool_and(is_valid_file()).alias("sound"),
        F.sum(col("hit_count") - col("faulty_hits")).alias("usable_hits"),
    )


def get_latest_valid_runs(validated_df: DataFrame) -> RunsByDay:
    """Return the run of each day's latest valid export, omitting days that have none."""
    return dict(
        judge_exports(validated_df)
        .filter("sound")
        .groupBy("request_day")
        .agg(F.max("run_at"))
        .collect()
    )


def source_rows(exports_df: DataFrame, runs: RunsByDay) -> DataFrame:
    """Return the selected exports' hits that were received on their request day. Other exports are not parsed."""
    # Safe to broadcast: there is only one selected export per day.
    runs_df = create_dataframe(
        exports_df.sparkSession,
        {"request_day": "date", "run_at": "timestamp_ntz"},
        runs.items(),
    )
    files_df = exports_df.filter(is_in_days("request_day", runs)).join(
        broadcast(runs_df), EXPORT_KEY, "left_semi"
    )
    return read_hits(files_df).filter(~MISDATED.in_hit())
