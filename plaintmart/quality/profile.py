"""Profile incoming data to show what the checks miss and how the transformation rules apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    stack,
    substring,
    translate,
    trim,
    when,
)

from plaintmart.functions.categories import CATEGORY_KEYWORDS, has_category_keyword
from plaintmart.functions.parsing import all_non_empty, is_yes, parse_day
from plaintmart.models.staging import enrich, has_usable_id
from plaintmart.operators.frames import count_by, create_dataframe, named
from plaintmart.sources.bodies import member_of
from plaintmart.sources.exports import read_hit_fields
from plaintmart.sources.inputs import RAW_COLUMNS

_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile an all-string DataFrame in a single scan, returning one row per column.

    Long values are replaced with their SHA-256 digest before the shuffle. Only values shorter than
    a digest are left unhashed, so they cannot collide with one.
    """
    text = col("text")
    record_count = col("records")
    value_counts = count_by(
        df.unpivot([], None, "column_name", "text"),
        "column_name",
        when(octet_length(text) < _DIGEST_LENGTH, text)
        .otherwise(sha2(text, 256))
        .alias("value"),
        length(text).alias("length"),
        (text.startswith(" ") | text.endswith(" ")).alias("is_padded"),
        name="records",
    )
    count_exprs = {
        "row_count": F.sum(record_count),
        "null_count": F.sum(when(isnull("value"), record_count)),
        "blank_count": F.sum(when(col("value") == "", record_count)),
        "padded_count": F.sum(when(col("is_padded"), record_count)),
        "distinct_count": count("value"),
    }
    profiles = value_counts.groupBy("column_name").agg(
        *named(**count_exprs, max_length=F.max("length"))
    )
    all_columns = create_dataframe(
        df.sparkSession, {"column_name": "string"}, ([name] for name in df.columns)
    )
    return all_columns.join(profiles, "column_name", "left").fillna(
        0, list(count_exprs)
    )


def profile_json_fields(exports: DataFrame) -> DataFrame:
    """Return the hit count, first and last run, and target raw column for each JSON field and type.

    The load drops unknown fields, so a renamed field only appears here, with a null ``raw_column``.
    """
    field_to_column = create_map(
        *(lit(name) for column in RAW_COLUMNS for name in (member_of(column), column))
    )
    return (
        read_hit_fields(exports)
        .groupBy("member", "json_type")
        .agg(
            count("*").alias("hits"),
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
        )
        .withColumn("raw_column", field_to_column[col("member")])
    )


def profile_type_casts(raw: DataFrame) -> DataFrame:
    """Count total and accepted rows by value pattern (``shape``) for each column that staging casts.

    Accepted means a usable id, a valid date, or a flag that evaluates to true. Patterns mask each digit as 9.
    """

    def mask_digits(column: str) -> Column:
        return translate(column, "012345678", "999999999")

    narrative_col = "consumer_complaint_narrative"
    narrative_pattern = when(trim(narrative_col) != "", "text").otherwise(
        substring(narrative_col, 1, 1)
    )
    column_specs = {
        "complaint_id": (mask_digits("complaint_id"), has_usable_id()),
        "date_received": (
            mask_digits("date_received"),
            parse_day("date_received").isNotNull(),
        ),
        "timely_response": (col("timely_response"), is_yes("timely_response")),
        "consumer_disputed": (col("consumer_disputed"), is_yes("consumer_disputed")),
        narrative_col: (narrative_pattern, all_non_empty(narrative_col)),
    }
    stack_args = [
        expr
        for column, (pattern, rule) in column_specs.items()
        for expr in (lit(column), pattern, rule)
    ]
    return (
        raw.select(
            stack(lit(len(column_specs)), *stack_args).alias(
                "column_name", "shape", "is_accepted"
            )
        )
        .groupBy("column_name", "shape")
        .agg(
            count("*").alias("row_count"),
            count_if("is_accepted").alias("accepted_count"),
        )
    )


def profile_categories(staged: DataFrame) -> DataFrame:
    """Return each product's complaint count, assigned category and any lower-priority categories it also matches."""
    lower_priority_matches = [
        when(
            has_category_keyword("product", category)
            & (col("product_category") != category),
            category,
        )
        for category in CATEGORY_KEYWORDS
    ]
    return enrich(count_by(staged, "product")).withColumn(
        "overruled_categories", concat_ws(", ", *lower_priority_matches)
    )
