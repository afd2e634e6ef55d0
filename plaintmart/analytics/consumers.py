"""Keyword trends in complaint narratives and product mix by tagged consumer group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    split,
    transform,
    trim,
)

from plaintmart.functions.calendar import DayRange, received_period_start
from plaintmart.functions.parsing import all_non_empty
from plaintmart.functions.words import mentions
from plaintmart.models.staging import has_usable_id, filter_by_received_date
from plaintmart.operators.frames import count_by

PAIN_POINT_KEYWORDS = (
    "rewards",
    "interest rate",
    "refinance",
    "foreclosure",
    "at work",
)

# Sentinel tag for all complaints. Real tags are never empty, so it cannot collide with one.
_ALL_NARRATIVES_KEY = ""


def compute_keyword_trends(
    enriched: DataFrame,
    date_range: DayRange,
    keywords: Sequence[str] = PAIN_POINT_KEYWORDS,
) -> DataFrame:
    """Compute the share of narratives that mention each keyword, by category and quarter."""
    keywords = list(dict.fromkeys(keywords))
    mention_counts = array(
        *(
            count_if(mentions("consumer_complaint_narrative", keyword))
            for keyword in keywords
        )
    )
    return (
        filter_by_received_date(enriched.filter("has_narrative"), date_range)
        .groupBy("product_category", received_period_start("quarter"))
        .agg(
            F.count("*").alias("narratives"),
            map_from_arrays(lit(keywords), mention_counts).alias("mentioned"),
        )
        .select("*", explode("mentioned").alias("keyword", "mentions"))
        .select(
            "product_category", "quarter_start", "keyword", "narratives", "mentions"
        )
        .withColumn("share", col("mentions") / col("narratives"))
    )


def tagged_group_mix(raw: DataFrame) -> DataFrame:
    """Compare each product's share of complaints within a tag with its overall share.

    Tag lists are split after aggregation, so each distinct list is parsed once per product.
    """
    trimmed_tags = transform(
        split(coalesce("tags", lit("")), ","), lambda tag: trim(tag)
    )
    tags = array_remove(array_distinct(trimmed_tags), "")
    count = col("complaint_count")
    share = col("group_share")
    counts = (
        count_by(
            raw.filter(all_non_empty("product") & has_usable_id()), "tags", "product"
        )
        .withColumn("tag", explode(array_append(tags, _ALL_NARRATIVES_KEY)))
        .groupBy("tag", "product")
        .agg(F.sum(count).alias("complaint_count"))
    )
    totals = counts.groupBy("tag").agg(F.sum(count).alias("total"))
    shares = counts.join(totals, "tag").select(
        *counts.columns, (count / col("total")).alias("group_share")
    )
    overall_shares = shares.filter(col("tag") == _ALL_NARRATIVES_KEY).select(
        "product", share.alias("overall_share")
    )
    joined_shares = shares.filter(col("tag") != _ALL_NARRATIVES_KEY).join(
        overall_shares, "product"
    )
    return joined_shares.select(
        *shares.columns, "overall_share", (share / col("overall_share")).alias("lift")
    )
