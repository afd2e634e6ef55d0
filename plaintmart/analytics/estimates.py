"""Statistics computed from compact summaries: sketches, histograms and a persisted sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from plaintmart.functions.calendar import DayRange
from plaintmart.functions.parsing import all_non_empty, parse_day
from plaintmart.models.staging import filter_by_received_date, stage
from plaintmart.operators.frames import count_by

# 2^15 registers take at most 32 KiB and give a standard error below 0.6%.
_SKETCH_LOG_SIZE = 15
_SKETCH_COLUMNS = {
    "complaint_ids": "complaint_id",
    "companies": "company",
    "zip_codes": "zip_code",
}

_PERCENTILES = (50, 90, 99)

SAMPLE_ONE_IN = 10


def reach_sketches(enriched: DataFrame, date_range: DayRange) -> DataFrame:
    """Build row counts and mergeable HyperLogLog sketches of ids, companies and ZIP codes by category and year."""
    sketches = (
        hll_sketch_agg(column, _SKETCH_LOG_SIZE).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    return (
        filter_by_received_date(enriched, date_range)
        .replace("", None, ["company", "zip_code"])
        .groupBy("product_category", year("date_received").alias("year"))
        .agg(count("*").alias("row_count"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by category and year from the sketches. A null year marks the all-years rollup."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    )
    groups = sketches.groupingSets(
        [["product_category", "year"], ["product_category"]], "product_category", "year"
    )
    return groups.agg(F.sum("row_count").alias("row_count"), *estimates)


def compute_forwarding_delay_stats(raw: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum forwarding delay in days, by channel and year.

    Delays are whole days, so their histogram is as compact as a quantile sketch and gives exact percentiles.
    """
    group_window = Window.partitionBy("submitted_via", "year")
    days = col("days")
    # Exclude null and negative delays with count_if, since a filter would parse both dates a second time.
    histogram = (
        stage(raw, carry=["date_sent_to_company"])
        .withColumn(
            "days", datediff(parse_day("date_sent_to_company"), "date_received")
        )
        .groupBy("submitted_via", year("date_received").alias("year"), days)
        .agg(count_if(days >= 0).alias("complaints"))
        .filter(col("complaints") > 0)
    )
    quantiles = (
        F.min(when(100 * col("up_to") >= percentile * col("total"), days)).alias(
            f"p{percentile}_days"
        )
        for percentile in _PERCENTILES
    )
    complaint_sum = F.sum("complaints")
    return (
        histogram.withColumns(
            {
                "up_to": complaint_sum.over(group_window.orderBy(days)),
                "total": complaint_sum.over(group_window),
            }
        )
        .groupBy("submitted_via", "year")
        .agg(
            complaint_sum.alias("complaint_count"),
            *quantiles,
            F.max(days).alias("max_days"),
        )
    )


def find_frequent_pairs(staged: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return exact counts for company-issue pairs with at least ``1 / support_denominator`` of the complaints."""
    counts = count_by(
        staged.filter(all_non_empty("company", "issue")),
        "company",
        "issue",
        name="estimated_count",
    )
    total = counts.select(F.sum("estimated_count")).scalar()
    return counts.withColumn("total_count", total).filter(
        col("estimated_count") * support_denominator >= col("total_count")
    )


def sample_rows(scan: DataFrame, seed: int = 0) -> DataFrame:
    """Take a deterministic 10% sample of a Parquet scan without a shuffle.

    Rows are selected by hashing their file metadata and row index. Duplicate rows are therefore sampled
    independently, and the sample is stable across task retries and cluster sizes.
    """
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return scan.filter(pmod(row_hash, SAMPLE_ONE_IN) == 0)


def estimate_kpis(sample: DataFrame) -> DataFrame:
    """Estimate each category's count, dispute rate and timely response rate from sampled enriched rows."""
    row_count = count("*")
    return sample.groupBy("product_category").agg(
        row_count.alias("sample_rows"),
        (SAMPLE_ONE_IN * row_count).alias("estimated_count"),
        (100.0 * count_if("consumer_disputed") / row_count).alias("pct_disputed"),
        (100.0 * count_if("timely_response") / row_count).alias("pct_timely"),
    )
