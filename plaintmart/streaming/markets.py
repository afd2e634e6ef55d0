"""Stream raw complaints into weekly alerts and rolling four-week windows.

There is no watermark, because complaints must be counted no matter how late they arrive. The streaming
state stays small: one row per US state, category and week, regardless of complaint volume. Each
micro-batch emits only updated rows. Counts never decrease, so the count serves as the row version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    trunc,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from plaintmart.analytics.markets import get_populated_states
from plaintmart.functions.calendar import received_period_start
from plaintmart.functions.parsing import all_non_empty
from plaintmart.functions.ratios import per_100k
from plaintmart.models.staging import enrich, stage
from plaintmart.operators.frames import count_by
from plaintmart.session import cached
from plaintmart.storage.table import FileLayout, Partitioning, Table, TableSpec
from plaintmart.storage.warehouse import Warehouse
from plaintmart.streaming.runner import MAX_STATE_PARTITIONS, start_stream

WINDOW_WEEKS = 4

ALERTS = TableSpec(
    "summary",
    "threshold_alerts",
    {
        "rule_id": "bigint",
        "state": "string",
        "week_start": "date",
        "product_category": "string",
        "complaint_count": "bigint",
        "per_100k": "double",
    },
    Partitioning("year", lambda: year("week_start")),
    FileLayout.ONE_PER_PARTITION,
)
MARKET_WINDOWS = TableSpec(
    "summary",
    "market_windows",
    {
        "window_start": "date",
        "window_end": "date",
        "state": "string",
        "product_category": "string",
        "complaint_count": "bigint",
        "disputed_count": "bigint",
        "untimely_count": "bigint",
    },
    Partitioning("year", lambda: year("window_start")),
    FileLayout.ONE_PER_PARTITION,
)


def evaluate_alert_rules(
    weekly_counts: DataFrame, rules: DataFrame, population: DataFrame
) -> DataFrame:
    """Return one row per rule, state and week where the complaint rate exceeds the rule's threshold.

    Each count is exploded into two join keys: its own state, and null to match rules that apply to all states.
    """
    thresholds = rules.withColumnsRenamed(
        {"product_category": "ruled_category", "state": "ruled_state"}
    )
    join_cond = (col("product_category") == col("ruled_category")) & col(
        "scope"
    ).eqNullSafe(col("ruled_state"))
    return (
        weekly_counts.join(get_populated_states(population), "state")
        .withColumn("per_100k", per_100k("complaint_count", "population"))
        .withColumn("scope", explode(array("state", lit(None))))
        .join(thresholds, join_cond)
        .filter(col("per_100k") > col("max_per_100k"))
        .select(*ALERTS.columns)
    )


def start_threshold_alerts_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    rules: DataFrame,
    population: DataFrame,
    every: str | None = None,
    max_state_partitions: int = MAX_STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert threshold alerts into ``ALERTS``. New complaints for a week update its existing alert."""
    table = Table(warehouse, ALERTS)
    valid_df = enrich(stage(raw_df)).filter(
        isnotnull("state") & isnotnull("date_received")
    )
    weekly_counts = count_by(
        valid_df, "state", "product_category", received_period_start("week")
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        # Materialise the batch: state commits only after a full read, which a join with empty rules would skip.
        with cached(updates_df):
            updates_df.count()
            alerts = evaluate_alert_rules(updates_df, rules, population)
            table.merge(
                alerts, ["rule_id", "state", "week_start"], version=["complaint_count"]
            )

    return start_stream(
        warehouse,
        "threshold_alerts",
        weekly_counts,
        write_batch,
        every,
        "update",
        max_state_partitions,
    )


def start_market_windows_stream(
    warehouse: Warehouse,
    raw_df: DataFrame,
    every: str | None = None,
    max_state_partitions: int = MAX_STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert four-week counts per state and category into ``MARKET_WINDOWS``. A window starts every Monday."""
    table = Table(warehouse, MARKET_WINDOWS)
    week_start = trunc("date_received", "week")
    window_counts = (
        enrich(stage(raw_df))
        .filter(all_non_empty("state") & isnotnull("date_received"))
        .withColumn(
            "window_start",
            explode(
                array(*(week_start - 7 * offset for offset in range(WINDOW_WEEKS)))
            ),
        )
        .groupBy("window_start", "state", "product_category")
        .agg(
            count("*").alias("complaint_count"),
            count_if("consumer_disputed").alias("disputed_count"),
            count_if(~col("timely_response")).alias("untimely_count"),
        )
        .withColumn("window_end", date_add("window_start", 7 * WINDOW_WEEKS - 1))
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        table.merge(
            updates_df,
            ["window_start", "state", "product_category"],
            version=["complaint_count"],
        )

    return start_stream(
        warehouse,
        "market_windows",
        window_counts,
        write_batch,
        every,
        "update",
        max_state_partitions,
    )
