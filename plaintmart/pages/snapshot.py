"""Scraped page snapshot: one row per URL, fully overwritten by each scrape."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    length,
    sha2,
    struct,
    substring,
    when,
)

from plaintmart.functions.calendar import time_literal
from plaintmart.functions.markdown import html_title, html_to_markdown
from plaintmart.operators.ranking import latest_per_key
from plaintmart.sources.inputs import SCHEMAS
from plaintmart.storage.table import Table, TableSpec

logger = logging.getLogger(__name__)

SNAPSHOT = TableSpec("raw", "scraped_content", SCHEMAS["scraped_content"])

_TITLE_PREFIX_LENGTH = 60
_FETCH_ORDER = ("fetched_at", "fetch_id")


def convert_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` column with its ``title`` and ``markdown`` content."""
    return pages.withColumns(
        {"title": html_title("html"), "markdown": html_to_markdown("html")}
    ).drop("html")


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Extract ``title`` and ``markdown`` from each fetch, filling nulls with empty strings."""
    return fetches.select("url", "metadata.title", "markdown", *_FETCH_ORDER).fillna(
        "", ["title", "markdown"]
    )


def get_latest_fetches(fetches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest fetch of each ``url``, even if that fetch failed.

    ``columns`` are expressions over ``title`` and ``markdown``. They are evaluated before the shuffle,
    so a job that only needs a derived value does not shuffle the page body.
    """
    versions = parse_fetches(fetches).select("url", *_FETCH_ORDER, *columns)
    return latest_per_key(versions, ["url"], _FETCH_ORDER).drop(*_FETCH_ORDER)


def build_page_snapshot(fetches: DataFrame, scraped_at: datetime) -> DataFrame:
    """Build the snapshot rows for a scrape, all with the same UTC run timestamp."""
    return get_latest_fetches(fetches, "title", "markdown").withColumn(
        "scraped_at", time_literal(scraped_at)
    )


def load_snapshot(table: Table, fetches: DataFrame, scraped_at: datetime) -> int:
    """Overwrite the stored snapshot with one built from ``fetches`` and return the number of rows loaded."""
    return _replace(table, build_page_snapshot(fetches, scraped_at))


def load_html(table: Table, pages: DataFrame, scraped_at: datetime) -> int:
    """Overwrite the stored snapshot with the converted ``pages`` and return the number of rows loaded.

    Pages with a null URL are dropped. The rest are deduplicated by URL before conversion, keeping the highest id.
    """
    latest_pages = latest_per_key(pages.filter(isnotnull("url")), ["url"], ["page_id"])
    return _replace(
        table,
        convert_pages(latest_pages).withColumn("scraped_at", time_literal(scraped_at)),
    )


def _replace(table: Table, df: DataFrame) -> int:
    table.replace(df)
    row_count = table.read().count()
    logger.info("Loaded %d pages into %s.", row_count, table.name)
    return row_count


def summarise_load(fetches: DataFrame) -> DataFrame:
    """Return each scraped page's body length and title prefix, along with the total page count."""
    title_prefix = substring("title", 1, _TITLE_PREFIX_LENGTH).alias("title_prefix")
    pages = get_latest_fetches(
        fetches, length("markdown").alias("n_chars"), title_prefix
    )
    return pages.withColumn(
        "rows_loaded", fetches.select(count_distinct("url")).scalar()
    )


def page_changes(snapshot: DataFrame, fetches: DataFrame) -> DataFrame:
    """Classify how loading ``fetches`` would change each page. Bodies are compared by hash to avoid shuffling them."""
    version = struct(
        "title", sha2("markdown", 256).alias("body"), length("markdown").alias("chars")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when((new["chars"] == 0) & (old["chars"] > 0), "emptied")
        .when(new["body"] != old["body"], "edited")
        .when(new["title"] != old["title"], "retitled")
        .otherwise("same")
    )
    joined = snapshot.select("url", version.alias("old")).join(
        get_latest_fetches(fetches, version.alias("new")), "url", "full"
    )
    return joined.select(
        "url",
        change_type.alias("change"),
        old["chars"].alias("old_chars"),
        new["chars"].alias("new_chars"),
    )
