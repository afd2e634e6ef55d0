"""Named queries that run the page jobs on a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plaintmart.defaults import SCRAPED_AT
from plaintmart.models.queries import stg_complaints
from plaintmart.operators.frames import repartition_small_scan
from plaintmart.pages import snapshot
from plaintmart.pages.digest import digest_pages
from plaintmart.pages.mentions import find_company_mentions
from plaintmart.pages.search import search_pages
from plaintmart.sources.inputs import read_input
from plaintmart.storage.table import Table
from plaintmart.storage.warehouse import Warehouse

RESEARCH_QUESTIONS = (
    "mortgage refinance",
    "card rewards interest",
    "collection calls work",
)


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scrape_results")


def _open_snapshot_table(
    spark: SparkSession, data_dir: str, location: str | None
) -> Table:
    table = Table(Warehouse(spark, location), snapshot.SNAPSHOT)
    table.seed(read_input(spark, data_dir, "scraped_content"))
    return table


def pages_to_markdown(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert stored HTML pages to a title and a Markdown body, and save the result.

    Headings, paragraphs, lists, links and emphasis are kept. The head, scripts, styles, menus, footers
    and comments are removed. A page without HTML gets '' for both title and body.
    """
    converted = snapshot.convert_pages(
        repartition_small_scan(read_input(spark, data_dir, "pages"))
    )
    return Warehouse(spark, location).save("raw", "converted_pages", converted)


def page_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    scraped_at: datetime = SCRAPED_AT,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the stored page snapshot with the latest scrape, and return the table.

    One row per fetched URL, from its latest fetch even if that failed. A missing title or body becomes ''.
    """
    table = _open_snapshot_table(spark, data_dir, location)
    snapshot.load_snapshot(table, _read_fetches(spark, data_dir), scraped_at)
    return table.read()


def page_refresh(
    spark: SparkSession,
    data_dir: str,
    scraped_at: datetime = SCRAPED_AT,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the stored page snapshot with the converted HTML pages, and return the table.

    One row per URL, from the page with the highest ID. The ``search`` and ``digest`` commands read this table.
    """
    table = _open_snapshot_table(spark, data_dir, location)
    snapshot.load_html(table, read_input(spark, data_dir, "pages"), scraped_at)
    return table.read()


def page_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scraped page's body length and truncated title, and the total page count."""
    return snapshot.summarise_load(_read_fetches(spark, data_dir))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the new scrape with the existing snapshot and classify the change to each page.

    One row per URL on either side. ``change`` is 'added', 'removed', 'emptied', 'edited', 'retitled' or 'same'.
    """
    return snapshot.page_changes(
        read_input(spark, data_dir, "scraped_content"), _read_fetches(spark, data_dir)
    )


def page_search(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = RESEARCH_QUESTIONS
) -> DataFrame:
    """Find the ten scraped pages most relevant to each research question, by TF-IDF."""
    return search_pages(
        repartition_small_scan(_read_fetches(spark, data_dir)), questions
    )


def company_page_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scraped pages that mention each company, as supporting evidence alongside its complaint count.

    One row per company and URL. Name matching ignores case, punctuation and line breaks.
    """
    pages = snapshot.get_latest_fetches(
        _read_fetches(spark, data_dir), "title", "markdown"
    )
    return find_company_mentions(stg_complaints(spark, data_dir), pages)


def knowledge_digest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Summarise the scraped pages as an overview, key entities and themes, with source citations.

    One row per ``section``, ``subject`` and quoted ``statement``, with the URL of a page that contains it.
    """
    pages = snapshot.get_latest_fetches(_read_fetches(spark, data_dir), "markdown")
    return Warehouse(spark, location).save(
        "summary", "knowledge_digest", digest_pages(pages)
    )
