"""Tests for Markdown conversion, the page snapshot and the digest. All pages are synthetic."""

import re
from datetime import datetime
from html.parser import HTMLParser

import pytest

from plaintmart.pages import queries
from plaintmart.pages.digest import digest_pages, render_digest
from plaintmart.pages.search import search_pages
from plaintmart.pages.snapshot import SNAPSHOT, convert_pages, load_snapshot
from plaintmart.sources.inputs import read_input
from plaintmart.storage.table import Table
from plaintmart.verification import build_reference_sql
from tests.builders import (
    add_parquet_file,
    make_complaint,
    make_scrape_result,
    make_input_df,
    values,
)
from tests.comparison import run_duckdb
from tests.faults import simulate_restart, stopping

MARKDOWN_CASES = {
    None: "",
    "<H2 class='a'>Rates</H2>Text": "## Rates\n\nText",
    "<h1>\n  <div>Wrapped</div>\n</h1>": "# Wrapped",
    "<h3>a</h3><h4>#b</h4><h5>c</h5><h6>d</h6><h7>e</h7>": "### a\n\n#### #b\n\n##### c\n\n###### d\n\ne",
    "<p>one<p>two<br/>three</p>": "one\n\ntwo\nthree",
    "<ul>\n<li>one</li>\n<li><p>two</ul>": "- one\n- two",
    """<a data-href="no" href="/a?x=1&amp;y=2">link</a> <A HREF='/b'>two</A>""": "[link](/a?x=1&y=2) [two](/b)",
    """<a title="a > b" href=/c><b>bold</b> link</a> <a name="x">anchor</a>""": "[**bold** link](/c) anchor",
    "<b>bold</b> <STRONG>too</strong> <i>slanted</i> <em>too</em>": "**bold** **too** *slanted* *too*",
    "<b>open<br>still <b>closed</b> <i>open": "open\nstill **closed** open",
    "<body><blockquote>not bold</blockquote><img src='x'>un<span>broken</span></b>": "not bold\n\nunbroken",
    "<head><meta a='b'><style>p{}</style></head><header>kept</header>": "kept",
    "<head><title>T</title><body>the head was never closed": "the head was never closed",
    "<head><title>T</title><p>nor is there a body": "nor is there a body",
    """a<script>var s = "</p><!--";</script>b<!-- <script> -->c""": "abc",
    "shown<script>never closed <p>hidden": "shown",
    "a<nav>b<nav>c</nav>d</nav>e<footer>f<nav>g</nav></footer>": "a\n\ne",
    '<p>before <img alt="<!--"> after</p><p>more</p>': "before  after\n\nmore",
    """a<input value="<script>">b<img alt='> <nav> <b>'>c</b>""": "abc",
    "a" + "<nav>b" * 10 + "c</nav>" * 10 + "d": "a\n\nd",
    "a</nav>b<div><nav>c</div>d<nav><div>e</NAV>f": "a\n\nb\n\nd\n\nf",
    "kept<footer><p>never closed": "kept",
    "<head><noscript>hidden</noscript>stray<body>shown": "shown",
    "<b>a <b>b</b> c</b> </i><i><em>d</em></i>": "**a **b** c** **d**",
    "<table><tr><td>one</td><td>two</td></tr></table>": "one two",
    "1 < 2 > 0 &lt;b&gt; &amp;lt; &quot;&copy;&middot; &nbsp;": '1 < 2 > 0 <b> &lt; "©· &nbsp;',
    "<!DOCTYPE html><p>Straße ÉTÉ 😀 $1 \\n": "Straße ÉTÉ 😀 $1 \\n",
}
TITLE_CASES = {
    None: "",
    "<p>No title</p>": "",
    '<meta content="<title>No</title> <!--"><title>Yes</title>': "Yes",
    "<TITLE lang='en'>\n A &amp;amp;  B </Title><title>Second</title>": "A &amp;  B",
    "<!-- <title>Old</title> --><script>'<title>No</title>'</script><title>1 < 2</title>": "1 < 2",
}


def convert(spark, pages, column):
    rows = [{"page_id": page_id, "html": html} for page_id, html in enumerate(pages)]
    converted = values(
        convert_pages(make_input_df(spark, "pages", rows)), "page_id", column
    )
    return {html: text for html, (_, text) in zip(pages, converted, strict=True)}


def test_converts_html_to_markdown(spark):
    assert convert(spark, MARKDOWN_CASES, "markdown") == MARKDOWN_CASES


def test_extracts_first_title_element(spark):
    assert convert(spark, TITLE_CASES, "title") == TITLE_CASES


def test_large_pages_with_unclosed_tags_are_not_truncated(spark):
    pages = [
        "<b><i><a href='x'><div>word " * 30_000,
        "word " * 30_000 + "<b><i><a href='x'><nav>word " * 30_000,
        "<b>" + "<span>word </span>" * 30_000 + "</b>",
        "<p word " * 30_000,
    ]
    assert [
        text.count("word") for text in convert(spark, pages, "markdown").values()
    ] == [30_000] * 4


class VisibleWordParser(HTMLParser):
    HIDING = ("head", "script", "style", "nav", "footer")

    def __init__(self, html):
        super().__init__()
        self.depth, self.words = 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.depth += tag in self.HIDING

    def handle_endtag(self, tag):
        self.depth -= tag in self.HIDING

    def handle_data(self, data):
        if not self.depth:
            self.words += re.findall(r"\w+", data)


def test_sample_page_words_match_html_parser_output(spark, sample_dir):
    html_by_id = dict(values(read_input(spark, sample_dir, "pages"), "page_id", "html"))
    markdown_by_id = dict(
        values(queries.pages_to_markdown(spark, sample_dir), "page_id", "markdown")
    )
    assert markdown_by_id.keys() == html_by_id.keys()
    for page_id, markdown in markdown_by_id.items():
        assert (
            re.findall(r"\w+", markdown)
            == VisibleWordParser(html_by_id[page_id] or "").words
        )


def test_snapshot_load_returns_page_count_and_recovers_from_crash(spark, warehouse):
    def make_scrape_df(*urls):
        return make_input_df(
            spark,
            "scrape_results",
            [
                make_scrape_result(n, "2026-08-31", url, "text")
                for n, url in enumerate(urls)
            ],
        )

    table = Table(warehouse, SNAPSHOT)
    now = datetime(2026, 8, 31, 6)
    assert load_snapshot(table, make_scrape_df("a", "a", "b"), now) == 2
    with stopping(Table, "_insert"):
        load_snapshot(table, make_scrape_df("c"), now)
    assert values(
        Table(simulate_restart(warehouse), SNAPSHOT).read(), "url", "scraped_at"
    ) == [("c", now)]


def test_converted_pages_replace_snapshot_and_are_searchable(spark, tmp_path):
    now = datetime(2026, 8, 31, 6)
    pages = [
        (1, "a", "<title>Old</title>"),
        (3, "a", "<title>Fees</title><h1>Late fees"),
        (4, None, ""),
        (5, "b", "x"),
    ]
    add_parquet_file(
        tmp_path,
        "scraped_content",
        [{"url": "gone", "title": "", "markdown": "fees", "scraped_at": now}],
    )
    rows = [
        dict(zip(("page_id", "url", "html"), page, strict=True))
        for page in [*pages, (6, "b", None)]
    ]

    snapshot_df = queries.page_refresh(spark, add_parquet_file(tmp_path, "pages", rows))

    assert values(snapshot_df, *snapshot_df.columns) == [
        ("a", "Fees", "# Late fees", now),
        ("b", "", "", now),
    ]
    assert values(search_pages(snapshot_df, ["fees"]), "url") == ["a"]


def test_mentions_allow_overlaps_ignore_punctuation_and_match_whole_words(
    spark, tmp_path
):
    names = [
        "Oak Bank",
        "OAK-BANK.",
        "Oak Bank Oak",
        "Oak",
        "Éco",
        "?!",
        None,
        "Absent",
    ]
    invalid_complaint = make_complaint("junk", company="Oak")
    add_parquet_file(
        tmp_path,
        "raw_complaints",
        [*(make_complaint(1, company=name) for name in names), invalid_complaint],
    )
    text = "éco Oaks oak\nbank, Oak Bank oak"
    scrape_results = [
        make_scrape_result(1, "2026-08-30", "a", "Absent"),
        make_scrape_result(2, "2026-08-31", "a", text, "T"),
    ]
    mentions_df = queries.company_page_mentions(
        spark, add_parquet_file(tmp_path, "scrape_results", scrape_results)
    )
    expected = [
        ("oak", "a", "T", 3, 1),
        ("oak bank", "a", "T", 2, 2),
        ("oak bank oak", "a", "T", 2, 1),
    ]
    assert values(mentions_df, *mentions_df.columns) == expected


def test_digest_counts_entities_mentioned_only_in_list_items_and_questions(spark):
    pages = [
        {"url": "a", "markdown": "Lenders:\n- **Alder Loans**"},
        {"url": "b", "markdown": "Who owns Alder Loans?"},
    ]
    entities_df = digest_pages(make_input_df(spark, "scraped_content", pages)).filter(
        "section = 'entity'"
    )
    assert values(entities_df, "subject", "page_count", "statement") == [
        ("Alder Loans", 2, "Alder Loans")
    ]


def test_search_rejects_query_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        search_pages(make_input_df(spark, "scrape_results", []), ["?!"])


def test_digest_extracts_entities_and_themes_with_citations(spark):
    shared_sentence = (
        "Many readers say that Northwind Bank raised its late fees in spring."
    )
    sentence_with_link = (
        "See how [late fees](https://a.example/fees) are **capped** under the new rule."
    )
    pages = {
        "https://a.example/1": f"# Late fees explained\n\n- {shared_sentence} Was this page useful?\n\n{shared_sentence}",
        "https://a.example/2": f"## About the late fees\n{sentence_with_link}\n{shared_sentence}",
        "https://b.example/3": "# Escrow\n\nMany readers say that nothing about the escrow was ever explained.",
        "not a url": "",
    }
    digest_df = digest_pages(
        make_input_df(
            spark,
            "scraped_content",
            [{"url": u, "markdown": m} for u, m in pages.items()],
        )
    )

    top_statements_df = digest_df.filter("statement_rank = 1")
    assert values(
        top_statements_df, "section", "subject_rank", "subject", "page_count"
    ) == [
        ("entity", 1, "Northwind Bank", 2),
        ("overview", 1, "All pages", 3),
        ("overview", 2, "a.example", 2),
        ("overview", 3, "b.example", 1),
        ("theme", 1, "late fees", 2),
    ]
    assert values(
        digest_df.filter("section = 'theme'"),
        "statement",
        "supporting_pages",
        "source_url",
    ) == [
        (shared_sentence, 2, "https://a.example/1"),
        ("See how late fees are capped under the new rule.", 1, "https://a.example/2"),
    ]
    assert (
        f"## Northwind Bank (pages: 2)\n\n- {shared_sentence} ([source](<https://a.example/1>))"
        in render_digest(digest_df)
    )


def test_sample_digest_statements_appear_in_their_source_pages(spark, sample_dir):
    snapshot = run_duckdb(
        sample_dir, build_reference_sql("page_snapshot_load")
    ).to_pylist()
    pages = {
        page["url"]: re.sub(r"\[(.*?)]\(.*?\)", r"\1", page["markdown"]).replace(
            "**", ""
        )
        for page in snapshot
    }
    digest_rows = queries.knowledge_digest(spark, sample_dir).collect()
    assert {row.section for row in digest_rows} == {"overview", "entity", "theme"}
    for row in digest_rows:
        assert row.statement in pages[row.source_url]
        assert row.section == "overview" or row.subject.lower() in row.statement.lower()
        assert row.supporting_pages <= min(
            row.page_count, sum(row.statement in text for text in pages.values())
        )


def test_legal_suffix_is_part_of_company_name_not_a_separate_entity(spark):
    text = "Most of our readers have left Alder Loans, Inc.\nSo we put the question to Birch & Co."
    digest_df = digest_pages(
        make_input_df(
            spark, "scraped_content", [{"url": "https://a.example/", "markdown": text}]
        )
    )
    assert values(digest_df.filter("section = 'entity'"), "subject") == [
        "Alder Loans, Inc",
        "Birch & Co",
    ]
