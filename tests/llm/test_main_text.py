"""Test main text extraction on synthetic page layouts, and on sample pages against an HTML parser."""

from html.parser import HTMLParser

import pytest

from plaintmart.llm import queries
from plaintmart.llm.main_text import extract_main_text
from plaintmart.operators.frames import create_dataframe
from tests.llm.corpora import collect_sorted, stored_rows

FIRST = "The council met on Monday, and after a long debate, it voted to mend the bridge. Work starts in May."
SECOND_PARAGRAPH = "Residents, who had waited for years, were glad. Some, however, fear the noise and the detours."
BODY_HTML = f"<p>{FIRST}</p><h2>Reactions</h2><p>{SECOND_PARAGRAPH}<p>Yes.<ul><li>Cost<li>Time</ul>"
ARTICLE_TEXT = "\n\n".join(
    ["Bridge", FIRST, "Reactions", SECOND_PARAGRAPH, "Yes.", "Cost", "Time"]
)
MENU_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>News, sport and weather.</a></ul>"
)
COMMENTS_HTML = (
    "<p>I was there, and I must say, nobody asked us. Not once, not ever, and that is a fact.</p>"
    * 6
)
NESTED_COMMENTS_HTML = (
    COMMENTS_HTML.replace("<p>", "<div><b>A reader</b><p>").replace("</p>", "</div>")
    * 3
)

LAYOUTS = {
    "landmarks": f"""<!DOCTYPE html><head><title>Bridge | Paper</title><body><header><h1>Paper</h1></header>
        <nav>{MENU_HTML}</nav><main><article><header><h1>Bridge</h1><p>By a reporter</header><section>{BODY_HTML}</section>
        <div class="ad-slot">Buy now, pay later.</div><footer>Tags</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>
        <form><p>Sign up, today.<input></form><div role="dialog">We use cookies, of course.</div><footer>Imprint""",
    "named containers": f"""<div class="page with-sidebar"><div id="siteHeader">Paper</div>
        <div class="post"><h1>Bridge</h1><div class="body">{BODY_HTML}</div></div>
        <div class="sidebar"><p>About us, in brief.</div><div class="cookie-notice">We use cookies.</div></div>""",
    "meaningless names": f"""<div class="q">{MENU_HTML}</div><div class="w"><p>Offer ends soon!</div>
        <div class="e"><h1>Bridge</h1>{BODY_HTML}</div><div class="r"><h3>More</h3>{MENU_HTML}</div>
        <div class="t">© Paper.</div>""",
    "no names": f"<div>{MENU_HTML}</div><div><div><h1>Bridge</h1>{BODY_HTML}</div></div><div>© Paper, 2024.</div>",
    "numbered boxes": f"""<div id=b1><p>We use cookies, of course.</div><div id=b2><h1>Bridge</h1>{BODY_HTML}</div>
        <div id=b3>{NESTED_COMMENTS_HTML}</div><div id=b4><p>© Paper, 2024.</div>""",
    "boxes that are all alike": f"""<div><p>We use cookies, of course.</div><div><h1>Bridge</h1>{BODY_HTML}</div>
        <div>{NESTED_COMMENTS_HTML}</div><div><p>© Paper, 2024.</div>""",
    "unnamed comments": f"""<main><article><h1>Bridge</h1>{BODY_HTML}<article>{COMMENTS_HTML}</article></article>
        <section><h2>Your say</h2>{NESTED_COMMENTS_HTML}</section></main>""",
    "classes that name topics": f"""<div class="wrap no-ads"><div class="post category-social tag-cookies">
        <h1>Bridge</h1>{BODY_HTML}</div></div><div class="comments">{COMMENTS_HTML}</div>""",
    "a sponsored article": f"""<article class=sponsored><h1>Bridge</h1>{BODY_HTML}</article><div id=comments>{COMMENTS_HTML}""",
    "a layout without a title": f"""<div class="layout-with-sidebar"><div class="story"><h2>Bridge</h2>{BODY_HTML}</div>
        <div class="sidebar"><p>About us, in brief.</div></div>""",
    "names run together": f"""<article><h1>Bridge</h1>{BODY_HTML}<div class="adslot">Buy now, pay later.</div>
        <ol class="commentlist"><li>{COMMENTS_HTML}</ol><div id="respond"><p>Have your say.</div></article>""",
    "the site's name as title": f"<div id=top><h1>Paper</h1>{MENU_HTML}</div><div class=entry><h2>Bridge</h2>{BODY_HTML}</div>",
    "a form around everything": f"<form><div>{MENU_HTML}</div><div id='x'><h1>Bridge</h1>{BODY_HTML}</div></form>",
    "table": f"<table><tr><td class=l>{MENU_HTML}<td class=m><h1>Bridge</h1>{BODY_HTML}<tr><td class=f>© Paper.</table>",
}

MARKUP_CASES = {
    None: "",
    "": "",
    f"<nav>{MENU_HTML}</nav><footer>Only furniture, nothing else.</footer>": "",
    "No tags at all.": "No tags at all.",
    "<p> a\n\tb<br>c&nbsp; d </p><p>&nbsp;</p><p>e": "a b c d\n\ne",
    "<p>&lt;b&gt; &amp;lt; &#233;&#x1F600;&eacute; 1 < 2": "<b> &lt; é😀é 1 < 2",
    "<p>un<b>broken</b> <a href='/x'>link</a>, in a sentence<b><p>next": "unbroken link, in a sentence\n\nnext",
    """<p>a<script>"</p><p>x"</script>b<!-- <p> -->c<style>p{}</style>""": "abc",
    """<P>before <img alt="<!-- >"> after</P></div></span>""": "before after",
    "<p>shown<span hidden>no</span><span style='display: none'>no</span><script>never closed": "shown",
    "<h1>Mismatched</h2><p>Ends.": "Mismatched\n\nEnds.",
    "<p>&#" + "9" * 5000 + ";": "�",
    f"<div><div><p>{FIRST}</div><div><p>Yes.</div></div><div class=x>No.": f"{FIRST}\n\nYes.",
    f"<article><h1>Brief</h1><p>Shut</article><div><p>{FIRST * 6}</div>": "Brief\n\nShut",
    f"<article><h1>Brief</h1></article><div><p>{FIRST * 6}</div>": f"Brief\n\n{FIRST * 6}",
    "<p>same<p>same<p>same": "same\n\nsame\n\nsame",
}


def extract(spark, pages) -> list[str]:
    pages_df = create_dataframe(
        spark, {"page_id": "bigint", "html": "string"}, enumerate(pages)
    )
    return [row.text for row in collect_sorted(extract_main_text(pages_df), "page_id")]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(spark, layout):
    assert extract(spark, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_converts_markup_to_plain_text_blocks(spark):
    assert (
        dict(zip(MARKUP_CASES, extract(spark, MARKUP_CASES), strict=True))
        == MARKUP_CASES
    )


def test_large_and_deeply_nested_pages_are_not_truncated(spark):
    pages = [
        "<p>word" * 50_000,
        "<article>" + "<div><b>word" * 30_000,
        "<p>" + "<i>word</u>" * 50_000,
    ]
    assert [text.count("word") for text in extract(spark, pages)] == [
        50_000,
        30_000,
        50_000,
    ]


class ArticleBlockParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.blocks = []
        self.feed(html[html.index("<article>") : html.index("</article>")])
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("h1", "p"):
            self.blocks.append("")

    def handle_data(self, data):
        self.blocks[-1] += data


def test_sample_page_text_matches_reference_parser(spark, sample_dir):
    extracted = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_main_text(spark, sample_dir).collect()
    }
    for page in stored_rows(sample_dir, "pages"):
        text = "\n\n".join(
            " ".join(block.split())
            for block in ArticleBlockParser(page["html"]).blocks
            if block.strip()
        )
        assert extracted[page["page_id"]] == (text, len(text))
