"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share a path from the root, and that path contains long, punctuated text. Menus
and teasers spread short text over other paths. For each page:

1. Text length and punctuation are summed per path, excluding link text from the length, and normalized
   by the number of blocks and containers they span.
2. Both ratios are smoothed over the path tree, which boosts an article's headings and short lists.
3. The ratios are combined into one score, and paths scoring close to the page's maximum are selected.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from plaintmart.llm.arrays import to_struct_array
from plaintmart.llm.markup import HEADING_TAGS, PROSE_TAGS, Page, TagPath, parse_page
from plaintmart.llm.tasks import with_text_fields

# Words in a class or id that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination sidebar aside widget footer foot masthead cookie cookies consent notice "
    "newsletter subscribe signup login share social related popup modal comment comments reply replies respond "
    "disqus gdpr adsbygoogle".split()
)

# Words after a qualifier describe an element's contents or topic, not its role, as in "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset("with without has no category tag topic".split())

# Decay factor applied when a ratio propagates from a container to its parent.
OUTWARD_DECAY = 0.3

# Weight of text outside the page's article or main element, if it has one. The weight drops to zero when that
# element contains both the title and body text.
UNMARKED_WEIGHT = 0.1

# Weight of text outside the innermost container that has the title and more text than a tagline.
UNTITLED_WEIGHT = 0.3
MIN_TITLED_CHARS = 150

MAX_LINK_DENSITY = 0.6

_PUNCTUATION = re.compile("[.,;:!?、。，；：！？،؛؟।]")
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CONTAINER_SUFFIX = re.compile(
    "(?:list|box|slot|unit|area|form|block|wrap|wrapper|container|section)$"
)


@dataclass(slots=True)
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    chars_within: int = 0
    link_chars_within: int = 0
    holds_main: bool = False
    is_titled: bool = False
    is_marked: bool = False
    in_article: bool = False
    in_header: bool = False
    is_furniture: bool = False


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``text``: the blocks of ``html`` whose paths score at least ``threshold`` times the page's top score.

    Character references are decoded, and whitespace within a block is collapsed. Blocks keep their order
    and are separated by a blank line. A null, empty or boilerplate-only page yields ``''``.
    Malformed HTML is parsed on a best-effort basis, with no limit on length or nesting depth.
    """

    def extract_batch(html_batch: pa.Array) -> pa.StructArray:
        texts = (
            _select_main_text(parse_page(html or ""), threshold)
            for html in html_batch.to_pylist()
        )
        return to_struct_array(text=pa.array(texts, pa.string()))

    return with_text_fields(pages, "html", {"text": "string"}, extract_batch)


def _select_main_text(page: Page, threshold: float) -> str:
    path_stats = _compute_path_stats(page)
    eligible = {
        path: stats
        for path, stats in path_stats.items()
        if _is_content_candidate(path, stats)
    }
    unmarked_weight = _unmarked_weight(eligible)
    scale = {}
    for path, stats in eligible.items():
        fragmentation = stats.blocks * min(stats.blocks, (path.parent or path).elements)
        weight = 1 if stats.is_marked else unmarked_weight
        scale[path] = (
            weight
            * (1 if stats.is_titled else UNTITLED_WEIGHT)
            / math.sqrt(fragmentation)
        )
    text_ratio = _smooth_ratios(
        {path: (stats.chars + 1) * scale[path] for path, stats in eligible.items()},
        path_stats,
    )
    punct_ratio = _smooth_ratios(
        {path: (stats.marks + 1) * scale[path] for path, stats in eligible.items()},
        path_stats,
    )
    scores = {
        path: math.sqrt(text_ratio[path] * punct_ratio[path]) for path in eligible
    }

    cutoff = threshold * max(scores.values(), default=0)
    # Lower the cutoff for the title, which is often one level above the body text.
    selected = {
        path
        for path in scores
        if scores[path]
        >= cutoff * (OUTWARD_DECAY if _is_title(path, path_stats) else 1)
    }
    return "\n\n".join(block.text for block in page.blocks if block.path in selected)


def _unmarked_weight(eligible: dict[TagPath, _PathStats]) -> float:
    marked_paths = [path for path, stats in eligible.items() if stats.is_marked]
    titled_tags = {path.tag for path in marked_paths if eligible[path].is_titled}
    if "h1" in titled_tags and titled_tags - HEADING_TAGS:
        return 0
    return UNMARKED_WEIGHT if marked_paths else 1


def _is_title(path: TagPath, path_stats: dict[TagPath, _PathStats]) -> bool:
    """Check whether ``path`` is an ``h1``, excluding likely site names, which have only navigation next to them."""
    parent = path_stats[path.parent or path]
    in_masthead = not parent.is_marked and parent.chars_within < min(
        MIN_TITLED_CHARS, parent.link_chars_within / 2
    )
    return path.tag == "h1" and not in_masthead


def _compute_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = {
        path: _PathStats(holds_main=path.tag == "main") for path in page.paths
    }
    for path, text, link_chars in page.blocks:
        stats = path_stats[path]
        stats.blocks += 1
        stats.chars += len(text) - link_chars
        stats.link_chars += link_chars
        stats.marks += len(_PUNCTUATION.findall(text))

    for path in reversed(page.paths):
        stats = path_stats[path]
        stats.chars_within += stats.chars
        stats.link_chars_within += stats.link_chars
        if parent := path_stats.get(path.parent):
            parent.chars_within += stats.chars_within
            parent.link_chars_within += stats.link_chars_within
            parent.holds_main |= stats.holds_main
    _propagate_ancestor_context(path_stats)
    return path_stats


def _parse_label_words(label: str) -> frozenset[str]:
    """Extract the class and id words that describe an element's role: "commentlist no-ads" yields "comment"."""
    names = (map(str.lower, _NAME.findall(name)) for name in label.split())
    words = (
        word
        for name in names
        for word in takewhile(lambda word: word not in QUALIFIERS, name)
    )
    return frozenset(_CONTAINER_SUFFIX.sub("", word) for word in words)


def _propagate_ancestor_context(path_stats: dict[TagPath, _PathStats]) -> None:
    """Set each path's context flags in place, propagating them from ancestors to descendants."""
    root, *descendants = path_stats
    titled_paths = [
        path
        for path in descendants
        if path.has_title
        and (path.tag == "article" or path_stats[path].chars_within >= MIN_TITLED_CHARS)
    ]
    innermost = set(titled_paths) - {path.parent for path in titled_paths}
    only_article = next(
        (path for path in innermost if path.tag == "article" and len(innermost) == 1),
        None,
    )
    for path in descendants:
        stats = path_stats[path]
        parent = path_stats[path.parent]
        names = _parse_label_words(path.label)
        is_header = path.tag == "header" or "header" in names
        maybe_boilerplate = (
            path.tag == "form"
            or bool(names & BOILERPLATE_NAMES)
            or (is_header and not parent.is_marked)
        )
        # Treat a form or a "sidebar-left" layout as a page wrapper if it contains the title and most of the text.
        # The same applies to the only article with a title, regardless of its class or id.
        has_most_text = 2 * stats.chars_within > path_stats[root].chars_within
        wraps_page = (
            stats.holds_main
            or (path.has_title and has_most_text)
            or path is only_article
        )
        # Treat a nested article with no title as a user comment.
        is_comment = path.tag == "article" and parent.in_article and not path.has_title
        stats.is_furniture = (
            parent.is_furniture
            or is_comment
            or (maybe_boilerplate and (is_header or not wraps_page))
        )
        stats.in_article = parent.in_article or path.tag == "article"
        stats.is_marked = parent.is_marked or path.tag in ("article", "main")
        stats.is_titled = parent.is_titled or path in innermost
        stats.in_header = parent.in_header or is_header


def _is_content_candidate(path: TagPath, stats: _PathStats) -> bool:
    is_prose = not stats.in_header and stats.link_chars <= MAX_LINK_DENSITY * (
        stats.chars + stats.link_chars
    )
    return (
        stats.blocks > 0
        and not stats.is_furniture
        and (is_prose or path.tag in HEADING_TAGS)
    )


def _smooth_ratios(
    ratios: dict[TagPath, float], path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Propagate the maximum ratio up the tree, decaying at each standalone container, and then back down."""
    smoothed = {path: ratios.get(path, 0.0) for path in path_stats}
    _, *descendants = path_stats
    for path in reversed(descendants):
        no_decay = (
            path.tag in PROSE_TAGS
            or path.elements > path.parent.elements
            or path_stats[path.parent].in_article
        )
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * (1 if no_decay else OUTWARD_DECAY)
        )
    for path in descendants:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed
