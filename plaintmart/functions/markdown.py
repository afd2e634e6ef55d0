"""HTML to Markdown conversion using built-in Spark functions.

Each page is tokenized once into the comments, scripts and tags that affect visibility, and the content
between them. Stateful passes track nesting to any depth to remove navigation, footers and unmatched
emphasis tags. Regexes then rewrite the rest. Their quantifiers are possessive and stop at the next tag
of the same type, so an unclosed tag causes neither deep recursion nor repeated scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from plaintmart.functions.arrays import filter_with_state

Rewrite = tuple[str, str]

# Matches from the end of a tag name through the closing bracket. Quoted values may contain brackets.
_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?=[\s/>])(?:[^<>=]++|{_QUOTED_VALUE}|=)*+>"

# Lookahead that captures the href value in group 1, 2 or 3, depending on how it is quoted.
_HREF = rf"""(?=(?:{_QUOTED_VALUE}|(?!\shref\s*=)[^<>])*+\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))"""

# Block-level elements, whose tags act as word boundaries.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|caption|dd|details|div|dl|dt|fieldset|figcaption|figure|footer|form|"
    "h[1-6]|header|hr|legend|main|nav|ol|option|p|pre|section|summary|table|tr|ul"
)

# Boilerplate is removed with its content. A container's closing tag also closes any unclosed children.
_BOILERPLATE_TAGS = "nav|footer"
_CONTAINER_TAGS = (
    f"{_BOILERPLATE_TAGS}|article|aside|blockquote|div|form|header|main|section|table"
)
_BOLD, _ITALIC = "b|strong", "i|em"


def _opening_tag_pattern(tag_names: str) -> str:
    return f"<(?:{tag_names}){_TAG_REST}"


def _tag_pattern(tag_names: str) -> str:
    return f"</?(?:{tag_names}){_TAG_REST}"


def _until_tag_pattern(tag_names: str) -> str:
    """Build a regex that matches everything before the next opening or closing tag in ``tag_names``."""
    return rf"(?:[^<]++|<(?!/?(?:{tag_names})[\s/>]))*+"


def _element_pattern(tag_name: str) -> str:
    """Build a regex that matches a closed element with no nested element of the same name."""
    return rf"{_opening_tag_pattern(tag_name)}{_until_tag_pattern(tag_name)}</{tag_name}\s*>"


_UNRENDERED = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        *(
            rf"{_opening_tag_pattern(n)}.*?(?:</{n}\s*>|\z)"
            for n in ("script", "style")
        ),
    ]
)
_SIGNIFICANT_TAG_START = (
    rf"!--|/?(?:script|style|title|{_CONTAINER_TAGS}|{_BOLD}|{_ITALIC})[\s/>]"
)
_PLAIN_TAG = rf"""<(?!{_SIGNIFICANT_TAG_START})(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?!["'])))*+>"""
_ANY_NAME = "[a-z][a-z0-9:_-]*+"
_ANY_TAG = _tag_pattern(_ANY_NAME)
_TOKEN = rf"(?is)(?:[^<]++|{_PLAIN_TAG})++|{_UNRENDERED}|{_element_pattern('title')}|{_ANY_TAG}|<"

# The head ends at </head> or <body>. If both are missing, it ends before the first content not allowed in a head.
_HEAD_CONTENT = rf"\s++|{_opening_tag_pattern('meta|link|base')}|{_element_pattern('noscript')}|{_element_pattern('template')}"
_HEAD: Rewrite = (
    rf"{_opening_tag_pattern('head')}(?:{_until_tag_pattern('head|body')}(?=</head|<body)|(?:{_HEAD_CONTENT})*+)",
    "",
)

# Wrapper tags directly after a heading or list item tag must not push its text onto a new line.
_WRAPPERS = f"(?: |{_opening_tag_pattern('p|div')})*+"

# Each heading gets six '#' markers and is then trimmed to its level, which takes two passes instead of six.
_HEADING_MARKERS = "|".join(f"{level} ({'#' * level})" for level in range(1, 7))

_CELL_BOUNDARY = f"{_tag_pattern('li|td|th')} ?"

# Each pattern starts with a single-character match, not an alternation, so it is cheap to try at every position.
_MARKUP_REWRITES: tuple[Rewrite, ...] = (
    (r"\s(?:\s++|(?<=[\t\n\f\r]))", " "),
    (_tag_pattern(_BOLD), "**"),
    (_tag_pattern(_ITALIC), "*"),
    (rf"<a{_HREF}{_TAG_REST}({_until_tag_pattern('a')})</a\s*>", "[$4]($1$2$3)"),
    (_opening_tag_pattern("h([1-6])") + _WRAPPERS, "<h$1 ######>"),
    (f"<h(?:{_HEADING_MARKERS})#*+>", "\n\n$1$2$3$4$5$6 "),
    (_opening_tag_pattern("li") + _WRAPPERS, "\n- "),
    (_tag_pattern("br"), "\n"),
    (_tag_pattern(_BLOCK_TAGS), "\n\n"),
    (f"{_CELL_BOUNDARY}(?:{_CELL_BOUNDARY})*+", " "),
    (rf"<(?:/?{_ANY_NAME}{_TAG_REST}|[!?][^<>]*+>)", ""),
    (r"[ \n](?>(?<=\n)| *+\n) *+(?:(\n)[ \n]*+)?", "\n$1"),
)

# HTML entities to decode. The ampersand comes last to prevent double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_WHITE_SPACE = " \t\n\x0b\f\r"


def _apply_rewrites(text: Column, rewrites: Iterable[Rewrite]) -> Column:
    for pattern, replacement in rewrites:
        text = regexp_replace(text, f"(?is){pattern}", replacement)
    return text


def _to_plain_text(text: Column) -> Column:
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return coalesce(btrim(text, lit(_WHITE_SPACE)), lit(""))


def _tokenize(html: str) -> Column:
    """Return rendered tokens as (text, tag) structs. ``tag`` is set for container and emphasis tags, e.g. 'b' or '/nav'."""

    def parse_token(text: Column) -> Column:
        # Escape '<' in quoted attribute values so that later patterns don't mistake it for a tag.
        escaped = when(
            text.rlike(rf"(?is)^{_ANY_TAG}\z"), regexp_replace(text, "(?<!^)<", "&lt;")
        ).otherwise(text)
        tag = regexp_extract(
            text, rf"(?is)^<(/?(?:{_CONTAINER_TAGS}|{_BOLD}|{_ITALIC})){_TAG_REST}\z", 1
        )
        return struct(escaped.alias("text"), lower(tag).alias("tag"))

    tokens = regexp_extract_all(html, lit(_TOKEN), 0)
    rendered = F.filter(
        tokens, lambda text: ~text.rlike(r"(?i)^<(?:!--|(?:script|style|title)[\s/>])")
    )
    return transform(rendered, parse_token)


def _remove_boilerplate(tokens: Column) -> Column:
    """Remove nav and footer content.

    The state is a stack of open containers, innermost first, e.g. '-div -nav +main ', where '-' means hidden.
    """

    def update_stack(open_tags: Column, token: Column) -> Column:
        is_hidden = open_tags.startswith("-") | token.tag.isin(
            _BOILERPLATE_TAGS.split("|")
        )
        pushed_stack = concat(
            when(is_hidden, "-").otherwise("+"), token.tag, lit(" "), open_tags
        )
        match_pos = position(concat(substr(token.tag, lit(2)), lit(" ")), open_tags)
        return (
            when(token.tag.isin(_CONTAINER_TAGS.split("|")), pushed_stack)
            .when(
                token.tag.startswith("/") & (match_pos > 0),
                substr(open_tags, match_pos + length(token.tag)),
            )
            .otherwise(open_tags)
        )

    return filter_with_state(
        tokens, lit(""), update_stack, lambda open_tags, _: ~open_tags.startswith("-")
    )


def _remove_unmatched_emphasis(tokens: Column, opens: str, closes: str) -> Column:
    """Remove emphasis tags prefixed with ``closes`` that have no preceding match prefixed with ``opens``.

    The state holds the bold and italic nesting depths.
    """

    def update_depths(depths: Column, token: Column) -> list[Column]:
        def is_tag(prefix: str, tag_names: str) -> Column:
            return token.tag.isin(
                [prefix + name for name in tag_names.split("|")]
            ).cast("int")

        emphasis_tags = enumerate((_BOLD, _ITALIC))
        return [
            depths[i] + is_tag(opens, tag_names) - is_tag(closes, tag_names)
            for i, tag_names in emphasis_tags
        ]

    return filter_with_state(
        tokens,
        lit([0, 0]),
        lambda depths, token: array(
            *(greatest(depth, lit(0)) for depth in update_depths(depths, token))
        ),
        lambda depths, token: least(*update_depths(depths, token)) >= 0,
    )


def html_title(html: str) -> Column:
    """Extract the text of the first title element, or '' if there is none."""
    prefix = (
        rf"(?:[^<]++|{_UNRENDERED}|(?!{_element_pattern('title')})(?:{_ANY_TAG}|<))*+"
    )
    return _to_plain_text(
        regexp_extract(
            html,
            f"(?is)^{prefix}{_opening_tag_pattern('title')}({_until_tag_pattern('title')})",
            1,
        )
    )


def html_to_markdown(html: str) -> Column:
    """Convert a page to Markdown, dropping its head, navigation and footer. Null input returns ''.

    As in a browser, an unclosed nav or footer extends to the end of its parent container.
    """
    visible = _remove_unmatched_emphasis(
        _remove_boilerplate(_tokenize(html)), opens="", closes="/"
    )
    balanced = reverse(
        _remove_unmatched_emphasis(reverse(visible), opens="/", closes="")
    )
    return _to_plain_text(
        _apply_rewrites(array_join(balanced.text, ""), [_HEAD, *_MARKUP_REWRITES])
    )
