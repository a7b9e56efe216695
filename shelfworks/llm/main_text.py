"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces a list of lines, with blank lines at container boundaries and in
place of boilerplate. Text density is the sum of text lengths over a sliding window of lines. An
article appears as a dense region that starts where the density rises and ends where it drops to
zero. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shelfworks.llm.columns import PassthroughColumns

# HTML tags grouped by their role in extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "td th tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset figure footer form header main menu "
    "nav section table".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Tags that may enclose the article. A higher value means a narrower scope.
_SCOPE_PRIORITIES = {"article": 2, "main": 1}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class with one of these words describes a layout or a topic, as in "has-sidebar".
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
# Headings that start a boilerplate section, optionally including a count.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""[\W\d]*(?:(?:reader\ |user\ )?comments?|kommentare?|commentaires?|comentarios?|replies
    | leave\ a\ (?:comment|reply)|(?:related|popular|recent)\ (?:articles|posts|stories)
    | most\ read|advertisements?|sponsored(?:\ content|\ links)?)[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Minimum length for a run of text without markup to count as prose rather than a label.
_MIN_PROSE_CHARS = 40

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass(frozen=True)
class LineBlockConfig:
    """Sliding window size and text density thresholds.

    A region is kept if its peak density reaches both ``surge`` characters and ``peak_share`` of the
    page's maximum. The densest region is always kept, so very short articles are still extracted.
    """

    window: int = 3
    surge: int = 86
    peak_share: float = 0.3


class _HtmlToken(NamedTuple):
    """A run of decoded text and the tag that follows it."""

    text: str
    name: str
    closing: bool
    attributes: str


class _Line(NamedTuple):
    text: str = ""
    scope: int = 0
    is_title: bool = False


class _Element(NamedTuple):
    name: str = ""
    furniture: str = ""
    scope: int = 0
    in_link: bool = False
    lines_before: int = 0


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract the article from each page's ``html`` into ``text``, with its length in ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to a single
    space, and blocks are separated by a blank line.

    Null or empty HTML, or a page without an article, yields an empty string. Malformed markup is
    parsed on a best-effort basis, and pages are parsed in linear time without truncation. Regions
    tied for the highest density are all kept. Each input row, including duplicates, yields one
    output row, and empty input yields empty output. Other columns pass through unless their names
    collide with an output column.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        sources = (
            page.as_py().decode(errors="replace") for page in html.cast(pa.binary())
        )
        return pa.array([main_text(source, config) for source in sources], pa.string())

    passthrough = PassthroughColumns(pages, ("text", "n_chars"))
    text = extract(expr("coalesce(html, '')")).alias("text")
    extracted = pages.select(expr(passthrough.packed), text)
    return passthrough.with_results(
        extracted.selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def main_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the article text from a single HTML page."""
    tokens = list(_tokenize_html(html))
    lines = list(_extract_lines(tokens, set()))
    # If the title was stripped, the article may have been too. Retry, keeping content wrappers.
    if not any(line.is_title for line in lines) and (
        wrappers := _find_content_wrappers(tokens, config)
    ):
        lines = list(_extract_lines(tokens, wrappers))
    lines = _restrict_to_article(lines)
    lengths = [len(line.text) - line.text.count(" ") for line in lines]
    paragraphs = (
        line.text
        for start, end in _find_dense_regions(lengths, config)
        for line in lines[start:end]
    )
    return "\n\n".join(filter(None, paragraphs))


def _restrict_to_article(lines: list[_Line]) -> list[_Line]:
    """Blank out lines outside the narrowest scope with the title or at least half of the text."""
    total_chars = sum(len(line.text) for line in lines)
    for scope in _SCOPE_PRIORITIES.values():
        scoped_lines = [line if line.scope >= scope else _Line() for line in lines]
        scoped_chars = sum(len(line.text) for line in scoped_lines)
        if 2 * scoped_chars >= total_chars or any(
            line.is_title for line in scoped_lines
        ):
            return scoped_lines
    return lines


def _find_dense_regions(
    lengths: Sequence[int], config: LineBlockConfig
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each region whose peak density meets the threshold."""
    densities = [sum(lengths[i : i + config.window]) for i in range(len(lengths))]
    max_density = max(densities, default=0)
    threshold = min(max_density, max(config.surge, config.peak_share * max_density))
    start = 0
    for has_text, region in groupby(densities, bool):
        region_densities = list(region)
        if has_text and max(region_densities) >= threshold:
            yield start, start + len(region_densities)
        start += len(region_densities)


def _find_content_wrappers(
    tokens: Sequence[_HtmlToken], config: LineBlockConfig
) -> set[int]:
    """Return the start token indices of containers with a title and most of the page's prose."""
    lengths = (len(token.text.strip()) for token in tokens)
    cumulative_chars = list(
        accumulate(length * (length >= _MIN_PROSE_CHARS) for length in lengths)
    )
    threshold = max(cumulative_chars[-1] / 2, config.surge)
    open_positions = defaultdict(list)
    wrappers = set()
    last_title_pos = -1
    for i, (_, tag, is_closing, _) in enumerate(tokens):
        if tag == "h1":
            last_title_pos = i
        elif tag in _CONTAINER_TAGS and not is_closing:
            open_positions[tag].append(i)
        elif open_positions.get(tag):
            start = open_positions[tag].pop()
            if (
                start < last_title_pos
                and cumulative_chars[i] - cumulative_chars[start] > threshold
            ):
                wrappers.add(start)
    return wrappers


def _extract_lines(tokens: Sequence[_HtmlToken], wrappers: set[int]) -> Iterator[_Line]:
    """Strip markup and boilerplate, yielding one line per block and blank lines at boundaries."""
    open_elements, open_tags = [_Element()], Counter()
    parts = []
    link_chars = 0
    after_break = False
    n_lines = 0
    for i, (text, tag, is_closing, attributes) in enumerate(tokens):
        parent = open_elements[-1]
        if text and not parent.furniture:
            parts.append(text)
            link_chars += len(text.strip()) * parent.in_link
            after_break = after_break and text.isspace()
        n_blanks = int(tag in _CONTAINER_TAGS and not parent.furniture)
        if (
            tag in _PARAGRAPH_TAGS
            or tag in _CONTAINER_TAGS
            or tag == "br"
            and after_break
        ):
            line = " ".join("".join(parts).split())
            # Outside prose, treat a line with high link density as a menu entry.
            is_prose = (
                open_tags["p"] or open_tags["h1"] or parent.scope and tag[0] == "h"
            )
            if _is_boilerplate_heading(line, open_elements, n_lines):
                open_elements[-2] = open_elements[-2]._replace(furniture="heading")
            elif line and (
                is_prose or link_chars <= 0.8 * (len(line) - line.count(" "))
            ):
                n_lines += 1
                yield _Line(line, parent.scope, open_tags["h1"] > 0)
            elif line:
                n_blanks += 1
            parts, link_chars = [], 0
        if tag == "br":
            parts.append(" ")
            after_break = True
        elif is_closing and open_tags[tag]:
            while (closed := open_elements.pop()).name != tag:
                open_tags[closed.name] -= 1
            open_tags[tag] -= 1
            # The end of a multi-block container is a stronger boundary, so add an extra blank line.
            n_blanks += tag in _CONTAINER_TAGS and n_lines - closed.lines_before > 1
        elif tag and not (
            is_closing or tag in _VOID_TAGS or _SELF_CLOSING_PATTERN.search(attributes)
        ):
            open_elements.append(
                _create_element(tag, attributes, parent, n_lines, i in wrappers)
            )
            open_tags[tag] += 1
        # Skip blank lines within an article so embedded elements do not split it into regions.
        if not (parent.scope and open_elements[-1].scope == parent.scope):
            yield from [_Line()] * n_blanks


def _is_boilerplate_heading(
    line: str, open_elements: Sequence[_Element], lines_before: int
) -> bool:
    """Check whether a line is a boilerplate heading (e.g. "3 comments") that starts its section."""
    if open_elements[-1].name not in _SUBHEADING_TAGS:
        return False
    section = open_elements[-2]
    starts_section = (
        section.name in ("div", "section") and section.lines_before == lines_before
    )
    return starts_section and bool(_BOILERPLATE_HEADING_PATTERN.fullmatch(line))


def _tokenize_html(html: str) -> Iterator[_HtmlToken]:
    offset = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        _, slash, tag, attributes = markup.groups("")
        yield _HtmlToken(
            _decode_entities(html[offset : markup.start()]),
            tag.lower(),
            bool(slash),
            attributes,
        )
        offset = markup.end()
    yield _HtmlToken(_decode_entities(html[offset:]), "body", True, "")


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references to avoid Python's integer string conversion limit.
    # Eight significant digits are already outside the Unicode range.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _create_element(
    tag: str, attributes: str, parent: _Element, lines_before: int, is_wrapper: bool
) -> _Element:
    """Create an element with the state it inherits from its parent.

    ``furniture`` records why the element or an ancestor was classified as boilerplate.
    """
    inherited_reason = parent.furniture
    # A page-wide form or an unclosed menu must not mark the article as boilerplate.
    if (
        tag == "main"
        or tag == "article"
        and inherited_reason in ("form", "header", "nav")
    ):
        inherited_reason = ""
    boilerplate_reason = (
        tag if tag in _BOILERPLATE_TAGS and not (is_wrapper and tag == "form") else ""
    )
    # Skip wrappers, whose classes describe the page layout (e.g. "sidebar-left").
    if attributes and not (
        boilerplate_reason or is_wrapper or tag in ("html", "body", "main")
    ):
        boilerplate_reason = _find_boilerplate_keyword(attributes)
    if boilerplate_reason == "header" and parent.scope:
        boilerplate_reason = ""
    # Links do not nest, and an unclosed link ends with its paragraph.
    in_link = (
        tag == "a" and "href" in attributes.lower() or parent.in_link and tag != "p"
    )
    scope = max(parent.scope, _SCOPE_PRIORITIES.get(tag, 0))
    return _Element(
        tag, inherited_reason or boilerplate_reason, scope, in_link, lines_before
    )


def _find_boilerplate_keyword(attributes: str) -> str:
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return "hidden"
        if name in ("class", "id", "role"):
            for label in value.split():
                words = {word.lower() for word in _NAME_PART_PATTERN.findall(label)}
                if words & _BOILERPLATE_KEYWORDS and not words & _QUALIFIERS:
                    return min(words & _BOILERPLATE_KEYWORDS)
    return ""
