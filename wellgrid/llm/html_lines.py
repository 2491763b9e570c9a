"""Executor-side HTML parser that extracts visible text lines and classifies them by markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

UNMARKED, ARTICLE, FURNITURE = 0, 1, 2

# HTML elements grouped by how they are rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Tags, roles and class or id tokens that indicate boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply search share "
    "sharing side sidebar social sponsor sponsored subscribe toolbar topbar".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b", re.I
)
# Classes with these prefixes describe a state or topic rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|without|tag|category)[-_]", re.I
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Line:
    text: str
    tag: str
    linked: bool
    kind: int = UNMARKED


@dataclass(slots=True)
class Element:
    """An HTML element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    start: int
    kind: int = UNMARKED
    unseen: bool = False
    block: str = ""
    stop: int = 0


@dataclass
class Page:
    """A parsed page. ``elements`` lists the block elements in post-order (children first)."""

    lines: list[Line] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_html(markup: str) -> Page:
    """Parse HTML leniently. Unclosed elements end with their parent; stray end tags are ignored."""
    parser, position = _PageParser(), 0
    for token in _MARKUP_PATTERN.finditer(markup):
        parser.text(markup[position : token.start()])
        position = token.end()
        if token[2]:
            parser.close(token[3].lower())
        elif token[3]:
            parser.open(token[3].lower(), token[4])
    parser.text(markup[position:])
    parser.close("")
    _classify_lines(parser.page)
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._stack = [Element("", 0)]
        self._open = Counter([""])
        self._parts, self._link_size = [], 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].unseen:
            self._parts.append(text := html.unescape(raw_text))
            if self._open["a"]:
                self._link_size += len(text.strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        is_inline = tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS
        if not is_inline:
            if tag not in _VOID_TAGS and self._stack[-1].block in _PARAGRAPH_TAGS:
                self.close(self._stack[-1].block)
            if self._stack[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].block)
            self._end_line()
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith(('"/', "'/", " /"))
            or raw_attrs == "/"
        ):
            return
        kind, is_hidden = self._judge(tag, raw_attrs)
        parent = self._stack[-1]
        is_hidden = is_hidden or parent.unseen or (is_inline and kind == FURNITURE)
        self._stack.append(
            Element(
                tag,
                len(self.page.lines),
                kind,
                is_hidden,
                parent.block if is_inline else tag,
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open[tag]:
            self._end_line()
        while self._open[tag]:
            element = self._stack[-1]
            if element.block == element.tag:
                self._end_line()
                element.stop = len(self.page.lines)
                self.page.elements.append(element)
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                break

    def _end_line(self) -> None:
        if self._parts and not self._stack[-1].unseen:
            if text := " ".join("".join(self._parts).split()):
                self.page.lines.append(
                    Line(text, self._stack[-1].block, 2 * self._link_size > len(text))
                )
            self._parts, self._link_size = [], 0

    def _judge(self, tag: str, raw_attrs: str) -> tuple[int, bool]:
        """Classify an element by its tag and attributes, returning ``(kind, is_hidden)``."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        if tag in ("html", "body") or self._open["pre"] or self._open["code"]:
            return UNMARKED, tag in _NON_TEXT_TAGS
        # Ignore heading ids, which are generated from the heading text.
        name_attrs = (
            ("class", "role")
            if tag in _HEADING_TAGS
            else ("class", "role", "id", "itemprop")
        )
        names = " ".join(
            n
            for key in name_attrs
            for n in attrs.get(key, "").split()
            if not _MODIFIER_CLASS_PATTERN.search(n)
        )
        name_tokens = {tag, *map(str.lower, _NAME_PART_PATTERN.findall(names))}
        is_site_header = "header" in name_tokens and not (
            self._open["article"]
            or self._open["main"]
            or name_tokens & {"article", "entry", "post", "story"}
        )
        if (
            tag in _BOILERPLATE_TAGS
            or is_site_header
            or (tag != "main" and name_tokens & _BOILERPLATE_NAMES)
        ):
            kind = FURNITURE
        elif {tag, attrs.get("role")} & {
            "article",
            "main",
        } or _ARTICLE_NAME_PATTERN.search(names):
            kind = ARTICLE
        else:
            kind = UNMARKED
        return kind, is_hidden or tag in _NON_TEXT_TAGS


def _classify_lines(page: Page) -> None:
    """Label lines as article content or boilerplate (``FURNITURE``) in place.

    A boilerplate element takes precedence unless it wraps the headline and most of the page.
    """
    total_chars = sum(len(line.text) for line in page.lines)
    for kind in (ARTICLE, FURNITURE):
        first_marked_index = len(page.lines)
        for element in reversed(page.elements):
            if element.kind != kind or element.start >= first_marked_index:
                continue
            lines = page.lines[element.start : element.stop]
            covers_most_text = 2 * sum(len(line.text) for line in lines) > total_chars
            is_page_wrapper = covers_most_text and {"h1", "p"} <= {
                line.tag for line in lines
            }
            if kind == ARTICLE or not is_page_wrapper:
                first_marked_index = element.start
                for line in lines:
                    line.kind = kind
    for line in page.lines:
        if line.linked and line.kind == UNMARKED and line.tag not in _PARAGRAPH_TAGS:
            line.kind = FURNITURE
