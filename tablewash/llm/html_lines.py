"""Split a page into lines, one per text block, using the standard library's event-based HTML parser.

No DOM tree is built. Each element is recorded only as the range of lines it spans.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article div main section td".split())
_BLOCKS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address aside blockquote body caption center dd details dialog dl dt fieldset figcaption figure footer form "
        "header hgroup hr html legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that a start tag implicitly closes, as in browsers, unless a nested list or table is still open.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_LISTS_AND_TABLES = frozenset("dl menu ol table ul".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_BOILERPLATE_EXEMPT_TAGS = HEADINGS | {"body", "html", "main"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numbers this long can exceed Python's integer parsing limit, and no code point needs that many digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{640,};?")


@dataclass(slots=True)
class Line:
    """A text block with its link character count and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    is_heading: bool


@dataclass(slots=True)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    is_furniture: bool
    is_silent: bool
    parent: "Element | None"
    first: int
    end: int = 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's non-blank lines and the block elements containing them, children before parents."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("�", html))
    parser.close()
    return parser.lines, parser.elements


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[str, bool, bool]:
    """Return an element's classes, whether it is labelled as boilerplate, and whether it is hidden."""
    values = {name: value or "" for name, value in attributes}
    labels = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    has_boilerplate_label = not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(labels))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return values.get("class", ""), has_boilerplate_label, is_hidden


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        parent = self._open[-1] if self._open else None
        is_parent_suppressed = parent is not None and parent.is_silent
        if (tag in _BLOCKS or tag == "br") and not is_parent_suppressed:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        classes, has_boilerplate_label, is_hidden = (
            _parse_attributes(attrs) if attrs else ("", False, False)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or has_boilerplate_label
            and tag not in _BOILERPLATE_EXEMPT_TAGS
        )
        is_inline_boilerplate = (
            is_boilerplate and tag not in _BLOCKS and not self._open_tags["pre"]
        )
        is_suppressed = (
            is_parent_suppressed
            or is_hidden
            or tag in _NON_CONTENT_TAGS
            or is_inline_boilerplate
        )
        self._open.append(
            Element(
                tag, classes, is_boilerplate, is_suppressed, parent, len(self.lines)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._end_through(tag)
        elif tag in _BLOCKS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].is_silent):
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._end_through(self._open[-1].tag)
        self._end_line()

    def _end_implied(self, tag: str) -> None:
        """Close any open elements whose end tag is implied by this start tag."""
        if tag == "a" and self._open_tags["a"]:
            self._end_through("a")
        if (
            tag in _BLOCKS
            and self._open_tags["p"]
            and self._open[-1].tag not in _NON_CONTENT_TAGS
        ):
            self._end_through("p")
        if tag in _IMPLIED_END_TAGS and any(
            map(self._open_tags.get, _IMPLIED_END_TAGS[tag])
        ):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in _IMPLIED_END_TAGS[tag] | _LISTS_AND_TABLES
            )
            if nearest_tag not in _LISTS_AND_TABLES:
                self._end_through(nearest_tag)

    def _end_through(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        while True:
            element = self._open[-1]
            if element.tag in _BLOCKS and not element.is_silent:
                self._end_line()
                element.end = len(self.lines)
                if element.end > element.first:
                    self.elements.append(element)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_heading = any(map(self._open_tags.get, HEADINGS))
            self.lines.append(
                Line(text, min(self._link_chars, len(text)), self._tags, is_heading)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0
