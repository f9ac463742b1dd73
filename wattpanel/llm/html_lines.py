"""Parse HTML into lines of text, with blank lines marking layout boundaries."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import compress
from typing import NamedTuple

# HTML elements, grouped by how they affect line extraction.
_RAW_TEXT = frozenset("script style title textarea noscript iframe".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTROLS = frozenset("button select svg template object video audio canvas".split())
_CONTAINERS = (
    frozenset("html head body div section article main td center".split())
    | _BOILERPLATE_TAGS
)
_BLOCKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th pre blockquote "
    "figure figcaption address details summary fieldset br hr".split()
)
_CLOSED_BY_SIBLING = frozenset("p li dt dd tr td th a".split())
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Tokens in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination header masthead topbar footer foot "
    "contentinfo copyright sidebar side aside complementary widget related share social cookie "
    "cookies consent notice alert popup modal dialog newsletter subscribe signup login search "
    "comment comments reply replies".split()
)
_ARTICLE_NAMES = frozenset("article articlebody post entry story".split())
_LAYOUT_NAMES = frozenset("layout page site".split())
_STATE_NAMES = frozenset("has with no tag category".split())
_LONG_LINE = 120

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?",
    re.DOTALL,
)
_RAW_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Line(NamedTuple):
    """A block of text.

    Attributes:
        length: Length of the non-link text, or 0 if the line is mostly links.
        depth: 2 inside an article element, 1 inside the main element, otherwise 0.
        flow: Id of the enclosing container for a paragraph, otherwise 0. Sibling sections, and
            siblings with the same class, share an id.
    """

    text: str = ""
    length: int = 0
    depth: int = 0
    is_headline: bool = False
    flow: int = 0
    is_subheading: bool = False


@dataclass
class _Element:
    """An open element and the state inherited by its descendants."""

    name: str
    first_line: int = 0
    depth: int = 0
    flow: int = 1
    hidden: bool = False
    in_link: bool = False
    in_headline: bool = False
    in_subheading: bool = False
    suspect: bool = False
    may_frame: bool = False


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, with blank lines at container boundaries."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        closing, name, attributes = match.groups()
        name = name and name.lower()
        if closing:
            parser.close(name)
        elif name in _RAW_TEXT:
            if not attributes.endswith("/"):
                position = _RAW_END[name].search(html, position).end()
        elif name:
            parser.open(name, attributes)
    parser.add_text(html[position:])
    return parser.finish()


def _read_attributes(source: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    tokens = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        # A name such as `has-sidebar` describes the page, not this element.
        if _STATE_NAMES.isdisjoint(parts):
            tokens.update(parts)
    tokens.add(attrs.get("itemprop", "").lower())
    return frozenset(tokens), "hidden" in attrs or bool(
        _INVISIBLE.search(attrs.get("style", ""))
    )


class _PageParser:
    """Builds lines from tag and text events, tolerating unclosed tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open = Counter()
        self._pieces: list[str] = []
        self._flows: dict[object, int] = {}
        self._link_length = 0
        # Indices of lines that suggest an element contains the article, keyed by signal type.
        self._signs = {
            signal: [-1] for signal in ("headline", "long", "depth 1", "depth 2")
        }

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            self._link_length += len(text) * element.in_link

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self._end_line()
            if name != "br" and self._open["p"]:
                self.close("p")
        if name in _CLOSED_BY_SIBLING and self._stack[-1].name == name:
            self.close(name)
        if name in _VOID or name in _CONTROLS and attributes.endswith("/"):
            return
        parent = self._stack[-1]
        tokens, is_hidden = (
            _read_attributes(attributes) if attributes else (frozenset(), False)
        )
        depth = (
            2 if name == "article" or "articlebody" in tokens else int(name == "main")
        )
        # Keep an article's own header, which contains the headline.
        exempt = {"header"} if parent.depth == 2 or tokens & _ARTICLE_NAMES else set()
        # Some sites wrap the whole page in a form, so forms are only boilerplate candidates.
        is_boilerplate = (
            name in _BOILERPLATE_TAGS and name != "form" and name not in exempt
        )
        self._open[name] += 1
        self._stack.append(
            _Element(
                name,
                first_line=len(self.lines),
                depth=max(parent.depth, depth),
                flow=(
                    self._flow_of(name, attributes)
                    if name in _CONTAINERS
                    else parent.flow
                ),
                hidden=parent.hidden
                or is_hidden
                or is_boilerplate
                or name in _CONTROLS,
                in_link=parent.in_link or name == "a" and "href" in attributes.lower(),
                in_headline=parent.in_headline or name == "h1",
                in_subheading=parent.in_subheading or name in _SUBHEADINGS,
                suspect=name == "form" or bool((tokens & _BOILERPLATE_NAMES) - exempt),
                may_frame=name == "form" or bool(tokens & _LAYOUT_NAMES),
            )
        )

    def close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_line()
        if self._open[name]:
            while self._pop() != name:
                pass

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        return self.lines

    def _flow_of(self, name: str, attributes: str) -> int:
        can_share_flow = name == "section" or attributes.strip()
        key = (
            (self._stack[-1].flow, name, attributes)
            if can_share_flow
            else len(self._flows)
        )
        return self._flows.setdefault(key, len(self._flows) + 2)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            non_link_length = len(text) - self._link_length
            length = non_link_length if non_link_length > self._link_length / 2 else 0
            signals = (
                element.in_headline,
                length > _LONG_LINE,
                element.depth > 0,
                element.depth > 1,
            )
            for indices in compress(self._signs.values(), signals):
                indices.append(len(self.lines))
            flow = element.flow if self._open["p"] else 0
            # A linked heading refers to another page, so it does not count as a subheading.
            is_subheading = element.in_subheading and length > 0
            self.lines.append(
                Line(
                    text,
                    length,
                    element.depth,
                    element.in_headline,
                    flow,
                    is_subheading,
                )
            )
        self._pieces, self._link_length = [], 0

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.name] -= 1
        first = element.first_line
        parent_depth = self._stack[-1].depth
        if element.suspect and not self._wraps_content(element):
            del self.lines[first:]
            for indices in self._signs.values():
                del indices[bisect_left(indices, first) :]
        elif element.name in _CONTAINERS and len(self.lines) > first + 1:
            # Only multi-line containers get boundaries; a single line is treated as a paragraph.
            if self.lines[first].text:
                self.lines.insert(first, Line(depth=parent_depth))
            if self.lines[-1].text:
                self.lines.append(Line(depth=parent_depth))
        return element.name

    def _wraps_content(self, element: _Element) -> bool:
        """Check whether a boilerplate candidate, e.g. `content-sidebar-wrap`, wraps the article."""
        if element.name in ("html", "body", "main"):
            return True
        signals = {
            key
            for key, indices in self._signs.items()
            if indices[-1] >= element.first_line
        }
        if f"depth {element.depth + 1}" in signals:
            return element.may_frame or "headline" in signals
        return {"headline", "long"} <= signals
