"""Parse a web page into text blocks, each with its tag path from the root.

Uses the standard library's lenient HTML parser. Inline elements do not split a block and are not
part of its path.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML elements that start a new text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never rendered as body text.
NON_CONTENT_TAGS = frozenset(
    """audio canvas datalist iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Generic containers, which may start a separate section of the page.
CONTAINER_TAGS = frozenset("article body center div html main section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
TRUNCATED_TAG = re.compile(r"</?[A-Za-z][^<>]*+\Z")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block-level HTML element.

    Attributes:
        path: Tag path id, shared by elements with the same sequence of tags and container names.
        names: Tokens from its class, id and role attributes.
        first, end: Half-open index range of the page blocks it contains.
        has_end_tag: Whether it is closed by an explicit end tag.
    """

    tag: str
    parent: Element | None = None
    path: int = 0
    names: frozenset[str] = frozenset()
    is_unseen: bool = False
    first: int = 0
    end: int = 0
    has_end_tag: bool = False

    @property
    def continues_parent(self) -> bool:
        """Whether it is nested in a matching parent only because both are missing end tags."""
        parent = self.parent
        if parent is None or self.has_end_tag or parent.has_end_tag:
            return False
        return (self.tag, self.names) == (parent.tag, parent.names)


@dataclass
class TextBlock:
    """Text between block tags, with its index on the page and its link character count."""

    element: Element
    place: int
    text: str
    linked: int


@dataclass
class Page:
    """A parsed page, with elements in preorder (root first) and blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("html")])
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(html: str) -> Page:
    parser = _PageParser()
    # Some parser versions fail on an unknown "<![", which browsers treat as a comment.
    parser.feed(TRUNCATED_TAG.sub("", html).replace("<![", "<! ["))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [self.page.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._linked = 0
        self._link_opened_in: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_invisible = (
            self._open[-1].is_unseen
            or tag in NON_CONTENT_TAGS
            or _is_hidden(tag, attributes)
        )
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                self._open[-1].tag in tags_to_close
                or self._open[-1].tag == "p"
                and tag != "button"
            ):
                self._close_element()
            self._end_block()
            self._open_element(tag, attributes)
        elif is_invisible:
            self._open_element(tag, attributes)
        elif tag == "a":
            self._link_opened_in = self._open[-1] if "href" in attributes else None

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while (closed := self._close_element()).tag != tag:
                pass
            closed.has_end_tag = True
        elif tag == "a":
            self._link_opened_in = None
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._link_opened_in else 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_element()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names = frozenset(word.lower() for word in NAME_WORD.findall(raw_names))
        path_key = parent.path, tag, names if tag in CONTAINER_TAGS else None
        path_id = self._paths.setdefault(path_key, len(self._paths) + 1)
        is_invisible = (
            parent.is_unseen or tag in NON_CONTENT_TAGS or _is_hidden(tag, attributes)
        )
        self._open.append(
            Element(tag, parent, path_id, names, is_invisible, len(self.page.blocks))
        )
        self._open_tags[tag] += 1
        self.page.elements.append(self._open[-1])

    def _close_element(self) -> Element:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        if element is self._link_opened_in:
            self._link_opened_in = None
        return element

    def _end_block(self) -> None:
        if self._open[-1].is_unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            blocks = self.page.blocks
            blocks.append(
                TextBlock(
                    self._open[-1], len(blocks), text, min(self._linked, len(text))
                )
            )
        self._pieces, self._linked = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check if an element is hidden. Exempts html and body, which pages may hide until scripts run."""
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style", ""))
    )
