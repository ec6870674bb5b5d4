"""Parse HTML into a tree of visible elements, tolerating unclosed and mismatched tags."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new line.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Elements that have no end tag, and elements whose content is not visible prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li", "p"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element whose children are elements and text strings."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.block = self if tag in BLOCK_TAGS else parent.block

    def subtree(self) -> list["Element"]:
        """Return this element and its descendants in document order."""
        elements, stack = [], [self]
        while stack:
            elements.append(element := stack.pop())
            stack += [
                child for child in reversed(element.children) if type(child) is not str
            ]
        return elements

    def text(self) -> str:
        """Return this element's direct text followed by the text of its descendants."""
        nodes = (child for element in self.subtree() for child in element.children)
        return "".join(node for node in nodes if type(node) is str)

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_page(markup: str) -> Element:
    """Parse the page body, dropping comments, scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    # Browsers read "<![" as a comment and overlong character references as U+FFFD, but HTMLParser
    # would raise on them.
    builder.feed(_OVERLONG_CHAR_REF.sub("�", markup).replace("<![", "<! ["))
    # Unparsed input starting with "<" is a tag or comment truncated by the end of the page.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.open[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("body", {}, None)]
        self._open_counts = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            while (innermost_tag := self.open[-1].block.tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.handle_endtag(innermost_tag)
        elif tag == "a":
            self.handle_endtag(tag)

        attributes = dict(attrs)
        element = Element(tag, attributes, self.open[-1])
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        if tag not in _NON_CONTENT_TAGS and not is_hidden:
            self.open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag] and (
            tag in BLOCK_TAGS or tag in _NON_CONTENT_TAGS or self._is_in_block(tag)
        ):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self.open.pop().tag
                self._open_counts[closed_tag] -= 1
        elif tag in BLOCK_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def _is_in_block(self, tag: str) -> bool:
        """Return whether an inline end tag would close only inline elements and paragraphs."""
        for element in reversed(self.open):
            if element.tag == tag or (element.tag in BLOCK_TAGS and element.tag != "p"):
                return element.tag == tag
        return False
