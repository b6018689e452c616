"""Linear-time segmentation of an HTML page into the leaf blocks of its DOM.

A block is the text between two block-level element boundaries. Malformed markup follows common
browser behavior: unmatched end tags are ignored, and unclosed elements close with their parent.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,};?")

# Tags grouped by their layout in the HTML standard. All other tags are block-level.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
# Each start tag implicitly closes these elements if they are the innermost open ones.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "body": {"head"},
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` joins its lowercased class, id, role and itemprop."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """A block's unescaped, whitespace-normalized text, its element and its link density."""

    text: str
    element: Element
    link_share: float


def _read_attributes(source: str) -> tuple[str, bool]:
    """Parse an attribute string and return the element's ``names`` and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(source.lower())
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return names, "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )


class Page:
    """A parsed page: its visible ``blocks`` and block-level ``elements``, in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", "", None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, innermost block-level element, is_hidden, in_link).
        self._open = [("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_linked = offset = 0
        for token in _TOKEN.finditer(html):
            if token.start() > offset:
                self._add_text(html[offset : token.start()])
            offset = token.end()
            if token["closes"]:
                self._close(token["tag"].lower())
            elif token["tag"]:
                self._start(token["tag"].lower(), token["attributes"])
        self._add_text(html[offset:])
        self._end_block()

    def _add_text(self, source: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            text = (
                unescape(_OVERLONG_CHAR_REF.sub("�", source))
                if "&" in source
                else source
            )
            self._pieces.append(text)
            self._n_linked += len(text.strip()) if in_link else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(1, self._n_linked / len(text))
                self.blocks.append(Block(text, self._open[-1][1], link_density))
            self._pieces, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
            return
        names, is_hidden = _read_attributes(attributes) if attributes else ("", False)
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block:
            self._end_block()
            while tag not in _VOID_TAGS and self._open[-1][
                1
            ].tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self._close(self._open[-1][1].tag)
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            return
        _, element, parent_hidden, in_link = self._open[-1]
        if is_block:
            self.elements.append(element := Element(tag, names, element))
        self._depths[tag].append(len(self._open))
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            (tag, element, parent_hidden or is_hidden or tag in _HIDDEN_TAGS, in_link)
        )

    def _close(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if self._open[depth - 1][1] is not self._open[-1][1]:
            if tag in _INLINE_TAGS and tag != "a":
                return
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
