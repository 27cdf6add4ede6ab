"""Parse HTML into a tree of block elements, tolerating malformed markup as browsers do."""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Article content elements, as opposed to page layout elements.
PROSE = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_BLOCKS = PROSE | frozenset(
    """article aside center details dialog div fieldset footer form header hgroup legend main menu
    nav search section table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li", "p"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s>])
      {_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate numeric references: 8 digits already exceed Unicode, and thousands make unescape raise.
_LONG_REFERENCE = re.compile("(?<=&#)(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SPACES = re.compile(" {2,}")


@dataclass(slots=True)
class Element:
    """A block element. `parent` indexes `Page.elements`, and `names` holds its classes and id."""

    tag: str
    parent: int
    names: str = ""
    role: str = ""
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, directly within `element`."""

    element: int
    text: str
    link_chars: int


class Page:
    """A parsed HTML page, with `elements` in pre-order and text `blocks` in document order.

    Comments, scripts, styles, form controls and hidden inline text are skipped. One <br> becomes
    a space, but two in a row end a block. Parsing is iterative, so any nesting depth is safe.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", -1)]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._muted_by: list[str] = []

        parts = _MARKUP.split(markup)
        self._add_text(parts[0].removeprefix("\ufeff"))
        for end_slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6)), strict=True
        ):
            if end_slash:
                self._end(tag.lower())
            elif tag:
                self._start(
                    tag.lower(), _parse_attributes(attributes) if attributes else {}
                )
            if text and not self._muted_by:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"\1", text))
        self._texts.append(text)
        self._link_chars += len(text) * self._in_link
        self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self.elements[self._open[-1]].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close_innermost()
            names = f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
            role = attributes.get("role", "").lower()
            self.elements.append(
                Element(tag, self._open[-1], names, role, _is_hidden(attributes))
            )
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and (
            self._muted_by or tag == "button" or _is_hidden(attributes)
        ):
            self._muted_by.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._end_block()
            self._in_link = False
            while self._close_innermost() != tag:
                pass
        elif self._muted_by:
            while self._muted_by and self._muted_by.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def _close_innermost(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        self._muted_by.clear()
        if not self._texts:
            return
        text = "".join(self._texts)
        for whitespace in "\t\n\v\f\r":
            text = text.replace(whitespace, " ")
        if text := (_SPACES.sub(" ", text) if "  " in text else text).strip():
            self.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(source)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
